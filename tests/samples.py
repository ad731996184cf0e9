"""Synthetic source tables for tests."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from dockwatch import DEFAULTS
from dockwatch.sources.schemas import ALL_SCHEMAS, SOURCE_SCHEMAS

CLOCK = DEFAULTS.clock
TODAY = CLOCK.date()
AN_HOUR_AGO = CLOCK - timedelta(hours=1)

# One row per table, forming a single incident: 11 units at 100.00, one hour before CLOCK.
BASE_ROWS = {
    "tran_log": (1, "W1", "RS1", "A", "183", "21", 11, TODAY, AN_HOUR_AGO, AN_HOUR_AGO),
    "warehouses": ("W1", "FC"),
    "reasons": ("21", "Crushed", "RECEIPT DAMAGED"),
    "po_headers": ("RS1", 42, datetime(2024, 2, 1)),
    "po_lines": ("A", datetime(2024, 1, 15), Decimal("100.00"), "RS1", 500),
    "fiscal_calendar": (TODAY, "2024", "02"),
    "item_uom": ("W1", "A", "EA", 1.0, 2.0, 3.0, 4.0),
    "item_location_snapshot": (
        "A",
        "W1",
        "42",
        TODAY,
        Decimal(6),
        Decimal(24),
        Decimal(96),
    ),
    "item_location_vendor": ("A", "W1", "42", "V-A", "false", TODAY),
    "product_master": (
        "A",
        7,
        "Anvil",
        "Maker",
        None,
        "Tools",
        "Workshop",
        Decimal(90),
        "Box",
    ),
    "deals": ("42", "ACCEPTED", date(2024, 3, 1), date(2024, 4, 1)),
    "alert_ledger": (
        "W1",
        "RS9",
        "A",
        "2024",
        "02",
        TODAY,
        AN_HOUR_AGO,
        12,
        1200.0,
        False,
        CLOCK,
    ),
}


def row(table: str, **overrides: object) -> dict:
    """Return the table's base row with the given column overrides."""
    base = dict(zip(SOURCE_SCHEMAS[table].names, BASE_ROWS[table], strict=True))
    assert overrides.keys() <= base.keys()
    return base | overrides


def make_log_row(at: datetime = AN_HOUR_AGO, **overrides: object) -> dict:
    """Return a `tran_log` row whose event time and load time default to `at`."""
    time_columns = {
        "start_tran_date": at.date(),
        "start_tran_date_time": at,
        "loaded_ts": at,
    }
    return row("tran_log", **(time_columns | overrides))


def write_single_incident_sources(base_dir: Path, **tables: Sequence[dict]) -> str:
    """Write the base rows and an empty ledger, with `tables` overriding individual tables."""
    base = {name: [row(name)] for name in BASE_ROWS} | {"alert_ledger": []}
    return write_sources(base_dir / "sources", base | tables)


def write_sources(source_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write each source as a directory with one Parquet file, empty unless rows are provided."""
    for name in SOURCE_SCHEMAS:
        append_source_file(source_dir, name, tables.get(name, []))
    return str(source_dir)


def append_source_file(source_dir: Path | str, name: str, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a source so a running stream never reads a partial file."""
    table_dir = Path(source_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(ALL_SCHEMAS[name]))
    target = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(table, table_dir / "_incomplete")
    (table_dir / "_incomplete").rename(target)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small random tables with duplicate keys, nulls and boundary timestamps."""
    rng = random.Random(seed)

    def pick(*values: object, null_rate: float = 0.04) -> object:
        return None if rng.random() < null_rate else rng.choice(values)

    def pick_price() -> object:
        return pick(
            *map(Decimal, ("0", "-3.5", "0.1", "33.33", "50", "100", "100", "125.5"))
        )

    def pick_pack_size() -> object:
        return pick(*map(Decimal, ("6", "6", "6", "6", "6", "5.5", "2.5", "-2.5", "0")))

    def pick_date(range_days: int) -> object:
        return pick(
            TODAY, TODAY + timedelta(days=rng.randint(-range_days, range_days // 2))
        )

    def pick_timestamp(null_rate: float = 0.04) -> object:
        # Boundaries: CLOCK, the window start, a DST gap, a fiscal calendar gap, the label cutover.
        anchors = [CLOCK, CLOCK, DEFAULTS.window_start, datetime(2024, 3, 10, 2, 30)]
        anchors += [
            datetime(2024, 2, 29),
            datetime(2021, 1, 4),
            CLOCK - timedelta(days=2),
        ]
        minutes = rng.choice((0, 0, 0, -5, 30, -30, -60, -120, -1440, 1440))
        micros = rng.choice((0, 0, 0, 0, 1, -1, 500_000))
        offset = timedelta(minutes=minutes, microseconds=micros)
        return pick(*[anchor + offset for anchor in anchors], null_rate=null_rate)

    # The last two items sort differently by code point and by UTF-16 code unit.
    items = ("A", "A", "A", "a", " A", "01", "1", "", "B", "C", "D", "Ａ", "\U0001d400")
    sites = ("W1", "W1", "W1", "W2", "W2", "W3", "w1", "W4")
    orders = (*["RS1"] * 5, *[f"RS{n}" for n in range(2, 10)], "XRS<&>Ü", "rs1", "TF1")
    reason_codes = ("11", "13", "17", "21", "21", "22", "23", "41")
    vendors = ("1", "2", "3", "42", "0042", "42-A")
    companies = tuple("FGHIJKLM")

    def make_log_entry(log_id: int) -> tuple:
        event_ts = pick_timestamp()
        lag = timedelta(
            seconds=rng.choice((0, 0, 1, 300, 301, 3600, 86400, 86401, -7200, -0.5))
        )
        event_date = (event_ts or CLOCK).date()
        keys = (pick(*sites), pick(*orders), pick(*items, "unlisted"))
        type_and_reason = (
            pick("183", "183", "183", "151", "151", "0183"),
            pick(*reason_codes),
        )
        units = pick(-11, -2, 0, 1, 2, 5, 5, 10, 11, 30)
        tran_date = pick(event_date, event_date, event_date - timedelta(days=1))
        return (
            log_id,
            *keys,
            *type_and_reason,
            units,
            tran_date,
            event_ts,
            (event_ts or CLOCK) + lag,
        )

    def make_ledger_entry(_: int) -> tuple:
        keys = [pick(*values, null_rate=0) for values in (sites[:5], orders, items)]
        calendar_fields = (pick("2023", "2024"), pick("01", "13"), pick_date(1))
        cost = pick(
            999.99, 1000.0, 1000.125, 1002.675, 1200.5, 12000000.55, null_rate=0
        )
        amounts = (rng.randint(-1, 12), cost)
        return (
            *keys,
            *calendar_fields,
            pick_timestamp(0),
            *amounts,
            pick(True, False, False),
            pick_timestamp(0),
        )

    def make_product(_: int) -> tuple:
        names = (
            pick("Anvil", "<b>Größe</b>"),
            pick(*companies),
            pick(*companies, "Holding", null_rate=0.3),
        )
        categories = (pick("Tools", "Tea", null_rate=0.2), pick("Workshop"))
        return (
            pick(*items),
            pick(7),
            *names,
            *categories,
            pick_price(),
            pick("Bag", "BAG", "Box"),
        )

    def make_item_vendor(_: int) -> tuple:
        flag = pick("false", "false", "false", "true", "FALSE")
        return (
            pick(*items),
            pick(*sites),
            pick(*vendors),
            pick("V", ""),
            flag,
            pick_date(2),
        )

    def make_item_uom(_: int) -> tuple:
        weight = pick(4.0, 4.0, 0.5, 0.0, float("inf"))
        return (
            pick(*sites),
            pick(*items),
            pick("EA", "CS"),
            pick(1.0, 0.0),
            2.0,
            3.0,
            weight,
        )

    def make_deal(_: int) -> tuple:
        start = TODAY - timedelta(days=rng.choice((-1, 0, 1, 10, 20)))
        end = start + timedelta(days=rng.choice((-1, 0, 1, 2, 10)))
        return (
            pick(*vendors),
            pick("ACCEPTED", "ACCEPTED", "Accepted"),
            pick(start),
            pick(end),
        )

    ready_times = (
        datetime(2024, 1, 1),
        datetime(2024, 2, 1),
        datetime(2023, 12, 31, 23, 59, 59),
    )
    table_specs = {
        "tran_log": (1500, make_log_entry),
        "warehouses": (8, lambda n: (pick(sites[n]), pick("FC", "FC", "FC", "DC"))),
        "reasons": (
            12,
            lambda n: (
                pick(reason_codes[n % 7]),
                pick("Crushed", "Torn", "Wet", null_rate=0.15),
                pick(*["RECEIPT DAMAGED"] * 4, "RETURN"),
            ),
        ),
        "po_headers": (
            20,
            lambda n: (pick(orders[4 + n % 11]), pick(1, 2, 3, 42), pick(*ready_times)),
        ),
        "po_lines": (
            90,
            lambda _: (
                pick(*items),
                pick_timestamp(),
                pick_price(),
                pick(*orders),
                pick(5, 10),
            ),
        ),
        "item_uom": (40, make_item_uom),
        "item_location_snapshot": (
            200,
            lambda _: (
                pick(*items),
                pick(*sites),
                pick(*vendors),
                pick_date(4),
                pick_pack_size(),
                pick_pack_size(),
                pick_pack_size(),
            ),
        ),
        "item_location_vendor": (60, make_item_vendor),
        "product_master": (18, make_product),
        "deals": (25, make_deal),
        "alert_ledger": (160, make_ledger_entry),
    }
    tables = {}
    for name, (count, make_record) in table_specs.items():
        records = [make_record(index) for index in range(count)]
        records += rng.choices(records, k=count // 8)
        rng.shuffle(records)
        tables[name] = [
            dict(zip(SOURCE_SCHEMAS[name].names, record, strict=True))
            for record in records
        ]
    tables["fiscal_calendar"] = [
        row(
            "fiscal_calendar",
            common_date_dttm=TODAY - timedelta(days=days_ago),
            financial_calendar_reporting_period=pick("01", "02"),
        )
        for days_ago in range(15)
    ]
    return tables
