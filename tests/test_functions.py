from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from dockwatch import Settings
from dockwatch.functions import html, money, times

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def evaluate(spark, *expressions):
    return tuple(spark.range(1).select(*expressions).first())


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = times.timestamp_literal(datetime(2024, 3, 10, 2, 30, 0, 999_999))
    assert evaluate(
        spark,
        times.format_timestamp(timestamp),
        times.floor_time(timestamp, times.HOUR),
        times.ceil_time(timestamp, times.HOUR),
    ) == ("2024-03-10 02:30:00", datetime(2024, 3, 10, 2), datetime(2024, 3, 10, 3))


def test_time_rounding_handles_pre_epoch_and_exact_hour_timestamps(spark):
    pre_epoch = times.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 5))
    epoch = times.timestamp_literal(times.EPOCH)
    assert evaluate(
        spark,
        times.count_time_steps(epoch, pre_epoch, times.SECOND),
        times.floor_time(pre_epoch, times.HOUR),
        times.ceil_time(epoch, times.HOUR),
    ) == (-1, datetime(1969, 12, 31, 23), times.EPOCH)


@pytest.mark.parametrize(
    "amount", [1200.0, 1200.5, 1000.125, 1000.375, 2.675, 12000000.55, 1e15]
)
def test_amount_formatting_matches_python(spark, amount):
    cents = money.round_to_cents(lit(amount))
    expressions = [
        money.format_amount(lit(amount)),
        cents,
        money.format_currency(cents),
    ]
    assert evaluate(spark, *expressions) == (
        f"{amount:.2f}".removesuffix("0"),
        Decimal(f"{amount:.2f}"),
        f"${amount:,.2f}",
    )


def test_table_rows_escape_html_and_preserve_null_cells(spark):
    cells = [lit('<b>&amp; "Ü" '), lit(None).cast("string"), lit("")]
    assert evaluate(spark, html.render_table_row(cells)) == (
        '<tr><td>&lt;b&gt;&amp;amp; "Ü" </td><td>None</td><td></td></tr>',
    )


def test_settings_reject_timezone_aware_clock():
    with pytest.raises(ValueError, match="zone"):
        Settings(clock=datetime.now(timezone.utc))
