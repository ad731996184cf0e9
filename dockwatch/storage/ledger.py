"""The alert ledger: all recorded incidents and their notification status.

Parquet rows cannot be updated, and the cost of rewriting the ledger on every run would grow with
its history. The ledger is therefore two append-only tables: the entries, and the ids of the
notified entries. Each change is one atomic append containing only the changed rows.

The append that marks a whole backlog as notified stores a checkpoint in its label, so the next
notification run reads only the batches written after it.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from dockwatch.folders import Folder
from dockwatch.functions.predicates import is_pending
from dockwatch.functions.times import timestamp_literal
from dockwatch.sources.schemas import (
    ALERT_LEDGER_SCHEMA,
    EVENT_TIME,
    FISCAL_COLUMNS,
    INCIDENT_KEY,
    LONG,
    TEXT,
    columns,
    extend_schema,
)
from dockwatch.storage.tables import SNAPSHOT, StoredTable

ENTRY_ID = "entry_id"
INITIAL = "initial"
SETTLED = "settled"

# The incident key is not unique, so each entry has an id. Compaction fills in `source_rows`.
LEDGER_ENTRY_SCHEMA = extend_schema(
    ALERT_LEDGER_SCHEMA, source_rows=LONG, entry_id=TEXT
)

# Sort order (ascending, nulls last) that determines which entry is an incident's first write.
WRITE_ORDER = (
    "inserted_ts",
    "start_tran_date",
    "total_damage_cost",
    "total_units",
    *FISCAL_COLUMNS,
)


class NotificationCheckpoint(NamedTuple):
    """Notification progress, as batch numbers in the two ledger tables.

    Entry batches up to and including `entries` have no pending alerts at or above `threshold`.
    Any flags for later entries are in the notified-id batches after `notified`.
    """

    entries: int
    notified: int
    threshold: Decimal

    @property
    def label(self) -> str:
        return f"{SETTLED}_{self.entries}_{self.notified}_{Decimal(self.threshold):f}"


class Backlog(NamedTuple):
    """The pending `entries` between the last checkpoint (`since`) and the next one (`until`)."""

    entries: DataFrame
    since: NotificationCheckpoint
    until: NotificationCheckpoint


class Ledger:
    """A ledger stored under `folder`. One job may insert while another marks entries as notified."""

    def __init__(self, folder: Folder) -> None:
        self._entries = StoredTable(
            folder / "entries", LEDGER_ENTRY_SCHEMA, id_column=ENTRY_ID
        )
        self._notified = StoredTable(folder / "notified", columns(entry_id=TEXT))

    def exists(self) -> bool:
        return self._entries.exists()

    def create(self, initial_rows: DataFrame | None = None) -> None:
        """Create the ledger, empty or seeded with `initial_rows`. No-op if it already exists."""
        if not self.exists():
            self.import_rows(
                self.read() if initial_rows is None else initial_rows, INITIAL
            )

    def import_rows(self, rows: DataFrame, label: str) -> int:
        """Append fully populated ledger rows unchanged, once per `label`."""
        return self._entries.append(rows.withColumn("source_rows", lit(1)), label)

    def entries(self) -> DataFrame:
        """Return all entries with their ids and current notification flags."""
        return self._with_current_flags(self._entries.read())

    def read(self) -> DataFrame:
        """Return the ledger without its internal columns."""
        return self.entries().select(*ALERT_LEDGER_SCHEMA.names)

    def publish_as(self, view_name: str) -> None:
        """Create or replace a catalog view that always reflects the current ledger."""
        flag_expr = (
            "if(notified.entry_id IS NULL, email_notified, true) AS email_notified"
        )
        select_exprs = [
            flag_expr if column == "email_notified" else column
            for column in ALERT_LEDGER_SCHEMA.names
        ]
        self._entries.folder.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {', '.join(select_exprs)} "
            f"FROM ({self._entries.as_sql()}) entries "
            f"LEFT JOIN ({self._notified.as_sql()}) notified USING (entry_id)"
        )

    def pending(self, threshold: Decimal) -> DataFrame:
        """Return the entries awaiting notification."""
        return self.backlog(threshold).entries

    def backlog(self, threshold: Decimal) -> Backlog:
        """Return all pending entries, of any age. Lowering the threshold triggers one full scan."""
        since = self._settlement(threshold)
        notified_batch_number = self._notified.newest_number()
        until = NotificationCheckpoint(
            self._entries.newest_number(), notified_batch_number, threshold
        )
        entries = self._entries.rows_of(
            self._entries.live_batches(since.entries, until.entries)
        )
        candidates = entries.filter(is_pending(threshold))
        return Backlog(
            candidates.join(self._flagged_since(since), ENTRY_ID, "left_anti"),
            since,
            until,
        )

    def marked(self) -> DataFrame:
        """Return the rows marked as notified since the ledger was created or last compacted."""
        notified = self._entries.read().join(
            self._notified.read(), ENTRY_ID, "left_semi"
        )
        return notified.withColumn("email_notified", lit(True)).select(
            *ALERT_LEDGER_SCHEMA.names
        )

    def written_as(self, label: str) -> DataFrame:
        """Return the rows inserted under `label` or `<label>-*`, with their original values."""
        return self._entries.read_labelled(label).select(*ALERT_LEDGER_SCHEMA.names)

    def just_written(self, label: str) -> DataFrame:
        """Return the rows recently inserted under `label`, without listing older batches."""
        return self._entries.read_recent(label).select(*ALERT_LEDGER_SCHEMA.names)

    def has_write(self, label: str) -> bool:
        """Return whether an import or a non-empty insert was committed under `label`."""
        return bool(self._entries.labelled(label))

    def insert_new(
        self,
        alerts: DataFrame,
        inserted_at: datetime,
        since: datetime | None = None,
        label: str | None = None,
    ) -> int:
        """Insert alerts for new incidents as unnotified, and return the inserted row count.

        The first write wins: an existing incident is never updated, even if its amounts change.
        If no alert is older than `since`, passing it skips the ledger's older row groups.
        """
        entries = alerts.withColumns(
            {
                "email_notified": lit(False),
                "inserted_ts": timestamp_literal(inserted_at),
                "source_rows": lit(1),
            }
        )
        is_recent = (
            lit(True) if since is None else col(EVENT_TIME) >= timestamp_literal(since)
        )
        return self._entries.append_unseen(
            entries,
            INCIDENT_KEY,
            label,
            among=lambda: self._entries.read().filter(is_recent),
        )

    def mark_notified(self, entries: DataFrame) -> int:
        """Mark only these entries as notified, not later inserts; return how many changed."""
        return self._notified.append_unseen(
            entries.select(ENTRY_ID).distinct(), [ENTRY_ID]
        )

    def settle(self, backlog: Backlog) -> int:
        """Mark a backlog as notified and checkpoint past its batches; return the updated row count."""
        if backlog.until.entries == backlog.since.entries:
            return 0
        batch_number = self._notified.newest_number() + 1
        unnotified = backlog.entries.join(
            self._flagged_since(backlog.until), ENTRY_ID, "left_anti"
        )
        return self._notified.append(unnotified, backlog.until.label, batch_number)

    def compact(self) -> int:
        """Deduplicate the ledger to one entry per incident, and return the number of entries.

        Values come from the first write, and an incident stays notified if any of its entries
        was. The flags are merged into the entries and the notified-id table is emptied, so this
        must not run concurrently with a notification job.
        """
        entry_count = self._entries.rewrite(
            lambda df: _deduplicate_entries(self._with_current_flags(df))
        )
        if self._notified.exists():
            self._notified.rewrite(lambda df: df.limit(0))
        return entry_count

    def _settlement(self, threshold: Decimal) -> NotificationCheckpoint:
        """Return the latest checkpoint since the last compaction that is valid for `threshold`."""
        for batch in self._notified.recent_batches():
            prefix, *values = batch.label.split("_")
            if prefix == SETTLED and Decimal(values[2]) <= threshold:
                return NotificationCheckpoint(int(values[0]), int(values[1]), threshold)
            if prefix == SNAPSHOT:
                break
        return NotificationCheckpoint(0, 0, threshold)

    def _flagged_since(self, checkpoint: NotificationCheckpoint) -> DataFrame:
        return self._notified.rows_of(self._notified.live_batches(checkpoint.notified))

    def _with_current_flags(self, entries: DataFrame) -> DataFrame:
        notified = self._notified.read().withColumn("_notified", lit(True))
        return (
            entries.join(notified, ENTRY_ID, "left")
            .withColumn("email_notified", coalesce("_notified", "email_notified"))
            .select(*LEDGER_ENTRY_SCHEMA.names)
        )


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    sort_keys = [key for name in WRITE_ORDER for key in (isnull(name), col(name))]
    incidents = entries.groupBy(*INCIDENT_KEY).agg(
        F.min(struct(*sort_keys)).alias("first"),
        F.max("email_notified").alias("email_notified"),
        F.sum("source_rows").alias("source_rows"),
    )
    # Sort by event time so the check for existing incidents can still skip old row groups.
    return incidents.select("*", "first.*").sortWithinPartitions(EVENT_TIME)
