"""Parquet tables with atomic writes.

Spark's append mode exposes files one at a time, and its overwrite mode deletes the old rows
first. Here each write goes to a hidden staging folder, which is then renamed to the table's next
partition, `batch=<number>/label=<label>`. Like Structured Streaming checkpoints, this requires an
atomic rename. If two concurrent writes claim the same batch number, one of them fails.

Write cost does not grow with a table's history. Batch numbers are contiguous, so the latest is
found by binary search. Consecutive small batches are also compacted into a single copy (a "fold")
under `_folds`, which readers use instead of the originals.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import count, islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import uuid
from pyspark.sql.types import StructType

from dockwatch.checkpoints import checkpoint
from dockwatch.folders import Folder
from dockwatch.operators.joins import lookup_join
from dockwatch.sources.schemas import LONG, TEXT, extend_schema

SNAPSHOT = "snapshot"

# A state table is rewritten as one snapshot once a read has to open this many batches.
MAX_LIVE_BATCHES = 64

# Other tables compact batches in groups of this size, recursively, up to the byte limit.
FOLD_BATCHES = 16
MAX_COMPACTION_BYTES = 16 * 2**30
COMPACTION_FILE_BYTES = 64 * 2**20

# Number of recent batches to search when detecting a retried write.
RECENT_BATCHES = 32


class Batch(NamedTuple):
    """A committed write, or a compacted copy of the `span` writes ending at `number`."""

    number: int
    label: str
    span: int = 1


class StoredTable:
    """An append-only table with a declared schema, written in batches. Nothing is ever deleted.

    If `id_column` is set, it is populated with a new unique id for each row on write. Ids are
    generated after the last shuffle, so a retried task cannot reuse another row's id.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: Sequence[str] = (),
        id_column: str | None = None,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.id_column = id_column
        self._newest = 0
        self._found: dict[tuple[int, int], Batch] = {}

    def newest_number(self) -> int:
        """Return the latest batch number, or 0 if nothing has been committed."""

        def is_unused(number: int) -> bool:
            return not self.folder.holds(f"batch={number}")

        if not self._newest and is_unused(1):
            # The table is new, or its superseded batches were deleted.
            numbers = [
                int(path.rpartition("=")[2]) for path in self.folder.glob("batch=*")
            ]
            self._newest = max(numbers, default=0)
        last_known = self._newest
        upper_bound = next(
            last_known + 2**power
            for power in count()
            if is_unused(last_known + 2**power)
        )
        self._newest = (
            bisect_left(range(upper_bound), True, lo=last_known + 1, key=is_unused) - 1
        )
        return self._newest

    def exists(self) -> bool:
        return self.newest_number() > 0

    def recent_batches(self) -> Iterator[Batch]:
        """Return up to `RECENT_BATCHES` of the latest batches, newest first."""
        numbers = islice(range(self.newest_number(), 0, -1), RECENT_BATCHES)
        return takewhile(bool, map(self._find, numbers))

    def live_batches(self, after: int = 0, through: int | None = None) -> list[Batch]:
        """Return the fewest batches that cover `(after, through]`, preferring compacted ones.

        Batches superseded by a snapshot in that range are skipped.
        """
        batches, number = [], self.newest_number() if through is None else through
        while number > after and not (batches and batches[-1].label == SNAPSHOT):
            spans = [
                span for span in self._fold_spans(number) if span <= number - after
            ]
            candidates = (self._find(number, span) for span in reversed([1, *spans]))
            if not (batch := next(filter(None, candidates), None)):
                raise FileNotFoundError(f"{self.folder.path} has lost batch {number}")
            batches.append(batch)
            number -= batch.span
        return batches[::-1]

    def labelled(self, label: str) -> list[Batch]:
        """Return all batches labelled `label` or `<label>-*`. Requires a full table listing."""
        partition_dirs = [
            path.split("/")[-2:] for path in self.folder.glob(f"batch=*/label={label}*")
        ]
        partition_values = [
            [name.partition("=")[2] for name in names] for names in partition_dirs
        ]
        batches = [
            Batch(int(number), batch_label) for number, batch_label in partition_values
        ]
        return [batch for batch in batches if f"{batch.label}-".startswith(f"{label}-")]

    def read(self) -> DataFrame:
        """Read the rows committed so far. Later writes are not visible in the returned DataFrame."""
        return self.rows_of(self.live_batches())

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows written under `label` or `<label>-*`, even if superseded by a snapshot."""
        return self.rows_of(self.labelled(label))

    def read_recent(self, label: str) -> DataFrame:
        """Read the recent batches with exactly this label."""
        return self.rows_of(self._recent(label))

    def read_before(self, label: str) -> DataFrame:
        """Read the table as it was before the recent batch `label`, or in full if there is none."""
        matches = self._recent(label)
        return self.rows_of(
            self.live_batches(through=matches[-1].number - 1 if matches else None)
        )

    def rows_of(self, batches: Sequence[Batch], *extra_columns: str) -> DataFrame:
        spark = self.folder.spark
        schema = extend_schema(self.schema, batch=LONG, label=TEXT)
        column_names = [*self.schema.names, *extra_columns]
        if not batches:
            null_exprs = [
                f"CAST(NULL AS {schema[c].dataType.simpleString()}) AS {c}"
                for c in column_names
            ]
            return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        dfs = []
        for span in sorted({batch.span for batch in batches}):
            base_path = self._home(span).path
            paths = [
                f"{base_path}/batch={b.number}/label={b.label}"
                for b in batches
                if b.span == span
            ]
            dfs.append(
                spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
            )
        return reduce(DataFrame.union, [df.selectExpr(*column_names) for df in dfs])

    def as_sql(self) -> str:
        """Return a SQL query that always selects the current rows. Each run lists all batches."""
        if not self.exists():
            self.append(self.read())
        table_ref = f"parquet.`{self.folder.path}`"
        snapshot_query = f"SELECT coalesce(max(batch), 0) FROM {table_ref} WHERE label = '{SNAPSHOT}'"
        return f"SELECT {', '.join(self.schema.names)} FROM {table_ref} WHERE batch >= ({snapshot_query})"

    def append(
        self, rows: DataFrame, label: str | None = None, number: int | None = None
    ) -> int:
        """Append `rows`, matching columns by name, and return the number of rows written.

        The write is skipped if a recent batch has the same label, so a labelled append is safe to
        retry. If `number` is given, the write fails if that batch number is already taken.
        """
        number = number or self.newest_number() + 1
        if label and self._recent(label):
            return 0
        return self._publish(rows, number, label, even_if_empty=bool(label))

    def append_unseen(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        among: Callable[[], DataFrame] | None = None,
    ) -> int:
        """Append only the rows whose key is not already in the table, making retries idempotent.

        `among` optionally narrows the check by reading only the stored rows that could match. The
        batch number is chosen before that read, so the write fails on a concurrent change.
        """
        number = self.newest_number() + 1
        existing_keys = (among or self.read)().select(*keys).distinct()
        return self._publish(
            lookup_join(rows, existing_keys, keys, "left_anti"), number, label
        )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Replace all rows with the result of `transform`. Old rows stay readable until the commit."""
        number = self.newest_number() + 1
        return self._publish(
            transform(self.read()), number, SNAPSHOT, even_if_empty=True
        )

    def _home(self, span: int) -> Folder:
        return self.folder if span == 1 else self.folder / f"_folds/{span}"

    def _find(self, number: int, span: int = 1) -> Batch | None:
        """Look up a batch. Committed batches are immutable, so they are cached once found."""
        if (number, span) not in self._found:
            for path in self._home(span).glob(f"batch={number}/label=*"):
                self._found[number, span] = Batch(number, path.rpartition("=")[2], span)
        return self._found.get((number, span))

    def _recent(self, label: str) -> list[Batch]:
        return [batch for batch in self.recent_batches() if batch.label == label]

    def _fold_spans(self, number: int) -> Iterator[int]:
        """Return the spans of the compacted batches that can end at `number`, smallest first."""
        return takewhile(
            lambda span: number % span == 0, (FOLD_BATCHES**n for n in count(1))
        )

    def _publish(
        self,
        rows: DataFrame,
        number: int,
        label: str | None,
        even_if_empty: bool = False,
    ) -> int:
        if self.id_column:
            rows = rows.withColumn(self.id_column, uuid())
        row_count = self._write(
            rows, Batch(number, label or "rows"), even_if_empty or number == 1
        )
        if row_count or even_if_empty:
            for span in self._fold_spans(number):
                self._fold(number, span)
        return row_count

    def _fold(self, number: int, span: int) -> None:
        batches = self.live_batches(number - span, number)
        sizes = [
            (self._home(batch.span) / f"batch={batch.number}").size()
            for batch in batches
        ]
        if len(batches) > 1 and sum(sizes) <= MAX_COMPACTION_BYTES:
            label = SNAPSHOT if batches[0].label == SNAPSHOT else "rows"
            rows = self.rows_of(batches).coalesce(
                sum(sizes) // COMPACTION_FILE_BYTES + 1
            )
            self._write(rows, Batch(number, label, span), even_if_empty=True)

    def _write(self, rows: DataFrame, batch: Batch, even_if_empty: bool) -> int:
        rows = rows.selectExpr(*self.schema.names).to(self.schema)
        if self.partition_by:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        observation = Observation()
        base_folder = self._home(batch.span)
        writer = rows.observe(observation, F.count("*").alias("rows")).write
        with base_folder.staging() as staging_folder:
            writer.partitionBy(*self.partition_by).parquet(
                f"{staging_folder.path}/label={batch.label}"
            )
            if observation.get["rows"] or even_if_empty:
                staging_folder.rename(base_folder / f"batch={batch.number}")
        return observation.get["rows"]


class StateTable(StoredTable):
    """A streaming state table that compacts itself, since it is read on every micro-batch.

    Rows that do not satisfy `retain` are dropped during compaction.
    """

    def __init__(
        self, folder: Folder, schema: StructType, retain: Column | None = None
    ) -> None:
        super().__init__(folder, schema)
        self.retain = retain

    def append(
        self, rows: DataFrame, label: str | None = None, number: int | None = None
    ) -> int:
        # Skip compaction on a replay: `read_touched_by` needs the latest batch to stay separate.
        if len(self.live_batches()) >= MAX_LIVE_BATCHES and not (
            label and self._recent(label)
        ):
            self.rewrite(
                lambda df: df if self.retain is None else df.filter(self.retain)
            )
        return super().append(rows, label, number)

    def read_touched_by(self, label: str, keys: Sequence[str]) -> DataFrame:
        """Read the rows of the latest batch, `label`, plus earlier rows with matching keys."""
        batch_rows = self.read_recent(label)
        affected_keys = batch_rows.select(*keys).distinct()
        return batch_rows.union(
            lookup_join(self.read_before(label), affected_keys, keys, "left_semi")
        )

    def _fold_spans(self, number: int) -> Iterator[int]:
        """Return no spans, because state tables are compacted through snapshots instead."""
        return iter(())


class UpsertTable(StateTable):
    """A merge-on-read table in which each append replaces all earlier rows with the same keys.

    Updates write only the changed keys, and reads select the latest batch for each key.
    """

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str]) -> None:
        super().__init__(folder, schema)
        self.keys = tuple(keys)

    def read(self, keys_in: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys present in `keys_in`."""
        batches = self.live_batches()
        rows = self.rows_of(batches, "batch")
        if keys_in is not None:
            rows = lookup_join(
                rows, keys_in.select(*self.keys).distinct(), self.keys, "left_semi"
            )
        if len(batches) > 1:
            latest_per_key = rows.groupBy(*self.keys).agg(F.max("batch").alias("batch"))
            rows = lookup_join(rows, latest_per_key, [*self.keys, "batch"], "left_semi")
        return rows.drop("batch")

    def with_stored_rows(self, changes: DataFrame) -> DataFrame:
        """Union `changes` with the current rows for the same keys, as input to a merge."""
        if not self.exists():
            return changes
        changes = checkpoint(changes)
        return changes.unionByName(self.read(keys_in=changes))
