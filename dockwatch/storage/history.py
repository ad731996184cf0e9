"""Run history table with one row per job run, including failed runs."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dockwatch.folders import Folder
from dockwatch.functions.times import timestamp_literal
from dockwatch.sources.schemas import DOUBLE, INT, LONG, TEXT, TIME, columns
from dockwatch.storage.tables import StoredTable

logger = logging.getLogger(__name__)

RUN_SCHEMA = columns(
    run_number=INT,
    run_id=TEXT,
    job=TEXT,
    clock=TIME,
    status=TEXT,
    staged_rows=LONG,
    staged_cost=DOUBLE,
    inserted_rows=LONG,
    pending_rows=LONG,
    pending_cost=DOUBLE,
    digested_rows=LONG,
    duration_seconds=DOUBLE,
    error=TEXT,
)


@dataclass
class Run:
    """Status and metrics of a run, updated as it progresses. `run_id` tags its ledger write."""

    job: str
    clock: datetime
    run_number: int | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    status: str = "succeeded"
    staged_rows: int = 0
    staged_cost: float = 0.0
    inserted_rows: int = 0
    pending_rows: int = 0
    pending_cost: float = 0.0
    digested_rows: int = 0
    duration_seconds: float = 0.0
    error: str | None = None

    def fail(self, status: str, error: BaseException) -> None:
        self.status = status
        self.error = f"{type(error).__name__}: {error}"

    def raise_if_failed(self) -> None:
        """Raise if the run recorded an error, so handled failures still reach the scheduler."""
        if self.error:
            raise RuntimeError(
                f"run {self.run_number} ended as {self.status}: {self.error}"
            )


class RunHistory:
    """Run history for one state folder. Runs are numbered from 1 in completion order."""

    def __init__(self, folder: Folder) -> None:
        self._runs = StoredTable(folder, RUN_SCHEMA)

    def exists(self) -> bool:
        return self._runs.exists()

    def read(self) -> DataFrame:
        return self._runs.read()

    @contextmanager
    def recording(self, job: str, clock: datetime) -> Iterator[Run]:
        """Time the block and persist its run metrics. Exceptions are recorded and re-raised."""
        run = Run(job, clock)
        logger.info("%s: run %s started with clock %s", job, run.run_id, clock)
        start_time = time.monotonic()
        try:
            yield run
        except BaseException as error:
            run.fail("failed", error)
            raise
        finally:
            run.duration_seconds = time.monotonic() - start_time
            logger.log(logging.ERROR if run.error else logging.INFO, "%s", run)
            self._store(run)

    def _store(self, run: Run) -> None:
        """Append the run, retrying with the next run number on a concurrent write conflict."""
        while (run_number := self._runs.newest_number() + 1) != run.run_number:
            run.run_number = run_number
            literals = [
                (
                    timestamp_literal(value)
                    if isinstance(value, datetime)
                    else lit(value)
                ).alias(name)
                for name, value in asdict(run).items()
            ]
            with suppress(FileExistsError):
                run_df = self._runs.folder.spark.range(1, numPartitions=1).select(
                    *literals
                )
                self._runs.append(run_df, number=run_number)
                return
        raise OSError(
            f"run {run_number} could not be added to {self._runs.folder.path}"
        )
