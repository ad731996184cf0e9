"""State that the alert jobs persist between runs, stored under one folder."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame

from dockwatch.folders import Folder, get_state_folder
from dockwatch.sources.catalog import Sources
from dockwatch.sources.schemas import DOUBLE, LONG, OPTIONAL_SCHEMAS, TEXT, columns
from dockwatch.sources.validation import validate_schemas
from dockwatch.storage.history import Run, RunHistory
from dockwatch.storage.ledger import Ledger
from dockwatch.storage.outbox import Outbox
from dockwatch.storage.tables import StoredTable

# Alerts that a run failed to deliver. The error is recorded in the run history.
UNSENT_ALERT_SCHEMA = columns(
    run_id=TEXT,
    wh_id=TEXT,
    po_number=TEXT,
    item_number=TEXT,
    total_units=LONG,
    total_damage_cost=DOUBLE,
)


class AlertState:
    """The ledger, outbox, run history and audit table of failed deliveries."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.ledger = Ledger(folder / "ledger")
        self.outbox = Outbox(folder / "outbox")
        self.history = RunHistory(folder / "runs")
        self.unsent = StoredTable(folder / "unsent", UNSENT_ALERT_SCHEMA)

    @classmethod
    def open(cls, sources: Sources, state_dir: str | None) -> AlertState:
        """Open the state and seed its ledger if needed, without recording a run."""
        state = cls(get_state_folder(sources.spark, state_dir))
        state._adopt_ledger(sources)
        return state

    @contextmanager
    def running(
        self,
        job_name: str,
        run_time: datetime,
        sources: Sources,
        input_tables: Collection[str] = (),
    ) -> Iterator[Run]:
        """Record a job run, validating the schemas of `input_tables` before any data is written."""
        with self.history.recording(job_name, run_time) as run:
            validate_schemas(
                sources, input_tables, optional=OPTIONAL_SCHEMAS if input_tables else ()
            )
            self._adopt_ledger(sources)
            yield run

    def _adopt_ledger(self, sources: Sources) -> None:
        """Seed the ledger from the `alert_ledger` source table if no ledger exists yet.

        Without that table, the first insert creates the ledger. This way, a run that fails earlier
        (e.g. on a mistyped source path) leaves no empty ledger that would block seeding later.
        """
        if "alert_ledger" in sources and not self.ledger.exists():
            validate_schemas(sources, ["alert_ledger"], optional=())
            self.ledger.create(sources["alert_ledger"])


def read_ledger(sources: Sources, state_dir: str | None) -> DataFrame:
    """Read the ledger for reporting, from `state_dir` if given or else from the source table."""
    if state_dir is None:
        return sources["alert_ledger"]
    ledger = AlertState(Folder(sources.spark, state_dir)).ledger
    if not ledger.exists():
        raise FileNotFoundError(f"{state_dir} holds no ledger")
    return ledger.read()
