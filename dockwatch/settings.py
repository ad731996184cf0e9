"""Business rules and run parameters shared by all jobs and reports."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Routing:
    """Sender, recipients and subject of a digest email."""

    sender: str = "alerts@example.invalid"
    recipients: tuple[str, ...] = (
        "receiving@example.invalid",
        "claims@example.invalid",
    )
    subject: str = "Damages Over $1K - New Instances Detected"


@dataclass(frozen=True)
class Settings:
    """Run configuration, including the reference time and the receipt damage alert criteria.

    `clock` is a fixed timestamp, so every step of a run uses the same "now" and runs are
    reproducible. It is timezone-naive, like the source timestamps.
    """

    clock: datetime

    # An incident alerts if it began within `lookback` and costs strictly more than `threshold`.
    lookback: timedelta = timedelta(hours=24)
    threshold: Decimal = Decimal(1000)
    recent_window: timedelta = timedelta(minutes=5)

    # If set, lookup rows are deduplicated and ties resolve to the highest cost.
    dedupe_lookups: bool = False

    # Warehouse and purchasing system codes used to filter the source rows.
    damage_type: str = "183"
    receipt_type: str = "151"
    po_pattern: str = "%RS%"
    site_type: str = "FC"
    reason_type: str = "RECEIPT DAMAGED"
    deal_status: str = "ACCEPTED"
    reconcile_from: datetime = datetime(2024, 1, 1)

    # Digests list at most `page_rows` alerts each.
    page_rows: int = 20
    routing: Routing = Routing()

    # Streams stop after processing available data unless `poll_interval` is set.
    # `files_per_arrival` caps the files per micro-batch; if unset, the backlog is a single batch.
    poll_interval: timedelta | None = None
    files_per_arrival: int | None = None

    def __post_init__(self) -> None:
        if self.clock.tzinfo is not None:
            raise ValueError(
                "clock must have no time zone, like the timestamps in the sources"
            )
        if min(self.lookback, self.recent_window) < timedelta(0):
            raise ValueError("lookback and recent_window must not be negative")
        if not math.isfinite(self.threshold):
            raise ValueError("threshold must be a finite number")
        if self.page_rows < 1:
            raise ValueError("page_rows must be at least 1")

    @property
    def today(self) -> date:
        return self.clock.date()

    @property
    def window_start(self) -> datetime:
        """The earliest event time that can trigger an alert. The window has no upper bound."""
        return self.clock - self.lookback


# The default clock is pinned to the timestamp of the sample extract to keep results
# reproducible. The CLI uses the wall clock instead.
DEFAULTS = Settings(clock=datetime(2024, 3, 20, 14))
