"""Outbox table of digests for an external mailer. The library itself does not send email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType

from dockwatch.folders import Folder
from dockwatch.sources.schemas import ALERT_LEDGER_SCHEMA, INT, LONG, TEXT, columns
from dockwatch.storage.tables import StoredTable

MESSAGE_SCHEMA = columns(
    wh_id=TEXT,
    page=INT,
    digest_id=TEXT,
    sender=TEXT,
    recipients=TEXT,
    subject=TEXT,
    row_count=LONG,
    html_body=TEXT,
    alerts=ArrayType(ALERT_LEDGER_SCHEMA),
)


class Outbox:
    """Ready-to-send digest messages, deduplicated by `digest_id`."""

    def __init__(self, folder: Folder) -> None:
        self._messages = StoredTable(folder, MESSAGE_SCHEMA)

    def post(self, messages: DataFrame, occasion: str = "digests") -> int:
        """Atomically append new messages and return how many were added.

        `occasion` is the batch label. Retries reuse it, so only recent batches with that label
        are checked for duplicates.
        """
        return self._messages.append_unseen(
            messages,
            ["digest_id"],
            occasion,
            among=lambda: self._messages.read_recent(occasion),
        )

    def read(self) -> DataFrame:
        """Return one row per message."""
        return self._messages.read().drop("alerts")

    def listed_alerts(self) -> DataFrame:
        """Return one row per alert in each message, with that message's `digest_id`."""
        return self._messages.read().select("digest_id", inline("alerts"))
