"""Detect, record, alert on and analyse high-cost damage in warehouse receipts using Spark."""

import logging

from dockwatch.session import build_session
from dockwatch.settings import DEFAULTS, Routing, Settings
from dockwatch.sources.catalog import Sources

__all__ = ["DEFAULTS", "Routing", "Settings", "Sources", "build_session"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
