"""Filter predicates shared across jobs."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet."""
    return reduce(and_, [col(name).isNotNull() for name in col_names])


def is_positive_finite(value: Column) -> Column:
    """Check that a value is positive and finite. NaN fails, as Spark sorts it above infinity."""
    return (value > 0) & (value < float("inf"))


def is_pending(threshold: Decimal) -> Column:
    """Check whether a ledger row is pending notification.

    A null flag does not count as unsent. Unlike in detection, the threshold is inclusive.
    """
    return (col("email_notified") == lit(False)) & (
        col("total_damage_cost") >= threshold
    )
