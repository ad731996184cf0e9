"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`date_format`, `date_trunc` and `unix_micros` first convert to the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers use interval arithmetic instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, substring_index

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)


def month_start(ts: datetime) -> datetime:
    return datetime(ts.year, ts.month, 1)


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def count_time_steps(start: Column, end: Column, step: timedelta) -> Column:
    """Count the `step` intervals from `start` to `end`, rounding toward negative infinity."""
    elapsed_micros = call_function("div", end - start, lit(MICROSECOND))
    step_micros = lit(step // MICROSECOND)
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, step_micros), step_micros
    )


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing `ts`, counted from the Unix epoch."""
    return count_time_steps(timestamp_literal(EPOCH), ts, width)


def floor_time(ts: Column, step: timedelta) -> Column:
    """Round `ts` down to the `step` boundary at or before it."""
    return timestamp_literal(EPOCH) + lit(step) * time_bucket(ts, step)


def ceil_time(ts: Column, step: timedelta) -> Column:
    """Round `ts` up to the `step` boundary at or after it."""
    return floor_time(ts + lit(step - MICROSECOND), step)


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp like '2024-03-05 07:08:09', truncating fractional seconds."""
    return substring_index(ts.cast("string"), ".", 1)
