"""Money helpers. Amounts are summed and compared as decimals and cast to double only for output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    format_number,
    lit,
)
from pyspark.sql.types import DecimalType


def sum_or_zero(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def format_amount(amount: Column) -> Column:
    """Format a double to the nearest cent, with no grouping or exponent: '1200.0', '1200.55'.

    Half-even rounding applies only to exact ties. `bround` would also treat 2.675 as a tie,
    although its floating-point value is slightly lower.
    """
    return call_function("format_number", amount, lit("0.0#"))


def round_to_cents(amount: Column) -> Column:
    """Round a double to the decimal shown by `format_amount`; return null for NaN or infinity."""
    return format_amount(amount).try_cast("decimal(28,2)")


def format_currency(amount: Column) -> Column:
    """Format an amount as currency, e.g. '$12,045.50'."""
    return concat(lit("$"), format_number(amount, 2))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Call this last, after all sums and comparisons."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
