"""Schema validation and column completeness metrics for the source tables."""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from dockwatch.sources.catalog import Source, Sources
from dockwatch.sources.schemas import ALL_SCHEMAS, SOURCE_SCHEMAS, TEXT


class SchemaError(ValueError):
    """Raised when a source does not match its declared schema."""


def find_schema_errors(name: str, actual_schema: StructType) -> list[str]:
    """Return an error for each missing column or type mismatch. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in ALL_SCHEMAS[name]:
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"{name}.{field.name} is missing")
        elif actual != field.dataType:
            expected = field.dataType.simpleString()
            errors.append(
                f"{name}.{field.name} is {actual.simpleString()}, expected {expected}"
            )
    return errors


def validate_schemas(
    sources: Sources,
    required: Collection[str] = tuple(SOURCE_SCHEMAS),
    optional: Collection[str] = tuple(ALL_SCHEMAS),
) -> None:
    """Raise one error listing every missing column, type mismatch and missing `required` table.

    Without this check, reading Parquet with a declared schema fills missing columns with nulls.
    The `optional` tables are validated only if they exist.
    """

    def find_table_errors(name: str) -> list[str]:
        if name not in sources:
            return [f"{name} is missing"] if name in required else []
        try:
            return find_schema_errors(name, sources.stored_schema(name))
        except AnalysisException as error:
            has_no_files = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            return (
                [] if has_no_files else [f"{name} cannot be read: {error.getMessage()}"]
            )

    names = [name for name in ALL_SCHEMAS if name in required or name in optional]
    with ThreadPoolExecutor() as pool:  # Reading each table's Parquet footer is a small Spark job.
        errors = [
            message
            for result in pool.map(find_table_errors, names)
            for message in result
        ]
    if errors:
        raise SchemaError("; ".join(errors))


def compute_column_completeness(name: str, df: DataFrame) -> DataFrame:
    """Count rows, nulls and empty or space-padded strings for each column in a single scan."""
    metric_exprs = []
    for field in df.schema:
        column = f"`{field.name}`"
        is_empty_or_padded = (
            f"{column} = '' OR {column} LIKE ' %' OR {column} LIKE '% '"
        )
        metric_exprs.append(f"""struct(
                '{name}' AS table_name,
                '{field.name}' AS column_name,
                count(*) AS row_count,
                count(*) - count({column}) AS null_count,
                count_if({is_empty_or_padded if field.dataType == TEXT else "false"}) AS untidy_count
            )""")
    return df.selectExpr(f"array({', '.join(metric_exprs)}) AS reports").select(
        inline("reports")
    )


def source_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Fail if a source has the wrong schema; otherwise report the completeness of every column."""
    sources = Sources(spark, source)
    validate_schemas(sources)
    reports = [
        compute_column_completeness(name, sources[name]) for name in SOURCE_SCHEMAS
    ]
    return reduce(DataFrame.union, reports)
