"""Stage the source rows and quarantine those with null key columns, which can never match a warehouse key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.rows import all_not_null, null_columns
from stallbook.model import ORDER_KEY, SOURCE_ROWS, TEXT, ConstraintError, TableSpec
from stallbook.session import map_concurrently, run_concurrently
from stallbook.sources.systems import SYSTEMS, SourceSystem, source_rows
from stallbook.storage.scratch import create_scratch_folder
from stallbook.storage.table import Table, find_missing_columns

ACCEPTED = TableSpec("accepted_orders", SOURCE_ROWS.types, required=ORDER_KEY)
QUARANTINE = TableSpec(
    "quarantined_orders", {**SOURCE_ROWS.types, "missing_columns": TEXT}
)


def filter_accepted_rows(rows: DataFrame) -> DataFrame:
    """Return the source rows with no nulls in the order key."""
    return rows.where(all_not_null(ORDER_KEY))


def rejected(rows: DataFrame, key: Sequence[str] = ORDER_KEY) -> DataFrame:
    """Return the source rows with null ``key`` columns, listing those columns alphabetically in ``missing_columns``."""
    return rows.where(~all_not_null(key)).withColumn(
        "missing_columns", null_columns(sorted(key))
    )


def require_columns(
    spark: SparkSession, data_dir: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> None:
    """Raise ``ConstraintError`` if an extract is missing a column, which Spark would read and load as nulls."""
    extracts = [spec for system in systems for spec in system.tables]
    missing_by_table = map_concurrently(
        spark, extracts, lambda spec: find_missing_columns(spark, data_dir, spec)
    )
    if missing_columns := [
        f"{spec.name}.{name}"
        for spec, names in missing_by_table.items()
        for name in names
    ]:
        raise ConstraintError(f"the extracts lack {', '.join(missing_columns)}")


def stage_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    systems: Sequence[SourceSystem] = SYSTEMS,
) -> DataFrame:
    """Overwrite the wide staging table with the distinct orders from all systems, and return it."""
    staging = Table(spark, output_dir or create_scratch_folder(spark), SOURCE_ROWS)
    staging.overwrite(source_rows(spark, data_dir, systems))
    return staging.read()


def validate_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the staged source rows into accepted and quarantine tables, and return the quarantined rows."""
    folder = output_dir or create_scratch_folder(spark)
    rows = stage_sources(spark, data_dir, folder)
    quarantine = Table(spark, folder, QUARANTINE)
    run_concurrently(
        spark,
        lambda: quarantine.put(rejected(rows), "validation"),
        lambda: Table(spark, folder, ACCEPTED).overwrite(filter_accepted_rows(rows)),
    )
    return quarantine.read(["validation"])
