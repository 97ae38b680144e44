"""Build a table's data dictionary from its stored metadata."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.storage.table import Table


def describe_columns(table: Table) -> DataFrame:
    """Return one row per column with its position, type, constraints, description and non-null count."""
    column_structs = [
        F.struct(
            F.lit(table.spec.name).alias("table_name"),
            F.lit(position).alias("position"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(not field.nullable).alias("required"),
            F.lit(field.name == table.stored_primary_key).alias("is_primary_key"),
            F.count("*").alias("row_count"),
            F.lit(field.metadata.get("comment")).cast("string").alias("description"),
            F.count(field.name).alias("filled_rows"),
        )
        for position, field in enumerate(table.stored_schema, start=1)
    ]
    return (
        table.read()
        .agg(F.array(*column_structs).alias("columns"))
        .select(F.inline("columns"))
    )
