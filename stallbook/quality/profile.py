"""Column profiling, for exploring a source before it is mapped into the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from stallbook.model import BIGINT, EXT_CUSTOMERS, EXT_ORDERS, TEXT
from stallbook.operators.joins import union_all
from stallbook.storage.table import read_parquet


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return per-column null and exact distinct counts, plus blank count and max length for text, or else min/max."""
    summary = rows.agg(
        F.array(*map(_summarize_column, rows.schema)).alias("columns")
    ).select(F.inline("columns"))
    # Unpivoting to one narrow row per cell gives a far cheaper shuffle than one count_distinct per column.
    unpivoted = rows.select(*(F.col(name).cast(TEXT) for name in rows.columns)).unpivot(
        [], None, "column_name", "value"
    )
    distinct_counts = (
        unpivoted.where("value is not null").distinct().groupBy("column_name").count()
    )
    return summary.join(distinct_counts, "column_name", "left").select(
        "column_name",
        "row_count",
        "null_count",
        F.coalesce("count", F.lit(0)).alias("distinct_count"),
        "blank_count",
        "max_length",
        "min_value",
        "max_value",
    )


def external_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``profile_columns`` on both of the external site's tables."""
    return union_all(
        profile_columns(read_parquet(spark, data_dir, spec)).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in (EXT_ORDERS, EXT_CUSTOMERS)
    )


def _summarize_column(field: StructField) -> Column:
    value, null = F.col(field.name), F.lit(None)
    is_text = field.dataType == TEXT
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        (F.count_if(F.trim(value) == "") if is_text else null)
        .cast(BIGINT)
        .alias("blank_count"),
        (F.max(F.length(value)) if is_text else null).cast("int").alias("max_length"),
        (null if is_text else F.min(value)).cast(TEXT).alias("min_value"),
        (null if is_text else F.max(value)).cast(TEXT).alias("max_value"),
    )
