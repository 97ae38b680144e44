"""SCD Type 2 history of dimension attributes. The load overwrites them, so history is rebuilt from source orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from stallbook.functions.rows import all_not_null
from stallbook.model import DATE, DIMENSIONS, PRICE, PRODUCT, TEXT, TableSpec
from stallbook.operators.joins import union_all
from stallbook.sources.systems import SYSTEMS
from stallbook.storage.scratch import create_scratch_folder
from stallbook.storage.table import Table, read_parquet

_KEY = {"entity": TEXT, "key_name": TEXT, "key_detail": TEXT, "key_price": PRICE}
_ATTRIBUTES = {"address": TEXT, "birthday": DATE, "product_type": TEXT}

HISTORY = TableSpec(
    "dimension_history",
    {
        **_KEY,
        "version_no": IntegerType(),
        **_ATTRIBUTES,
        "valid_from": DATE,
        "valid_to": DATE,
    },
    required=("entity", "key_name", "key_detail", "version_no", "valid_from"),
)


def dimension_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of a person's address and birthday and of a product's category.

    Only attributes stored on the orders themselves are used, since lookup tables hold only current values. Same-day
    conflicts resolve to the greatest values. A version is valid from its first day until the next version starts,
    and reverting to earlier values creates a new version. Orders are aggregated by day first, so each window
    partition holds at most one row per day.
    """
    observations_df = union_all(
        _extract_observations(read_parquet(spark, data_dir, system.orders))
        for system in SYSTEMS
    )
    daily_df = observations_df.groupBy(*_KEY, "valid_from").agg(
        F.max("values").alias("values")
    )
    key_window = Window.partitionBy(*_KEY).orderBy("valid_from")
    changes_df = daily_df.withColumn("before", F.lag("values").over(key_window)).where(
        "values is distinct from before"
    )
    versions_df = changes_df.select(
        *_KEY,
        F.row_number().over(key_window).alias("version_no"),
        "values.*",
        "valid_from",
        F.lead("valid_from").over(key_window).alias("valid_to"),
    )
    table = Table(spark, output_dir or create_scratch_folder(spark), HISTORY)
    table.overwrite(versions_df)
    return table.read()


def _extract_observations(orders: DataFrame) -> DataFrame:
    """Explode each dated order into one row per dimension whose full natural key it contains, in a single scan."""
    observation_structs = [
        _to_observation_struct(spec)
        for spec in DIMENSIONS
        if set(spec.key) <= set(orders.columns)
    ]
    return orders.select(F.inline(F.array_compact(F.array(*observation_structs))))


def _to_observation_struct(spec: TableSpec) -> Column:
    key_exprs = (f"'{spec.entity}'", *spec.key, "null")[: len(_KEY)]
    attribute_exprs = (
        ("null", "null", *spec.attributes)
        if spec is PRODUCT
        else (*spec.attributes, "null")
    )

    def cast_to_schema(exprs: tuple[str, ...], schema: dict) -> list[Column]:
        return [
            F.expr(expr).cast(schema[name]).alias(name)
            for expr, name in zip(exprs, schema, strict=True)
        ]

    valid_from = F.col("order_created_date").alias("valid_from")
    observation = F.struct(
        *cast_to_schema(key_exprs, _KEY),
        valid_from,
        F.struct(*cast_to_schema(attribute_exprs, _ATTRIBUTES)).alias("values"),
    )
    return F.when(all_not_null([*spec.key, "order_created_date"]), observation)
