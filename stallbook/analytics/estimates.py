"""Approximate dashboard metrics from fixed-size sketches. Each runs in a single pass and shuffles only sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import month_number, format_period
from stallbook.model import DIMENSIONS, FACT, PRICE
from stallbook.warehouse.star import Star, read_table

# 2^12 hashes per sketch: exact up to 4,096 customers, with a standard error of 1.6% above that.
_DISTINCT_SKETCH_BITS = 12

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Tracking this many ids keeps the error of each count below 0.05% of the total rows.
_MAX_TRACKED_IDS = 6000
_SKETCHES_PER_MERGE = 1000


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category for each month and for the trailing twelve months that include it.

    Theta sketches keep the smallest hashes, so an estimate depends only on the set of customers, not on
    row order or duplicates. The twelve-month estimate comes from a union of the monthly sketches.
    """
    orders = (
        Star.read(spark, data_dir)
        .dated()
        .orders("product_type", "month", "customer_id")
    )
    monthly_sketches = orders.groupBy("product_type", "month").agg(
        F.count("*").alias("count_order"),
        F.theta_sketch_agg("customer_id", _DISTINCT_SKETCH_BITS).alias("buyers"),
    )
    trailing_year_window = (
        Window.partitionBy("product_type")
        .orderBy(month_number("month"))
        .rangeBetween(-11, 0)
    )
    trailing_year_sketch = F.theta_union_agg("buyers", _DISTINCT_SKETCH_BITS).over(
        trailing_year_window
    )
    return monthly_sketches.select(
        "product_type",
        format_period("month").alias("report_period"),
        "count_order",
        F.theta_sketch_estimate("buyers").alias("customers_month"),
        F.theta_sketch_estimate(trailing_year_sketch).alias("customers_12_months"),
    )


def order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of order price and days to completion, per category."""
    orders = Star.read(spark, data_dir).orders("product_type", "product_price", "days")
    measures = orders.select(
        "product_type", F.col("product_price").alias("price"), F.col("days").cast(PRICE)
    )
    category_quantiles = (
        measures.unpivot("product_type", None, "measure", "value")
        .where("value is not null")
        .groupBy("product_type", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return category_quantiles.withColumns(quantile_cols).drop("quantiles")


def heavy_keys(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Find customers, craftsmen and products that account for at least ``share`` of fact rows, with estimated counts.

    The cutoff is lowered to 80% of ``share`` so that sketch error can't cause false negatives.
    """
    id_columns = {spec.entity: spec.id_column for spec in DIMENSIONS}
    cutoff_share = 0.8 * share
    # Merge sketches in two levels so that no single task receives a sketch from every scan task.
    task_group = F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
    sketch_exprs = [
        F.expr(f"approx_top_k_accumulate({column}, {_MAX_TRACKED_IDS}) as {name}")
        for name, column in id_columns.items()
    ]
    combine_exprs = [
        F.expr(f"approx_top_k_combine({name}) as {name}") for name in id_columns
    ]
    partials = (
        read_table(spark, data_dir, FACT)
        .groupBy(task_group)
        .agg(F.count("*").alias("rows"), *sketch_exprs)
    )
    # Group by a constant so that an empty table yields no rows; combining zero sketches would fail.
    merged = partials.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total_orders"), *combine_exprs
    )
    top_k_cols = [
        F.expr(f"approx_top_k_estimate({name}, {int(2 / cutoff_share)})").alias(name)
        for name in id_columns
    ]
    return (
        merged.select("total_orders", *top_k_cols)
        .unpivot("total_orders", None, "entity", "top")
        .select(
            "entity",
            F.inline("top").alias("entity_id", "estimated_orders"),
            "total_orders",
        )
        .where(F.col("estimated_orders") >= cutoff_share * F.col("total_orders"))
    )
