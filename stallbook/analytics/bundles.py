"""Frequent itemset mining over product categories, for bundles and cross-selling."""

import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.storage.scratch import stage, stage_and_measure
from stallbook.warehouse.star import Star


def frequent_category_sets(
    spark: SparkSession, data_dir: str, min_support: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return all sets of two or more categories that occur in at least ``min_support`` of customer baskets.

    ``lift`` is the ratio of a set's support to its expected support if the categories were bought independently.
    """
    orders = (
        Star.read(spark, data_dir)
        .orders("customer_id", "product_type")
        .where("product_type is not null")
    )
    # Basket size is bounded by the number of categories rather than orders, even for a wholesaler.
    baskets = (
        orders.groupBy("customer_id")
        .agg(F.collect_set("product_type").alias("items"))
        .select("items")
    )
    baskets, metrics = stage_and_measure(baskets, size=F.count("*"))
    num_baskets = max(metrics["size"], 1)

    # Lower the minimum count by 0.5 so that rounding can't drop an itemset exactly at the threshold.
    fp_growth = FPGrowth(
        minSupport=(math.ceil(min_support * num_baskets) - 0.5) / num_baskets
    )
    itemsets = stage(fp_growth.fit(baskets).freqItemsets)
    itemsets = itemsets.withColumns(
        {"set_size": F.size("items"), "support": F.col("freq") / num_baskets}
    )

    item_support = itemsets.where("set_size = 1").select(
        F.col("items")[0].alias("item"), F.col("support").alias("alone")
    )
    exploded = (
        itemsets.where("set_size > 1")
        .withColumn("item", F.explode("items"))
        .join(item_support, "item")
    )
    expected_support = exploded.groupBy(*itemsets.columns).agg(
        F.product("alone").alias("if_independent")
    )
    return expected_support.select(
        F.array_join(F.array_sort("items"), "|").alias("categories"),
        "set_size",
        F.col("freq").alias("customers"),
        "support",
        (F.col("support") / F.col("if_independent")).alias("lift"),
    )
