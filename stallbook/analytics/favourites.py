"""Customer preferences by category and craftsman, and the promotion reports derived from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stallbook.functions.measures import total_amount
from stallbook.model import TOTAL
from stallbook.operators.joins import materialize_unless_small, skew_join
from stallbook.operators.numbering import add_row_numbers
from stallbook.operators.shelves import get_unowned_candidates
from stallbook.operators.winners import (
    top_n_per_group,
    frequency_profile,
    most_frequent,
)
from stallbook.session import run_concurrently
from stallbook.storage.scratch import stage
from stallbook.warehouse.star import Star


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend, order share and rank per category. Tied categories share a rank.

    ``is_top`` flags the category shown in the mart: rank 1, with ties broken alphabetically.
    """
    orders = Star.read(spark, data_dir).orders(
        "customer_id", "product_type", "product_price"
    )
    counts = (
        orders.where("product_type is not null")
        .groupBy("customer_id", "product_type")
        .agg(F.count("*").alias("count_product"), F.sum("product_price").alias("money"))
    )
    by_customer = Window.partitionBy("customer_id")
    return counts.withColumns(
        {
            "share": F.col("count_product") / F.sum("count_product").over(by_customer),
            "category_rank": F.rank().over(
                by_customer.orderBy(F.desc("count_product"))
            ),
            "is_top": F.row_number().over(
                by_customer.orderBy(F.desc("count_product"), "product_type")
            )
            == 1,
        }
    )


def craftsman_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend, order share and rank per craftsman. Tied craftsmen share a rank.

    Ranks each customer's distinct order counts to avoid window skew, as wholesalers buy from nearly every craftsman.
    """
    orders = Star.read(spark, data_dir).orders(
        "customer_id", "craftsman_id", "product_price"
    )
    grouped_orders = orders.groupBy("customer_id", "craftsman_id")
    counts = stage(
        grouped_orders.agg(
            F.count("*").alias("count_order"), total_amount().alias("money")
        )
    )

    join_keys = ["customer_id", "count_order"]
    by_customer = Window.partitionBy("customer_id")
    num_tied = F.col("count")
    share = F.col("count_order") / F.sum(F.col("count_order") * num_tied).over(
        by_customer
    )
    rank = (
        F.sum(num_tied).over(by_customer.orderBy(F.desc("count_order"))) - num_tied + 1
    )
    ranks = (
        counts.groupBy(*join_keys)
        .count()
        .select(*join_keys, share.alias("share"), rank.alias("craftsman_rank"))
    )
    return skew_join(counts, ranks, join_keys, by=["craftsman_id"]).select(
        *counts.columns, "share", "craftsman_rank"
    )


def favourite_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's all-time top craftsman by order count, along with order and tie counts."""
    orders = Star.read(spark, data_dir).orders("customer_id", "craftsman_id")
    return frequency_profile(orders, "customer_id", "craftsman_id").withColumnsRenamed(
        {
            "top_item": "top_craftsman",
            "top_rows": "top_orders",
            "tied_items": "tied_craftsmen",
            "items": "craftsmen",
            "rows": "count_order",
        }
    )


def mixed_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per customer, how much a legacy mart joined only on the customer key overstates rows and spend.

    That join duplicates each month for every combination of tied top category and craftsman. This report computes
    the fan-out without generating the duplicates, to help reconcile legacy figures with current ones.
    """
    star = Star.read(spark, data_dir)
    orders = star.shared_orders(
        "customer_id", "craftsman_id", "month", "product_type", "product_price"
    )
    monthly_spend = orders.groupBy("customer_id", "month").agg(
        F.sum("product_price").alias("money")
    )
    spend = monthly_spend.groupBy("customer_id").agg(
        F.count("*").alias("periods"), F.sum("money").alias("money")
    )
    category_ties = frequency_profile(orders, "customer_id", "product_type").select(
        "customer_id", "tied_items"
    )
    craftsman_counts = orders.groupBy("customer_id").agg(
        F.count_distinct("craftsman_id").alias("craftsmen")
    )

    fan_out = F.col("tied_items") * F.col("craftsmen")
    total_spend = F.col("money").cast(TOTAL)
    return (
        spend.join(category_ties, "customer_id")
        .join(craftsman_counts, "customer_id")
        .select(
            "customer_id",
            "periods",
            F.col("tied_items").alias("top_categories"),
            "craftsmen",
            (F.col("periods") * fan_out).alias("legacy_rows"),
            (F.col("periods") * (fan_out - 1)).alias("surplus_rows"),
            total_spend.alias("true_money"),
            (total_spend * fan_out).cast(DecimalType(38, 2)).alias("legacy_money"),
        )
    )


def favourite_craftsman_offers(
    spark: SparkSession, data_dir: str, offers: int = 3
) -> DataFrame:
    """Recommend the most popular products from each customer's favourite craftsman, excluding past purchases."""
    orders = Star.read(spark, data_dir).shared_orders(
        "customer_id", "craftsman_id", "product_id"
    )
    buyer_counts = orders.groupBy("craftsman_id", "product_id").agg(
        F.count_distinct("customer_id").alias("buyers")
    )
    favourites, craftsman_products, purchases = run_concurrently(
        spark,
        lambda: stage(
            most_frequent(orders, "customer_id", "craftsman_id", "craftsman_id")
        ),
        lambda: stage(buyer_counts),
        lambda: stage(orders.select("customer_id", "product_id").distinct()),
    )
    popularity_order = [F.desc("buyers"), "product_id"]
    candidates = get_unowned_candidates(
        favourites,
        craftsman_products,
        purchases,
        buyer="customer_id",
        shelf="craftsman_id",
        item="product_id",
        best_first=popularity_order,
        count=offers,
    )
    top_offers = top_n_per_group(
        candidates, ["customer_id"], popularity_order, offers, "offer_rank"
    )
    return top_offers.select(
        "customer_id", "offer_rank", "craftsman_id", "product_id", "buyers"
    )


def control_group(
    spark: SparkSession, data_dir: str, campaign: str = "default", one_in: int = 10
) -> DataFrame:
    """Flag a deterministic sample of customers, stratified by favourite category, as a campaign's control group.

    Customers are sorted by category, then by a hash of the campaign and customer id. Flagging every ``one_in``-th
    row (10% by default) keeps each stratum within one customer of its proportional share.
    """
    orders = Star.read(spark, data_dir).orders("customer_id", "product_type")
    strata = stage(most_frequent(orders, "customer_id", "product_type", "stratum"))
    # Wrap the stratum in a struct to make the join null-safe.
    strata = strata.select("customer_id", F.struct("stratum").alias("wrapped"))
    numbered = add_row_numbers(
        strata,
        ["wrapped", F.xxhash64(F.lit(campaign), "customer_id"), "customer_id"],
        "place",
    )
    stratum_sizes = materialize_unless_small(
        strata.groupBy("wrapped").agg(F.count("*").alias("stratum_size"))
    )
    return skew_join(numbered, stratum_sizes, ["wrapped"], by=["customer_id"]).select(
        "customer_id",
        "wrapped.stratum",
        "stratum_size",
        (F.col("place") % one_in == 0).alias("in_control"),
    )
