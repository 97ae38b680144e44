"""Personalised product recommendations based on purchase history.

A customer's next order comes from one of several assortments (the ``shelf`` column): that of a craftsman they have
ordered from, or the whole market. Assortment probabilities are estimated from the customer's order counts by
absolute discounting (Ney, Essen and Kneser, 1994), with the discount estimated from how often first orders are
repeated. Within an assortment, products are weighted by their time-decayed buyer count. A product's score is the
maximum of P(assortment | customer) * P(product | assortment) over all assortments.

Unlike matrix factorisation, this avoids scoring every customer-product pair: the exact top ten are among the
highest-ranked products of the customer's own assortments.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import defaults
from stallbook.functions.measures import sum_columns
from stallbook.model import BIGINT, FACT
from stallbook.operators.joins import skew_join
from stallbook.operators.shelves import get_unowned_candidates
from stallbook.operators.winners import top_n_per_group
from stallbook.session import run_concurrently
from stallbook.storage.scratch import stage, stage_and_measure
from stallbook.warehouse.star import read_table

# A buyer's weight halves after this many days. Weights are scaled to integers so that their sums are exact.
_HALF_LIFE_DAYS = 120
_WEIGHT_SCALE = 10_000


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.RECOMMENDATION_CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Return the top-scoring products not yet purchased, for each customer with an order before the cutoff."""
    orders = read_table(spark, data_dir, FACT).where(
        F.col("order_created_date") < cutoff
    )
    affinities, product_probabilities, purchased = run_concurrently(
        spark,
        lambda: stage(_compute_customer_affinities(orders)),
        lambda: _compute_product_probabilities(orders, cutoff),
        lambda: stage(orders.select("customer_id", "product_id").distinct()),
    )
    candidates = get_unowned_candidates(
        affinities,
        product_probabilities,
        purchased,
        buyer="customer_id",
        shelf="shelf",
        item="product_id",
        best_first=[F.desc("product_chance"), "product_id"],
        count=count,
    )
    score = F.max(F.col("shelf_chance") * F.col("product_chance")).alias("score")
    scored = candidates.groupBy("customer_id", "product_id").agg(score)
    top_products = top_n_per_group(
        scored, ["customer_id"], [F.desc("score"), "product_id"], count, "place"
    )
    return top_products.select("customer_id", "place", "product_id", "score")


def _assortment_key(craftsman: Column) -> Column:
    """Build the join key for a craftsman's assortment, or the whole market if null. The struct makes it null-safe."""
    return F.struct(craftsman.cast(BIGINT).alias("craftsman_id")).alias("shelf")


def _compute_customer_affinities(orders: DataFrame) -> DataFrame:
    """Estimate the probability that a customer's next order comes from each assortment."""
    counts, metrics = stage_and_measure(
        orders.groupBy("customer_id", "craftsman_id").count(),
        once=F.count_if(F.col("count") == 1),
        twice=F.count_if(F.col("count") == 2),
    )
    discount = (metrics["once"] + 1) / (metrics["once"] + 2 * metrics["twice"] + 2)
    customers = counts.groupBy("customer_id").agg(
        F.sum("count").alias("orders"), F.count("*").alias("craftsmen")
    )
    craftsman_prob = ((F.col("count") - discount) / F.col("orders")).alias(
        "shelf_chance"
    )
    market_prob = (discount * F.col("craftsmen") / F.col("orders")).alias(
        "shelf_chance"
    )
    counts_with_totals = skew_join(
        counts, customers, ["customer_id"], by=["craftsman_id"]
    )
    market = customers.select("customer_id", _assortment_key(F.lit(None)), market_prob)
    return counts_with_totals.select(
        "customer_id", _assortment_key(F.col("craftsman_id")), craftsman_prob
    ).unionByName(market)


def _compute_product_probabilities(orders: DataFrame, cutoff: date) -> DataFrame:
    """Estimate each product's order probability within an assortment, counting each of its buyers once."""
    age_days = F.datediff(F.lit(cutoff), F.max("order_created_date"))
    weight = F.ceil(_WEIGHT_SCALE * F.pow(0.5, age_days / _HALF_LIFE_DAYS)) + 1
    buyers = orders.groupBy("craftsman_id", "product_id", "customer_id").agg(
        weight.alias("weight")
    )
    assortment_keys = F.explode(
        F.array(_assortment_key(F.col("craftsman_id")), _assortment_key(F.lit(None)))
    )
    demand = stage(
        buyers.withColumn("shelf", assortment_keys)
        .groupBy("shelf", "product_id")
        .agg(*sum_columns("weight"))
    )
    totals = demand.groupBy("shelf").agg(F.sum("weight").alias("total"))
    demand_with_totals = skew_join(demand, totals, ["shelf"], by=["product_id"])
    return demand_with_totals.select(
        "shelf",
        "product_id",
        (F.col("weight") / F.col("total")).alias("product_chance"),
    )
