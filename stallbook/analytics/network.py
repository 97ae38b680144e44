"""Co-purchase and graph analytics for products and craftsmen. These reports include every fact row."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.model import FACT
from stallbook.operators.overlap import find_pairs_with_shared_buyers
from stallbook.operators.pagerank import bipartite_pagerank
from stallbook.warehouse.star import read_table


def products_bought_together(
    spark: SparkSession, data_dir: str, min_customers: int = 3
) -> DataFrame:
    """Find product pairs that at least ``min_customers`` each ordered on a single day, with buyer cosine similarity."""
    orders = read_table(spark, data_dir, FACT).where("order_created_date is not null")
    pairs = find_pairs_with_shared_buyers(
        orders,
        "product_id",
        "customer_id",
        "order_created_date",
        min_shared=min_customers,
    )
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("customers"),
        "buyers_a",
        "buyers_b",
        (
            F.col("shared")
            / F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b"))
        ).alias("cosine"),
    )


def similar_craftsmen(
    spark: SparkSession,
    data_dir: str,
    min_buyers: int = 3,
    min_jaccard: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Find craftsman pairs that meet the shared-buyer and Jaccard similarity thresholds, for cross-recommendation."""
    fact = read_table(spark, data_dir, FACT)
    pairs = find_pairs_with_shared_buyers(
        fact,
        "craftsman_id",
        "customer_id",
        min_shared=min_buyers,
        min_jaccard=min_jaccard,
    )
    return pairs.select(
        F.col("item_a").alias("craftsman_a"),
        F.col("item_b").alias("craftsman_b"),
        F.col("shared").alias("shared_buyers"),
        F.expr("shared / (buyers_a + buyers_b - shared)").alias("jaccard"),
    )


def craftsman_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each craftsman's PageRank in the bipartite customer-craftsman graph, to within 0.1%."""
    ranks = bipartite_pagerank(
        read_table(spark, data_dir, FACT), "craftsman_id", "customer_id"
    )
    return ranks.withColumnRenamed("degree", "customers")
