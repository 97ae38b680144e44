"""Clustering of customer records that refer to the same person under different keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.rows import all_not_null
from stallbook.functions.text import normalize_case
from stallbook.model import CUSTOMER, UNKNOWN_BIRTHDAY
from stallbook.operators.components import find_component_roots
from stallbook.operators.joins import materialize_unless_small, skew_join
from stallbook.storage.scratch import stage
from stallbook.warehouse.star import read_table

# Two rows are linked if they match on all columns of any one of these keys.
_LINK_KEYS = {"by_email": ("email",), "by_person": ("name", "birthday")}


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Return the minimum customer id and the size of each customer row's connected component.

    Rows are linked if they match on email, or on name and birthday, ignoring case and surrounding
    spaces. Missing and placeholder values never match.
    """
    linked = normalized = customers.select(
        "customer_id",
        normalize_case("customer_email").alias("email"),
        normalize_case("customer_name").alias("name"),
        F.nullif("customer_birthday", F.lit(UNKNOWN_BIRTHDAY)).alias("birthday"),
    )
    # Link rows that share a key to the group's minimum id instead of pairwise.
    for link_col, key_cols in _LINK_KEYS.items():
        keyed_rows = normalized.where(all_not_null(key_cols))
        groups = keyed_rows.groupBy(*key_cols).agg(
            F.min("customer_id").alias(link_col), F.count("*").alias("rows")
        )
        duplicate_keys = materialize_unless_small(groups.where("rows > 1").drop("rows"))
        linked = skew_join(
            linked,
            duplicate_keys,
            key_cols,
            "left",
            by=["customer_id"],
            keys_like=normalized,
        )
    linked = stage(linked.select("customer_id", *_LINK_KEYS))

    # Only rows in two groups create transitive links, so the connected components graph is small.
    roots = find_component_roots(linked.where(all_not_null(_LINK_KEYS)), *_LINK_KEYS)
    customer_nodes = linked.select(
        "customer_id", F.coalesce(*_LINK_KEYS, "customer_id").alias("node")
    )
    customer_roots = skew_join(
        customer_nodes, roots, ["node"], "left", by=["customer_id"]
    )
    members = stage(
        customer_roots.select(
            "customer_id", F.coalesce("root", "node").alias("cluster_id")
        )
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return skew_join(members, cluster_sizes, ["cluster_id"], by=["customer_id"]).select(
        *members.columns, "cluster_size"
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build identity clusters for the customer dimension using ``build_identity_clusters``."""
    return build_identity_clusters(read_table(spark, data_dir, CUSTOMER))
