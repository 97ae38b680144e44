"""Match a source system's customers to warehouse customers, even when their natural keys differ.

Name comparison ignores case, accents and script, and tolerates one typo. Every rule requires equality on a set
of derived attributes, so matching is a many-to-one join on a hash of those attributes. There are no pairwise
comparisons, regardless of how many customers share a name, a birthday or an email.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.rows import all_not_null
from stallbook.functions.text import (
    normalize_case,
    normalize_text,
    deletion_variant_hashes,
)
from stallbook.model import CUSTOMER, EXT_CUSTOMERS, UNKNOWN_BIRTHDAY
from stallbook.operators.joins import HotKeys, fits_broadcast, skew_join
from stallbook.session import shuffle_partitions, run_concurrently
from stallbook.storage.scratch import stage
from stallbook.storage.table import read_parquet
from stallbook.warehouse.star import read_table


class MatchRule(NamedTuple):
    """Two customers match if all ``traits`` are non-null and equal. ``confidence`` only ranks the rules."""

    name: str
    confidence: float
    traits: tuple[str, ...]


EXACT_KEY_RULE = MatchRule("same key", 1.0, CUSTOMER.key)

# Ordered by descending confidence. A household shares an address, a surname and sometimes an email, so none is
# sufficient alone. Twins also share a birthday, so every rule requires a name or an email.
MATCH_RULES = (
    MatchRule("name and email", 0.99, ("name", "email")),
    MatchRule("similar name and email", 0.98, ("similar_name", "email")),
    MatchRule("name, birthday and address", 0.97, ("name", "birthday", "address")),
    MatchRule("email and birthday", 0.96, ("email", "birthday")),
    MatchRule(
        "similar name, birthday and address",
        0.95,
        ("similar_name", "birthday", "address"),
    ),
    MatchRule("given name and email", 0.92, ("given_name", "email")),
    MatchRule(
        "given name, birthday and address", 0.9, ("given_name", "birthday", "address")
    ),
    MatchRule("name and birthday", 0.88, ("name", "birthday")),
    MatchRule("similar name and birthday", 0.8, ("similar_name", "birthday")),
    MatchRule("name and address", 0.75, ("name", "address")),
)

_INCOMING_COLUMNS = ("source_customer_id", *CUSTOMER.key)

# Use two independent 64-bit hashes, because a single hash would collide across billions of signatures.
_SIGNATURE_COLUMNS = ("hash_1", "hash_2")


def propose_matches(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """For each distinct id, name and email among ``offered`` that matches, the best ``stored`` customer.

    The strongest rule decides, and then the lowest stored id. ``ambiguous`` says that this rule fits other
    stored customers too, as it does when the warehouse already holds the person twice. A key with a blank name or
    email identifies nobody, and is left to the other rules.
    """
    incoming = incoming.withColumnRenamed(
        "customer_id", "source_customer_id"
    ).distinct()
    with_valid_key = stored.where(
        normalize_case("customer_name").isNotNull()
        & normalize_case("customer_email").isNotNull()
    )
    keys = with_valid_key.groupBy(*CUSTOMER.key).agg(
        F.min("customer_id").alias("customer_id"), (F.count("*") > 1).alias("ambiguous")
    )
    incoming = stage(
        skew_join(incoming, keys, CUSTOMER.key, "left", by=["source_customer_id"])
    )
    exact = (
        incoming.where("customer_id is not null")
        .select(*_INCOMING_COLUMNS, "customer_id", "ambiguous")
        .distinct()
    )
    fuzzy = _find_best_matches(incoming.where("customer_id is null"), stored)
    matches = stage(fuzzy.unionByName(exact.withColumn("rule", F.lit(0))))
    names = stored.selectExpr(
        "customer_id", "customer_name as stored_name", "customer_email as stored_email"
    )
    rules = (EXACT_KEY_RULE, *MATCH_RULES)
    return skew_join(matches, names, ["customer_id"], by=_INCOMING_COLUMNS).select(
        *_INCOMING_COLUMNS,
        F.col("customer_id").alias("warehouse_customer_id"),
        "stored_name",
        "stored_email",
        F.lit([rule.name for rule in rules])[F.col("rule")].alias("matched_on"),
        F.lit([rule.confidence for rule in rules])[F.col("rule")].alias("confidence"),
        "ambiguous",
    )


def external_customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the external site's customers to the warehouse, tolerating a typo or a changed script, surname or email."""
    return propose_matches(
        read_parquet(spark, data_dir, EXT_CUSTOMERS),
        read_table(spark, data_dir, CUSTOMER),
    )


def _find_best_matches(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ``customer_id``, ``rule`` and ``ambiguous`` for each incoming customer matched by ``MATCH_RULES``."""
    incoming_attrs, stored_attrs = run_concurrently(
        incoming.sparkSession,
        lambda: stage(_extract_match_attributes(incoming, *_INCOMING_COLUMNS)),
        lambda: stage(_extract_match_attributes(stored, "customer_id")),
    )
    incoming_sigs = stage(_compute_signatures(incoming_attrs, *_INCOMING_COLUMNS))
    stored_sigs = _compute_signatures(stored_attrs, "customer_id")
    # When few customers are unmatched, prefilter the stored signatures with a semi join to shrink the aggregation.
    if fits_broadcast(incoming_hashes := incoming_sigs.select("hash_1")):
        stored_sigs = stored_sigs.join(incoming_hashes, "hash_1", "left_semi")
    id_ranges = stored_sigs.groupBy(*_SIGNATURE_COLUMNS).agg(
        F.min("customer_id").alias("low"), F.max("customer_id").alias("high")
    )

    # Hint a sort-merge join: Spark's size estimate ignores the explode into signatures, so auto-broadcast is unsafe.
    candidates = HotKeys.find(incoming_sigs, _SIGNATURE_COLUMNS).join(
        incoming_sigs, id_ranges.hint("merge"), "inner", by=_INCOMING_COLUMNS
    )
    lowest = F.min(F.struct("rule", "low"))
    highest = F.max(F.struct(-F.col("rule"), "high"))
    return candidates.groupBy(*_INCOMING_COLUMNS).agg(
        lowest["low"].alias("customer_id"),
        lowest["rule"].alias("rule"),
        (lowest["low"] != highest["high"]).alias("ambiguous"),
    )


def _extract_match_attributes(customers: DataFrame, *id_columns: str) -> DataFrame:
    # Each row explodes into dozens of signatures, so partitioning by input size would give too few tasks.
    repartitioned = customers.repartition(
        shuffle_partitions(customers.sparkSession), *id_columns
    )
    attributes = repartitioned.select(
        *id_columns,
        normalize_case(normalize_text("customer_name")).alias("name"),
        normalize_case(normalize_text("customer_address")).alias("address"),
        normalize_case("customer_email").alias("email"),
        F.nullif("customer_birthday", F.lit(UNKNOWN_BIRTHDAY)).alias("birthday"),
    )
    return attributes.withColumn("given_name", F.substring_index("name", " ", 1))


def _compute_signatures(attributes: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per customer, ``rule`` (numbered from 1) and signature. Equal signatures indicate a match."""

    def explode_signatures(df: DataFrame, fuzzy: bool) -> DataFrame:
        signatures = [
            _build_rule_signature(rule_number, rule)
            for rule_number, rule in enumerate(MATCH_RULES, start=1)
            if ("similar_name" in rule.traits) == fuzzy
        ]
        return df.select(*id_columns, F.inline(F.array(*signatures))).where(
            "rule is not null"
        )

    variants = attributes.withColumn(
        "similar_name", F.explode(deletion_variant_hashes("name"))
    )
    return explode_signatures(attributes, fuzzy=False).unionByName(
        explode_signatures(variants, fuzzy=True)
    )


def _build_rule_signature(rule_number: int, rule: MatchRule) -> Column:
    hashes = [
        F.xxhash64(F.lit(name), F.lit(rule_number), *rule.traits).alias(name)
        for name in _SIGNATURE_COLUMNS
    ]
    return F.struct(
        F.when(all_not_null(rule.traits), rule_number).alias("rule"), *hashes
    )
