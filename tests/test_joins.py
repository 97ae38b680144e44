"""Tests that skew-aware joins match plain joins and distribute a hot key across tasks."""

import pytest
from pyspark.sql import functions as F

from stallbook.operators.joins import (
    SALT,
    HotKeys,
    fan_out_join,
    flag_orphans,
    skew_join,
    drop_orphans,
)
from stallbook.session import settings
from stallbook.storage.scratch import stage
from tests.comparison import collect_sorted_rows

HOT_KEY = 7


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which a third of the rows have the hot key and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, HOT_KEY).when(
        F.col("id") % 100 != 1, F.col("id") % 2000
    )
    return stage(spark.range(6000).withColumn("key", key))


@pytest.fixture(scope="module")
def lookup(spark):
    return stage(
        spark.range(5, 2100).selectExpr("id as key", "md5(string(id)) as value")
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(rows, lookup, how):
    duplicated_lookup_df = lookup.unionByName(lookup.where("key < 10"))
    assert collect_sorted_rows(
        skew_join(rows, duplicated_lookup_df, ["key"], how, by=["id"])
    ) == collect_sorted_rows(rows.join(duplicated_lookup_df, "key", how))


@pytest.mark.usefixtures("no_broadcasts", "many_tasks")
def test_hot_key_is_distributed_across_tasks(rows, lookup):
    for joined_df in (
        skew_join(rows, lookup, ["key"], by=["id"]),
        fan_out_join(lookup, rows, ["key"], by=["id"]),
    ):
        hot_rows_df = joined_df.withColumn("task", F.spark_partition_id()).where(
            F.col("key") == HOT_KEY
        )
        rows_per_task = [
            row["count"] for row in hot_rows_df.groupBy("task").count().collect()
        ]
        assert sum(rows_per_task) > 2000
        assert max(rows_per_task) < sum(rows_per_task) / 3


def test_lookup_rows_are_replicated_in_proportion_to_key_frequency(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "case when id < 100000 then 1 when id < 101000 then 2 else id end as key"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        hot_keys = HotKeys.find(skewed_df, ["key"])
    salt_counts_df = (
        hot_keys.replicate(spark.range(1, 4).toDF("key"))
        .groupBy("key")
        .agg(F.count_distinct(SALT))
    )
    assert collect_sorted_rows(salt_counts_df) == [(1, 1600), (2, 16), (3, 1)]


def test_skew_join_rejects_full_outer_join(rows, lookup):
    with pytest.raises(ValueError, match="full join"):
        skew_join(rows, lookup, ["key"], "full", by=["id"])


@pytest.mark.parametrize("threshold", ["-1", "4k", "10m"])
@pytest.mark.parametrize("with_hot_key", [True, False])
def test_fan_out_join_matches_left_join(spark, rows, threshold, with_hot_key):
    keys_df = spark.range(-3, 12).toDF("key")
    rows = rows if with_hot_key else rows.where(F.col("key") != HOT_KEY)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert collect_sorted_rows(
            fan_out_join(keys_df, rows, ["key"], by=["id"])
        ) == collect_sorted_rows(keys_df.join(rows, "key", "left"))


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize("known_keys", ["true", f"key != {HOT_KEY}"])
def test_flags_and_drops_rows_without_matching_key(
    spark, rows, lookup, threshold, known_keys
):
    known_keys_df = lookup.where(known_keys).select("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        flagged_df = flag_orphans(
            rows, known_keys_df, "lost", by=["id"], keys_from=rows
        )
        assert collect_sorted_rows(
            flagged_df.where("lost").drop("lost")
        ) == collect_sorted_rows(rows.join(known_keys_df, "key", "left_anti"))
        matched_df = drop_orphans(rows, known_keys_df, by=["id"], keys_from=rows)
        assert collect_sorted_rows(matched_df) == collect_sorted_rows(
            rows.join(known_keys_df, "key", "left_semi")
        )
