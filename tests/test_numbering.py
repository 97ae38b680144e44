"""Tests that row numbers and prefix sums computed across partitions match those of a single sorted list."""

from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from stallbook.operators.numbering import (
    add_row_numbers,
    stage_numbered,
    compute_prefix_sums,
)
from tests.comparison import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize("splits", [1, 7])
def test_row_numbers_follow_code_point_order_regardless_of_partitioning(spark, splits):
    words = ["", " ", "Z", "a", "é", "～", "\U0001f33f", *(f"w{i}" for i in range(500))]
    df = spark.createDataFrame([(word,) for word in words], "word string").repartition(
        splits
    )
    expected = [
        (word, 2**40 + position) for position, word in enumerate(sorted(words), start=1)
    ]
    assert (
        collect_sorted_rows(add_row_numbers(df, ["word"], "number", after=2**40))
        == expected
    )


def test_prefix_sums_match_exclusive_running_sum(spark):
    amounts = [Decimal(i * 37 % 101 - 50) / 4 for i in range(400)]
    df = spark.createDataFrame(
        list(enumerate(amounts)), "place int, amount decimal(15, 2)"
    )
    prefix_sums_df, totals = compute_prefix_sums(
        df, ["place"], {"before": F.col("amount")}
    )
    assert [
        prefix_sum for _, _, prefix_sum in collect_sorted_rows(prefix_sums_df)
    ] == list(accumulate(amounts[:-1], initial=0))
    assert totals == {"before": sum(amounts)}


def test_staged_numbers_are_unique_and_within_the_reported_range(spark):
    skewed_df = spark.range(1000, numPartitions=6).where("id < 300 or id > 990")
    numbered_df, upper_bound, metrics = stage_numbered(
        skewed_df, "number", after=50, size=F.count("*")
    )
    numbers = {row.number for row in numbered_df.collect()}
    assert len(numbers) == metrics["size"] == 309
    assert min(numbers) > 50
    assert max(numbers) <= upper_bound
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        numbered_df.repartition(3)
    )


def test_handles_empty_input(spark):
    empty_df = spark.range(0)
    assert add_row_numbers(empty_df, ["id"], "number").isEmpty()
    assert stage_numbered(empty_df, "number", after=9).highest == 9
    assert compute_prefix_sums(
        empty_df, ["id"], {"before": F.col("id")}
    ).grand_totals == {"before": 0}
