"""Append externally computed rows to the customer mart, such as months migrated from a legacy report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.measures import total_amount
from stallbook.marts.refresh import CustomerMart
from stallbook.model import BIGINT, ConstraintError
from stallbook.operators.constraints import flag_violations


def try_append_batch(mart: CustomerMart, batch: DataFrame) -> DataFrame:
    """Append a batch atomically, rejecting all of it on a constraint violation, and return a one-row summary.

    ``bad_rows`` counts the input rows with a missing required value or a non-unique id. The control
    totals come from rereading the mart after the attempt.
    """
    input_count, bad_count = (
        flag_violations(batch, mart.read(), mart.spec, "bad")
        .agg(F.count("*"), F.count_if("bad"))
        .first()
    )
    try:
        mart.table.append(batch)
        published = True
    except ConstraintError:
        published = False
    mart_df = CustomerMart(mart.spark, mart.folder).read()
    # Count distinct ids separately from the totals to avoid shuffling partial sums for every id.
    distinct_ids = mart_df.agg(F.count_distinct("id")).scalar()
    return mart_df.agg(
        F.count("*").alias("mart_rows"),
        total_amount("customer_money").alias("customer_money"),
    ).select(
        F.lit(input_count).cast(BIGINT).alias("offered_rows"),
        F.lit(bad_count).cast(BIGINT).alias("bad_rows"),
        F.lit(published).alias("published"),
        "mart_rows",
        distinct_ids.alias("distinct_ids"),
        "customer_money",
    )
