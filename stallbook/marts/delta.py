"""Detect changes in the warehouse since a load watermark.

An order has changed if its own row or the row of its customer, craftsman or product was loaded strictly
after the watermark. That predicate spans four tables, so Spark cannot push it down to any scan. The functions
here filter each table separately first.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import defaults
from stallbook.functions.dates import timestamp_literal, format_period
from stallbook.marts.customer import customer_months, is_publishable
from stallbook.marts.metrics import ORDER_COLUMNS
from stallbook.model import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    LOAD_TIME,
    PRODUCT,
    TableSpec,
)
from stallbook.operators.joins import (
    IdSet,
    KeySample,
    fits_broadcast,
    materialize_unless_small,
    skew_join,
    union_all,
)
from stallbook.storage.scratch import stage, stage_and_measure
from stallbook.warehouse.star import Star, load_time_of

# The ``Star.orders`` columns needed to plan a refresh.
HISTORY_COLUMNS = (*ORDER_COLUMNS, "last_load_dttm")


class OrderHistory(NamedTuple):
    """The selected owners' ``orders``, the ``delta`` since a watermark, and its ``latest`` load time, if any."""

    orders: DataFrame
    delta: DataFrame
    latest: datetime | None


def is_after_watermark(mark: datetime, column: str = LOAD_TIME) -> Column:
    """Return a predicate for load times after the watermark. Rows at the watermark have already been processed."""
    return F.col(column) > timestamp_literal(mark)


def get_affected_ids(
    star: Star, mark: datetime, owner: TableSpec = CUSTOMER
) -> DataFrame:
    """Return the distinct ids of customers, or craftsmen, who may have a changed order, in one fact table scan.

    Owners whose changed orders all lack a dimension row are included too: recomputing them is a no-op and is
    cheaper than filtering them out.
    """
    ids = union_all(
        _get_changed_ids(star, spec, mark).toDF("id").withColumn("of", F.lit(spec.name))
        for spec in DIMENSIONS
    )
    ids, stats = stage_and_measure(ids, tables=F.collect_set("of"))
    changed = {
        spec: ids.where(F.col("of") == spec.name).select(
            F.col("id").alias(spec.id_column)
        )
        for spec in DIMENSIONS
        if spec is owner or spec.name in stats["tables"]
    }
    owner_ids = changed.pop(owner)
    return stage(
        _filter_changed_facts(star[FACT], mark, changed)
        .select(owner.id_column)
        .union(owner_ids)
        .distinct()
    )


def stage_order_history(
    star: Star, owner_ids: DataFrame | None, mark: datetime
) -> OrderHistory:
    """Stage the orders of the given owners (all owners if None) and find those changed since the watermark.

    Joining the customer and craftsman dimensions would only add a load time, which isn't worth shuffling all orders.
    Their newer rows are looked up afterwards.
    """
    load_time_cols = [load_time_of(FACT), load_time_of(PRODUCT)]
    deferred_dims = (CUSTOMER, CRAFTSMAN)
    orders = star.orders(*ORDER_COLUMNS, *load_time_cols, of=owner_ids)
    orders = orders.select(*ORDER_COLUMNS, F.greatest(*load_time_cols).alias(LOAD_TIME))
    orders, stats = stage_and_measure(orders, latest=F.max(LOAD_TIME))
    latest = max(mark, stats["latest"] or mark)

    newer_rows = {
        spec: star[spec].where(is_after_watermark(latest)) for spec in deferred_dims
    }
    if union_all(df.select(LOAD_TIME) for df in newer_rows.values()).count():
        with_orders = (
            IdSet(orders.select(spec.id_column).distinct()).keep(df)
            for spec, df in newer_rows.items()
        )
        latest = (
            union_all(df.select(LOAD_TIME) for df in with_orders)
            .agg(F.max(LOAD_TIME))
            .first()[0]
            or latest
        )
    changed = {spec: _get_changed_ids(star, spec, mark) for spec in deferred_dims}
    return OrderHistory(
        orders,
        _filter_changed_facts(orders, mark, changed, ORDER_COLUMNS),
        latest if latest > mark else None,
    )


def changed_orders(
    spark: SparkSession, data_dir: str, mark: datetime = defaults.WATERMARK
) -> DataFrame:
    """Return the orders changed since the watermark, with a change flag per source table and the next watermark."""
    tables = (FACT, CUSTOMER, CRAFTSMAN, PRODUCT)
    id_cols = [spec.id_column for spec in tables]
    star = _prune_unchanged_orders(Star.read(spark, data_dir), mark)
    orders = star.orders(
        *id_cols, "month", "last_load_dttm", *map(load_time_of, tables)
    )
    flags = [
        is_after_watermark(mark, load_time_of(spec)).alias(f"{spec.entity}_changed")
        for spec in tables
    ]
    delta = orders.where(is_after_watermark(mark, "last_load_dttm")).select(
        *id_cols,
        format_period("month").alias("report_period"),
        *flags,
        "last_load_dttm",
    )
    delta, stats = stage_and_measure(delta, latest=F.max("last_load_dttm"))
    return delta.drop("last_load_dttm").withColumn(
        "next_mark", timestamp_literal(stats["latest"] or mark)
    )


def affected_customers(
    spark: SparkSession, data_dir: str, mark: datetime = defaults.WATERMARK
) -> DataFrame:
    """Plan a refresh: list affected customers, how many orders are reread, and whether each is already in the mart.

    ``mart_rows`` is the customer's row count in a mart built from the rows loaded up to the watermark.
    """
    star = Star.read(spark, data_dir)
    history = stage(star.orders(*HISTORY_COLUMNS, of=get_affected_ids(star, mark)))
    is_changed = is_after_watermark(mark, "last_load_dttm")
    customers = history.groupBy("customer_id").agg(
        F.count_if(is_changed).alias("delta_orders"),
        F.count("*").alias("history_orders"),
        format_period(F.min(F.when(is_changed, F.col("month")))).alias("first_period"),
    )
    mart_counts = (
        customer_months(star, history.where(~is_changed))
        .where(is_publishable())
        .groupBy("customer_id")
        .count()
    )
    return (
        customers.where("delta_orders > 0")
        .join(mart_counts, "customer_id", "left")
        .select(
            *customers.columns,
            F.coalesce("count", F.lit(0)).alias("mart_rows"),
            F.isnotnull("count").alias("already_reported"),
        )
    )


def _get_changed_ids(star: Star, spec: TableSpec, mark: datetime) -> DataFrame:
    return star[spec].where(is_after_watermark(mark)).select(spec.id_column)


def _prune_unchanged_orders(star: Star, mark: datetime) -> Star:
    """Filter out unchanged orders during the fact table scan, when that avoids shuffling them in the star join."""
    if star.has_small_dimensions():
        return star
    changed = {
        spec: materialize_unless_small(_get_changed_ids(star, spec, mark))
        for spec in DIMENSIONS
    }
    if not all(map(fits_broadcast, changed.values())):
        return star
    return star.with_fact(_filter_changed_facts(star[FACT], mark, changed))


def _filter_changed_facts(
    fact: DataFrame,
    mark: datetime,
    changed: Mapping[TableSpec, DataFrame],
    by: Sequence[str] = ("order_id",),
) -> DataFrame:
    """Return the fact rows that were loaded after the watermark or reference a ``changed`` dimension id.

    If ``changed`` is empty, the scan skips old files.
    """
    df = fact
    is_changed = is_after_watermark(mark)
    key_sample = KeySample(fact, [[spec.id_column] for spec in changed])
    for spec, ids in changed.items():
        if (id_set := IdSet(ids)).is_small:
            df = id_set.flag(df, spec.name)
        else:
            flags = ids.withColumn(spec.name, F.lit(True))
            df = skew_join(
                df, flags, [spec.id_column], "left", by=by, keys_like=key_sample
            )
        is_changed |= F.col(spec.name)
    return df.where(is_changed).select(*fact.columns)
