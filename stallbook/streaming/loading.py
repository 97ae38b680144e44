"""Streaming jobs that incrementally update the warehouse and the customer mart.

Both jobs join within each micro-batch, where that batch's hot keys can be detected. State from earlier batches is
stored in a table that each batch upserts into, so write volume is proportional to batch size.
"""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, IntegerType

from stallbook.functions.rows import all_not_null, fingerprint, nullify_except
from stallbook.marts.customer import customer_months_from_aggregates
from stallbook.marts.metrics import ORDER_COLUMNS, ADDITIVE_MEASURES, Tallies
from stallbook.marts.refresh import CustomerMart
from stallbook.model import (
    BIGINT,
    CUSTOMER,
    DATE,
    FACT,
    ORDER_KEY,
    SOURCE_ROWS,
    TEXT,
    TOTAL,
    WAREHOUSE_TABLES,
    TableSpec,
)
from stallbook.operators.joins import IdSet, fits_broadcast, prefilter_by_keys
from stallbook.session import run_concurrently
from stallbook.sources.staging import QUARANTINE, rejected
from stallbook.sources.systems import EXTERNAL
from stallbook.storage.patches import to_patch
from stallbook.storage.scratch import stage, stage_and_measure
from stallbook.storage.table import Table
from stallbook.streaming.feeds import Feeds
from stallbook.warehouse.keys import get_precedence_columns
from stallbook.warehouse.load import Load, Warehouse
from stallbook.warehouse.star import Star

# Union of all tables' precedence columns, preserving each table's column order.
_PRECEDENCE_COLUMNS = tuple(
    dict.fromkeys(
        name for spec in WAREHOUSE_TABLES for name in get_precedence_columns(spec)
    )
)
_AGGREGATE_KEY = {
    "customer_id": BIGINT,
    "tally": TEXT,
    "month": DATE,
    "days": IntegerType(),
    "product_type": TEXT,
    "craftsman_id": BIGINT,
}

EXTERNAL_QUARANTINE = TableSpec("external_site_quarantine", QUARANTINE.types)
SURVIVING_RECORDS = TableSpec(
    "external_site_winners",
    {
        "subject": BinaryType(),
        **{name: SOURCE_ROWS.types[name] for name in _PRECEDENCE_COLUMNS},
    },
    required=("subject",),
    key=("subject",),
)
CUSTOMER_AGGREGATES = TableSpec(
    "customer_tallies",
    {
        **_AGGREGATE_KEY,
        **dict.fromkeys(ADDITIVE_MEASURES, BIGINT),
        "money": TOTAL,
        "last_batch": TEXT,
    },
    required=("customer_id", "tally"),
    key=tuple(_AGGREGATE_KEY),
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for use as a load time."""
    return datetime.now(UTC).replace(tzinfo=None)


def load_external_orders(
    feeds: Feeds,
    customers_dir: str,
    seed_dir: str | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> list[StreamingQuery]:
    """Upsert each micro-batch of the external site's order feed into the warehouse in the output folder.

    ``SURVIVING_RECORDS`` holds the highest-precedence version of every customer, craftsman, product and order seen so
    far, keyed by a fingerprint of its natural key. Each batch merges the surviving records for its keys, so stale
    late-arriving rows have no effect and the final tables match a single load of all the rows.

    Args:
        customers_dir: Directory of the site's customer table, which is re-read for each batch.
        seed_dir: Plain Parquet copies of an existing warehouse, used as the initial state.
        clock: Returns each batch's load time. If that isn't after the last load, one microsecond after it is used.
    """
    spark = feeds.spark
    warehouse = Warehouse(spark, feeds.output_dir, seed_dir)
    quarantine, survivors_table = (
        Table(spark, feeds.output_dir, spec)
        for spec in (EXTERNAL_QUARANTINE, SURVIVING_RECORDS)
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        source_df = stage(
            EXTERNAL.complete(batch_df, customers_dir, keep_repeats=False)
        )
        survivors_df = stage(
            _select_surviving_candidates(source_df, survivors_table.read())
        )
        load = Load(
            warehouse,
            max(
                clock(),
                (warehouse.finished_until() or datetime.min) + timedelta.resolution,
            ),
        )
        run_concurrently(
            spark,
            lambda: load.merge_all(
                {
                    spec: _survivors_to_source_rows(survivors_df, spec)
                    for spec in WAREHOUSE_TABLES
                }
            ),
            lambda: survivors_table.patch(
                to_patch(survivors_df.where("is_new").select("subject", "values.*"))
            ),
            lambda: quarantine.add_batch(
                rejected(source_df).subtract(quarantine.before_batch(batch_name)),
                batch_name,
            ),
        )

    return [feeds.start("external-load", feeds.stream(EXTERNAL.orders), write_batch)]


def refresh_mart_from_facts(feeds: Feeds, dimensions_dir: str) -> list[StreamingQuery]:
    """Incrementally refresh the customer mart in the output folder from a stream of new order facts.

    Each batch is added to ``CUSTOMER_AGGREGATES``, and the affected customers' monthly rows are recomputed from those
    aggregates, so a changed favourite also updates earlier months. Each fact is read only once. The dimensions are
    read when the job starts.
    """
    star = Star.read(feeds.spark, dimensions_dir)
    aggregates_table = Table(feeds.spark, feeds.output_dir, CUSTOMER_AGGREGATES)
    mart = CustomerMart(feeds.spark, feeds.output_dir)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        customer_ids_df = stage(batch_df.select("customer_id").distinct())
        batch_aggregates = Tallies.of_each(
            star.with_fact(batch_df).shared_orders(*ORDER_COLUMNS),
            "customer_id",
            "craftsman_id",
        )
        affected_ids = IdSet(customer_ids_df)
        in_batch = F.col("last_batch") == batch_name
        totals_df = _merge_aggregates_idempotently(
            affected_ids.keep(aggregates_table.read()), batch_aggregates, batch_name
        )
        totals_df, metrics = stage_and_measure(totals_df, changed=F.count_if(in_batch))
        aggregates = Tallies(
            *(
                totals_df.where(F.col("tally") == aggregate_name)
                for aggregate_name in Tallies._fields
            )
        )

        def write_aggregates() -> None:
            if not metrics["changed"] or aggregates_table.has_room_to_patch(
                metrics["changed"]
            ):
                aggregates_table.patch(to_patch(totals_df.where(in_batch)))
            else:
                # A patch this large would trigger immediate compaction, which shuffles the whole table.
                aggregates_table.overwrite(
                    affected_ids.drop(aggregates_table.read()).unionByName(totals_df)
                )

        run_concurrently(
            feeds.spark,
            write_aggregates,
            lambda: mart.replace(
                customer_ids_df,
                customer_months_from_aggregates(aggregates, star[CUSTOMER]),
            ),
        )

    return [feeds.start("mart", feeds.stream(FACT), write_batch)]


def _merge_aggregates_idempotently(
    existing_df: DataFrame, batch_aggregates: Tallies, batch_name: str
) -> DataFrame:
    """Add a batch's aggregates to the existing ones. Rows already updated by a failed attempt are left unchanged."""
    combined_df = existing_df.withColumn("has_batch", F.col("last_batch") == batch_name)
    for aggregate_name, aggregate_df in batch_aggregates._asdict().items():
        tagged_df = aggregate_df.withColumns(
            {"tally": F.lit(aggregate_name), "last_batch": F.lit(batch_name)}
        )
        combined_df = combined_df.unionByName(tagged_df, allowMissingColumns=True)
    sum_exprs = (
        F.expr(f"coalesce(sum({name}) filter (where has_batch), sum({name})) as {name}")
        for name in ADDITIVE_MEASURES
    )
    last_batch = F.when(F.bool_or(F.col("last_batch") == batch_name), batch_name).alias(
        "last_batch"
    )
    return combined_df.groupBy(*_AGGREGATE_KEY).agg(*sum_exprs, last_batch)


def _select_surviving_candidates(
    source_df: DataFrame, survivors_df: DataFrame
) -> DataFrame:
    """For each key in ``source_df``, return the highest-precedence ``values`` across it and ``survivors_df``."""
    candidates_df = source_df.select(
        F.inline(F.array(*map(_to_candidate_struct, WAREHOUSE_TABLES)))
    ).where("whole_key")
    candidates_df = candidates_df.withColumn(
        "subject", fingerprint(["table_name", "key"])
    )
    if fits_broadcast(source_df):
        previous_df = survivors_df.join(
            F.broadcast(candidates_df.select("subject")), "subject", "left_semi"
        )
    else:
        previous_df = prefilter_by_keys(survivors_df, candidates_df, ["subject"])
    # Group by the join key alone so the join can reuse the aggregation's partitioning.
    key_exprs = (F.first(name).alias(name) for name in ("table_name", "key"))
    candidates_df = candidates_df.groupBy("subject").agg(
        *key_exprs, F.max("values").alias("values")
    )
    joined_df = candidates_df.join(
        previous_df.select("subject", F.struct(*_PRECEDENCE_COLUMNS).alias("earlier")),
        "subject",
        "left",
    )
    is_new = F.coalesce(F.col("values") > F.col("earlier"), F.lit(True))
    return joined_df.withColumns(
        {"is_new": is_new, "values": F.greatest("values", "earlier")}
    ).drop("earlier")


def _get_natural_key(spec: TableSpec) -> tuple[str, ...]:
    return ORDER_KEY if spec is FACT else spec.key


def _to_candidate_struct(spec: TableSpec) -> Column:
    """Build a source row's candidate record for one table, using a schema common to all four tables."""
    return F.struct(
        F.lit(spec.name).alias("table_name"),
        all_not_null(_get_natural_key(spec)).alias("whole_key"),
        F.struct(*nullify_except(_get_natural_key(spec), ORDER_KEY)).alias("key"),
        F.struct(
            *nullify_except(get_precedence_columns(spec), _PRECEDENCE_COLUMNS)
        ).alias("values"),
    )


def _survivors_to_source_rows(survivors_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flatten one table's surviving records into the source rows that the load expects."""
    columns = [f"key.{name}" for name in _get_natural_key(spec)] + [
        f"values.{name}" for name in get_precedence_columns(spec)
    ]
    return survivors_df.where(F.col("table_name") == spec.name).select(*columns)
