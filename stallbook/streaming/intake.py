"""Streaming ingestion of the source systems' order feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.model import (
    ORDER_KEY,
    SOURCE_ROWS,
    SRC1_ORDERS,
    SRC2_ORDERS,
    SRC2_PRODUCTS,
    TableSpec,
)
from stallbook.operators.joins import (
    fits_broadcast,
    materialize_unless_small,
    skew_join,
    union_all,
)
from stallbook.session import run_concurrently
from stallbook.sources.staging import QUARANTINE, filter_accepted_rows, rejected
from stallbook.sources.systems import LISTINGS
from stallbook.storage.table import Table
from stallbook.streaming.feeds import Feeds, deduplicate_stream

LANDED = TableSpec("landed_orders", SOURCE_ROWS.types, required=ORDER_KEY)
LANDING_QUARANTINE = TableSpec("landing_quarantine", QUARANTINE.types)
ASSEMBLED = TableSpec("assembled_orders", SOURCE_ROWS.types)


def land_wide_orders(feeds: Feeds) -> list[StreamingQuery]:
    """Deduplicate the wide feed, append rows that have an order key to ``LANDED``, and quarantine the rest."""
    spark = feeds.spark
    landed_table, quarantine_table = (
        Table(spark, feeds.output_dir, spec) for spec in (LANDED, LANDING_QUARANTINE)
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        run_concurrently(
            spark,
            lambda: landed_table.add_batch(filter_accepted_rows(batch_df), batch_name),
            lambda: quarantine_table.add_batch(rejected(batch_df), batch_name),
        )

    return [
        feeds.start(
            "intake", deduplicate_stream(feeds.stream(SRC1_ORDERS)), write_batch
        )
    ]


def assemble_two_table_orders(feeds: Feeds) -> list[StreamingQuery]:
    """Join orders to listings, regardless of arrival order, and append each distinct match to ``ASSEMBLED``.

    Both sides are persisted as tables, and each micro-batch joins its new rows to the other side. A small batch filters
    the scan of that side, so only matching historical rows are shuffled. A stream-stream join would keep every wide
    row in state indefinitely and skew all orders for a best-selling product into one task.
    """
    spark = feeds.spark
    orders_table, listings_table = (
        Table(spark, feeds.output_dir, spec) for spec in (SRC2_ORDERS, SRC2_PRODUCTS)
    )
    assembled_table = Table(spark, feeds.output_dir, ASSEMBLED)

    def join_listings(orders_df: DataFrame, listings_df: DataFrame) -> DataFrame:
        return skew_join(orders_df, listings_df, LISTINGS.on, by=["order_id"]).select(
            *ASSEMBLED.columns
        )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_orders_df = batch_df.where("is_order").select(*SRC2_ORDERS.columns)
        new_listings_df = batch_df.where("not is_order").select(*SRC2_PRODUCTS.columns)
        has_orders, has_listings = batch_df.agg(
            F.bool_or("is_order"), F.bool_or(~F.col("is_order"))
        ).first()
        joined_dfs, write_tasks = [], []
        if has_orders:
            join_keys_df = materialize_unless_small(
                new_orders_df.select(*LISTINGS.on).distinct()
            )
            prior_listings_df = listings_table.before_batch(batch_name)
            if fits_broadcast(join_keys_df):
                prior_listings_df = prior_listings_df.join(
                    F.broadcast(join_keys_df), list(LISTINGS.on), "left_semi"
                )
            joined_dfs.append(
                join_listings(
                    new_orders_df, prior_listings_df.unionByName(new_listings_df)
                )
            )
            write_tasks.append(
                lambda: orders_table.add_batch(new_orders_df, batch_name)
            )
        if has_listings:
            joined_dfs.append(
                join_listings(
                    orders_table.before_batch(batch_name),
                    materialize_unless_small(new_listings_df),
                )
            )
            write_tasks.append(
                lambda: listings_table.add_batch(new_listings_df, batch_name)
            )
        if joined_dfs:
            run_concurrently(
                spark,
                lambda: assembled_table.add_batch(union_all(joined_dfs), batch_name),
                *write_tasks
            )

    order_stream = feeds.stream(SRC2_ORDERS).withColumn("is_order", F.lit(True))
    listing_stream = feeds.stream(SRC2_PRODUCTS).withColumn("is_order", F.lit(False))
    combined_stream = order_stream.unionByName(listing_stream, allowMissingColumns=True)
    return [feeds.start("assembly", deduplicate_stream(combined_stream), write_batch)]
