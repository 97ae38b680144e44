"""Streaming aggregations: year-to-date totals per customer, and weekly load volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from stallbook.functions.dates import month_start
from stallbook.functions.measures import sum_columns, total_amount
from stallbook.model import (
    BIGINT,
    CUSTOMER,
    DATE,
    DONE,
    FACT,
    TIMESTAMP,
    LOAD_TIME,
    ORDER_KEY,
    SRC1_ORDERS,
    TEXT,
    TOTAL,
    TableSpec,
)
from stallbook.sources.staging import filter_accepted_rows
from stallbook.storage.patches import to_patch
from stallbook.storage.table import Table
from stallbook.streaming.feeds import Feeds, deduplicate_stream

LOYALTY_TOTALS = TableSpec(
    "loyalty_totals",
    {
        "customer_name": TEXT,
        "customer_email": TEXT,
        "order_year": IntegerType(),
        "count_order": BIGINT,
        "count_order_done": BIGINT,
        "customer_money": TOTAL,
        "last_order_date": DATE,
    },
    key=(*CUSTOMER.key, "order_year"),
    partition_by="order_year",
)
LOAD_VOLUME = TableSpec(
    "load_volume",
    {
        "window_start": TIMESTAMP,
        "window_end": TIMESTAMP,
        "orders_written": BIGINT,
        "orders_done": BIGINT,
        "earlier_month_orders": BIGINT,
        "oldest_created_date": DATE,
    },
)


def keep_loyalty_totals(feeds: Feeds) -> list[StreamingQuery]:
    """Maintain ``LOYALTY_TOTALS``, each customer's yearly order counts and spend, from the wide order feed.

    Each row emits a "placed" event, plus a completion event if the order is done. Events are deduplicated per
    order, so redelivered rows and copies of an order with another status or id are not double-counted.
    """
    totals_table = Table(feeds.spark, feeds.output_dir, LOYALTY_TOTALS)
    event_types = F.when(
        F.col("order_status") == DONE, F.lit(["placed", DONE])
    ).otherwise(F.lit(["placed"]))
    events_df = filter_accepted_rows(feeds.stream(SRC1_ORDERS)).select(
        *ORDER_KEY, F.explode(event_types).alias("news")
    )
    is_placed = F.col("news") == "placed"
    yearly_totals_df = (
        deduplicate_stream(
            events_df,
            keep=[*CUSTOMER.key, "order_created_date", "product_price", "news"],
        )
        .groupBy(*CUSTOMER.key, F.year("order_created_date").alias("order_year"))
        .agg(
            F.count_if(is_placed).alias("count_order"),
            F.count_if(~is_placed).alias("count_order_done"),
            total_amount(F.when(is_placed, F.col("product_price"))).alias(
                "customer_money"
            ),
            F.max("order_created_date").alias("last_order_date"),
        )
    )
    return [
        feeds.start(
            "loyalty",
            yearly_totals_df,
            lambda batch_df, _: totals_table.patch(to_patch(batch_df)),
            mode="update",
        )
    ]


def monitor_load_volume(feeds: Feeds) -> list[StreamingQuery]:
    """Maintain ``LOAD_VOLUME``: facts written per 7-day sliding window, and how many affect an earlier report month.

    State is one row per load day. Windows are rolled up from those rows to avoid expanding each fact into seven.
    """
    volume_table = Table(feeds.spark, feeds.output_dir, LOAD_VOLUME)
    load_day = F.col(LOAD_TIME).cast(DATE)
    daily_df = (
        feeds.stream(FACT)
        .groupBy(load_day.alias("day"))
        .agg(
            F.count("*").alias("orders_written"),
            F.count_if(F.col("order_status") == DONE).alias("orders_done"),
            F.count_if(F.col("order_created_date") < month_start(load_day)).alias(
                "earlier_month_orders"
            ),
            F.min("order_created_date").alias("oldest"),
        )
    )

    def write_batch(batch_df: DataFrame, _: str) -> None:
        weekly_df = batch_df.groupBy(
            F.window(F.col("day").cast(TIMESTAMP), "7 days", "1 day")
        ).agg(
            *sum_columns("orders_written", "orders_done", "earlier_month_orders"),
            F.min("oldest").alias("oldest_created_date")
        )
        volume_table.overwrite(
            weekly_df.withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )

    return [feeds.start("volume", daily_df, write_batch, mode="complete")]
