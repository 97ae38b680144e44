"""Replay stored tables through the streaming jobs, for backfills and for validating a job before it goes live.

A replay splits a table's rows, unchanged, into several batches regardless of their dates, so duplicates and
older versions arrive late. The job is stopped before the last batch and resumed from its checkpoint.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.dates import timestamp_literal
from stallbook.marts.customer import MART
from stallbook.model import (
    EXT_ORDERS,
    FACT,
    LOAD_TIME,
    ORDER_KEY,
    SRC1_ORDERS,
    SRC2_ORDERS,
    SRC2_PRODUCTS,
    TableSpec,
)
from stallbook.plans.load_trials import (
    denormalize_orders,
    prior_id,
    create_scratch_warehouse,
)
from stallbook.session import shuffle_partitions
from stallbook.storage.files import Location
from stallbook.storage.scratch import create_scratch_folder
from stallbook.storage.table import Table, read_parquet
from stallbook.streaming.feeds import Feeds, await_all
from stallbook.streaming.intake import (
    ASSEMBLED,
    LANDED,
    assemble_two_table_orders,
    land_wide_orders,
)
from stallbook.streaming.loading import load_external_orders, refresh_mart_from_facts
from stallbook.streaming.totals import (
    LOAD_VOLUME,
    LOYALTY_TOTALS,
    keep_loyalty_totals,
    monitor_load_volume,
)
from stallbook.warehouse.load import Warehouse

Job = Callable[[Feeds], Sequence[StreamingQuery]]


def replay(
    spark: SparkSession,
    data_dir: str,
    job: Job,
    *tables: TableSpec,
    deliveries: int = 3,
) -> str:
    """Feed the tables in ``data_dir`` to a job in ``deliveries`` batches, and return its output folder."""
    folder = Location(spark, create_scratch_folder(spark))
    pending_dir = folder / "waiting"
    inbox_dir = folder / "inbox"
    for spec in tables:
        batched_df = read_parquet(spark, data_dir, spec).withColumn(
            "delivery", F.monotonically_increasing_id() % deliveries
        )
        batched_df.write.partitionBy("delivery").parquet(str(pending_dir / spec.name))
        (inbox_dir / spec.name).make_folder()

    batches = [
        [f"{spec.name}/delivery={batch_index}" for spec in tables]
        for batch_index in range(deliveries)
    ]
    file_counts = {
        partition_path: _count_parquet_files(pending_dir / partition_path)
        for partition_path in chain(*batches)
    }
    # The input size is known up front, so small tables can use fewer state partitions than the session default.
    state_partitions = min(
        shuffle_partitions(spark),
        max(sum(file_counts.values()), spark.sparkContext.defaultParallelism),
    )
    config = Feeds(
        spark,
        str(inbox_dir),
        str(folder / "output"),
        max(1, *file_counts.values()),
        state_partitions=state_partitions,
    )
    for run_batches in (batches[:-1], batches[-1:]):
        for partition_path in chain(*run_batches):
            if file_counts[partition_path]:
                (pending_dir / partition_path).move_to(inbox_dir / partition_path)
        await_all(job(config))
    return config.output_dir


def replay_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wide order feed through validation, and return the landed table of valid, deduplicated rows."""
    return Table(
        spark, replay(spark, data_dir, land_wide_orders, SRC1_ORDERS), LANDED
    ).read()


def replay_two_table_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the second system's order and product streams, and return the deduplicated matches."""
    output_dir = replay(
        spark, data_dir, assemble_two_table_orders, SRC2_ORDERS, SRC2_PRODUCTS
    )
    return Table(spark, output_dir, ASSEMBLED).read()


def replay_external_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the external site's orders into a copy of the warehouse, and return the upserted orders."""
    seed_warehouse = create_scratch_warehouse(spark, data_dir)
    last_seed_id = seed_warehouse.tables[FACT].last_id()
    last_seed_load_time = seed_warehouse.finished_until() or datetime.min
    job = partial(load_external_orders, customers_dir=data_dir, seed_dir=data_dir)
    star = Warehouse(
        spark, replay(spark, data_dir, job, EXT_ORDERS), seed_dir=data_dir
    ).star()
    return denormalize_orders(
        star.where(F.col(LOAD_TIME) > timestamp_literal(last_seed_load_time))
    ).select(
        "order_id",
        prior_id(FACT, last_seed_id),
        *ORDER_KEY,
        "customer_address",
        "craftsman_address",
        "product_type",
        *FACT.attributes,
    )


def replay_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order facts into an empty customer mart, and return the mart."""
    job = partial(refresh_mart_from_facts, dimensions_dir=data_dir)
    return Table(spark, replay(spark, data_dir, job, FACT), MART).read()


def replay_loyalty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the wide order feed into yearly totals per customer, and return them."""
    return Table(
        spark, replay(spark, data_dir, keep_loyalty_totals, SRC1_ORDERS), LOYALTY_TOTALS
    ).read()


def replay_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order facts through the load monitor, and return the volume per 7-day sliding window."""
    return Table(
        spark, replay(spark, data_dir, monitor_load_volume, FACT), LOAD_VOLUME
    ).read()


def _count_parquet_files(folder: Location) -> int:
    return sum(name.endswith(".parquet") for name in folder.names())
