"""Trial runs of the mart jobs, used to validate them against a real warehouse before they are scheduled.

Each trial builds a mart in scratch storage and returns what was written. Earlier nightly runs are replayed by
refreshing from snapshots of the warehouse filtered by load time. The input directory is never modified.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import defaults
from stallbook.functions.dates import timestamp_literal
from stallbook.functions.measures import sum_columns
from stallbook.marts.customer import MART
from stallbook.marts.refresh import CraftsmanMart, CustomerMart
from stallbook.model import BIGINT, CUSTOMER
from stallbook.operators.joins import IdSet, union_all
from stallbook.operators.merge import INSERT, UPDATE, add_previous_values
from stallbook.plans.load_trials import prior_id, create_scratch_warehouse
from stallbook.plans.nightly import run_nightly
from stallbook.storage.dictionary import describe_columns
from stallbook.storage.scratch import create_scratch_folder, scratch_scope, stage
from stallbook.storage.table import Table
from stallbook.warehouse.star import Star


def reset_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a mart, reset it, and return the schema, size and watermark of the recreated tables."""
    mart = _build_mart_from_snapshots(Star.read(spark, data_dir))
    mart.reset()
    mart = CustomerMart(spark, mart.folder)
    columns = union_all(map(describe_columns, (mart.table, mart.log))).drop(
        "description", "filled_rows"
    )
    return columns.withColumn("current_mark", timestamp_literal(mart.mark()))


def data_dictionary(
    spark: SparkSession, data_dir: str, mark: datetime = defaults.WATERMARK
) -> DataFrame:
    """Create a mart, refresh it up to ``mark`` and then in full, and return its stored column metadata."""
    star = Star.read(spark, data_dir)
    mart = CustomerMart(spark, create_scratch_folder(spark))
    mart.reset()
    _refresh_from_snapshots(mart, star.loaded_by(mark), star)
    columns = describe_columns(Table(spark, mart.folder, MART))
    return columns.select(
        "column_name", "position", "data_type", "description", "filled_rows"
    )


def successive_refreshes(
    spark: SparkSession,
    data_dir: str,
    refresh_times: Sequence[datetime] = defaults.REFRESH_TIMES,
) -> DataFrame:
    """Refresh an empty mart as of each of ``refresh_times``, then from all rows, and return it."""
    return _build_mart_from_snapshots(
        *_build_snapshots(Star.read(spark, data_dir), refresh_times)
    ).read()


def craftsman_refreshes(
    spark: SparkSession,
    data_dir: str,
    refresh_times: Sequence[datetime] = defaults.CRAFTSMAN_REFRESH_TIMES,
) -> DataFrame:
    """Refresh an empty craftsman mart as of each of ``refresh_times``, then twice from all rows, and return it.

    ``inserted_run`` is the 1-based refresh that inserted a row, and ``changed_run`` is the last one that wrote it.
    """
    star = Star.read(spark, data_dir)
    mart = CraftsmanMart(spark, create_scratch_folder(spark))
    writes = [mart.read().select("id", F.lit(0).alias("run"))]
    for run_no, snapshot in enumerate(
        [*_build_snapshots(star, refresh_times), star], start=1
    ):
        if merge := mart.refresh(snapshot).merge:
            writes.append(
                merge.rows(INSERT, UPDATE).select("id", F.lit(run_no).alias("run"))
            )
    runs = (
        union_all(writes)
        .groupBy("id")
        .agg(F.min("run").alias("inserted_run"), F.max("run").alias("changed_run"))
    )
    return (
        mart.read()
        .join(runs, "id")
        .withColumn("final_mark", timestamp_literal(mart.mark()))
    )


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    refresh_times: Sequence[datetime] = defaults.REFRESH_TIMES,
) -> DataFrame:
    """Return one row of watermarks and counts per run of ``successive_refreshes``, plus a final no-op refresh."""
    star = Star.read(spark, data_dir)
    mart = CustomerMart(spark, create_scratch_folder(spark))
    reports = []
    for run_no, snapshot in enumerate(
        [*_build_snapshots(star, refresh_times), star], start=1
    ):
        with scratch_scope():
            report = mart.refresh(snapshot).counts()
        watermarks = [
            timestamp_literal(report[name]).alias(name)
            for name in ("old_mark", "new_mark")
        ]
        count_names = (
            "delta_orders",
            "affected_customers",
            "rows_inserted",
            "rows_updated",
        )
        counts = [F.lit(report[name]).cast(BIGINT).alias(name) for name in count_names]
        reports.append(
            mart.read().agg(
                F.lit(run_no).alias("run_no"),
                *watermarks,
                *counts,
                F.count("*").alias("mart_rows"),
            )
        )
    return union_all(reports)


def interrupted_refresh(
    spark: SparkSession, data_dir: str, mark: datetime = defaults.WATERMARK
) -> DataFrame:
    """Simulate crash recovery: stop a refresh between writing the mart and saving its watermark, then restart it.

    Returns the final mart's control totals per period. No row may be lost or duplicated, and no id may change.
    """
    star = Star.read(spark, data_dir)
    interrupted_mart = _build_mart_from_snapshots(star.loaded_by(mark))
    initial_rows = interrupted_mart.read()
    interrupted_mart.write_delta(star)

    restarted_mart = CustomerMart(spark, interrupted_mart.folder)
    rows_at_stop = restarted_mart.read()
    watermark_at_stop = restarted_mart.mark()
    restarted_mart.refresh(star)

    prior_ids = (
        initial_rows.unionByName(rows_at_stop)
        .groupBy(*MART.key)
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
    )
    return (
        restarted_mart.read()
        .join(prior_ids, list(MART.key), "left")
        .groupBy("report_period")
        .agg(
            F.count("*").alias("mart_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            *sum_columns("count_order", "customer_money", "platform_money"),
            F.count_if(
                (F.col("low") != F.col("id")) | (F.col("high") != F.col("id"))
            ).alias("ids_changed"),
        )
        .withColumns(
            {
                "mark_at_stop": timestamp_literal(watermark_at_stop),
                "final_mark": timestamp_literal(restarted_mart.mark()),
            }
        )
    )


def inserted_months(
    spark: SparkSession, data_dir: str, mark: datetime = defaults.WATERMARK
) -> DataFrame:
    """Run an insert-only merge into the mart as of ``mark``, and return the inserted customer months.

    ``new_customer`` is true if the customer had no rows in the mart before the merge.
    """
    star = Star.read(spark, data_dir)
    mart = _build_mart_from_snapshots(star.loaded_by(mark))
    existing_customers = IdSet(stage(mart.read().select("customer_id").distinct()))
    max_existing_id = mart.table.last_id()
    mart.write_delta(star, [INSERT])
    inserted_rows = existing_customers.flag(
        mart.read().where(F.col("id") > max_existing_id), "reported"
    )
    return inserted_rows.select(
        *MART.columns, (~F.col("reported")).alias("new_customer")
    )


def updated_months(
    spark: SparkSession, data_dir: str, mark: datetime = defaults.WATERMARK
) -> DataFrame:
    """Run an update-only merge into the mart as of ``mark``; return the updated rows with selected old values."""
    star = Star.read(spark, data_dir)
    mart = _build_mart_from_snapshots(star.loaded_by(mark))
    initial_rows = mart.read()
    merge = mart.write_delta(star, [UPDATE]).merge
    tracked_columns = ("customer_money", "count_order", "top_craftsman")
    if merge is None:
        return (
            mart.read()
            .where("false")
            .withColumns({f"old_{name}": F.col(name) for name in tracked_columns})
        )
    ids = merge.rows(UPDATE).select("id")
    old_values = (
        F.col(f"previous.{name}").alias(f"old_{name}") for name in tracked_columns
    )
    return (
        IdSet(ids)
        .keep(mart.read())
        .join(
            add_previous_values(ids, initial_rows, MART).select("id", *old_values), "id"
        )
    )


def drift_since_mark(
    spark: SparkSession, data_dir: str, mark: datetime = defaults.WATERMARK
) -> DataFrame:
    """Return the missing, stale and surplus customer months of a mart last refreshed at ``mark``."""
    star = Star.read(spark, data_dir)
    return _build_mart_from_snapshots(star.loaded_by(mark)).drift(star)


def backfilled_mart(
    spark: SparkSession,
    data_dir: str,
    mark: datetime = defaults.WATERMARK,
    periods: tuple[str, str] = defaults.BACKFILL_PERIODS,
) -> DataFrame:
    """Backfill a range of report periods in the mart as of ``mark``, and return the whole mart."""
    star = Star.read(spark, data_dir)
    mart = _build_mart_from_snapshots(star.loaded_by(mark))
    mart.rebuild_periods(star, *periods)
    return mart.read()


def mart_after_one_night(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Refresh a mart from the existing warehouse, run the nightly job on the extracts, and return the mart.

    The job runs at ``run_time`` or a day after the last load, whichever is later. Extra columns show
    which customers already existed, and how many orders each customer placed with their top craftsman.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    star = warehouse.star()
    max_existing_customer_id = warehouse.tables[CUSTOMER].last_id()
    if last_load := star.last_load_time():
        run_time = max(run_time, last_load + timedelta(days=1))
    with scratch_scope():
        CustomerMart(spark, warehouse.folder).refresh(star)
    run_nightly(
        spark,
        data_dir,
        warehouse.folder,
        run_time,
        seed_dir=data_dir,
        only_changed=False,
    )

    orders = Star.read(spark, warehouse.folder).orders("customer_id", "craftsman_id")
    counts = orders.groupBy(
        "customer_id", F.col("craftsman_id").alias("top_craftsman")
    ).count()
    return (
        CustomerMart(spark, warehouse.folder)
        .read()
        .join(counts, ["customer_id", "top_craftsman"])
        .select(
            "id",
            prior_id(CUSTOMER, max_existing_customer_id).alias("prior_customer_id"),
            *MART.columns[1:],
            F.col("count").alias("top_craftsman_orders"),
        )
    )


def _build_snapshots(star: Star, refresh_times: Sequence[datetime]) -> list[Star]:
    return [*(star.loaded_before(refresh_time) for refresh_time in refresh_times), star]


def _build_mart_from_snapshots(*snapshots: Star) -> CustomerMart:
    """Create a mart in scratch storage and refresh it from each snapshot in order."""
    mart = CustomerMart(snapshots[0].spark, create_scratch_folder(snapshots[0].spark))
    _refresh_from_snapshots(mart, *snapshots)
    return mart


def _refresh_from_snapshots(mart: CustomerMart, *snapshots: Star) -> None:
    for snapshot in snapshots:
        with scratch_scope():
            mart.refresh(snapshot)
