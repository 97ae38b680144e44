"""Data quality checks on warehouse keys and orders, and on the customer months rejected from the mart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import month_number, month_start, format_period
from stallbook.functions.measures import total_amount
from stallbook.functions.rows import any_of, differs_from
from stallbook.marts.customer import (
    REJECTS,
    customer_months,
    is_publishable,
    add_rejection_reasons,
)
from stallbook.model import (
    DIMENSIONS,
    DONE,
    FACT,
    LOAD_TIME,
    OPEN_STATUSES,
    STATUSES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from stallbook.operators.constraints import find_duplicate_key_rows
from stallbook.operators.joins import flag_orphans, skew_join, union_all
from stallbook.session import map_concurrently
from stallbook.storage.scratch import create_scratch_folder, stage
from stallbook.storage.table import Table
from stallbook.warehouse.star import Star


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse rows that duplicate the natural key of a lower-id row, and whether their attributes match."""
    star = Star.read(spark, data_dir)
    return union_all(
        map_concurrently(
            spark,
            WAREHOUSE_TABLES,
            lambda spec: _report_duplicate_keys(star[spec], spec),
        ).values()
    )


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per warehouse order and violated rule: dangling foreign keys, unknown statuses, invalid dates."""
    star = Star.read(spark, data_dir)
    orders = star[FACT]
    for spec in DIMENSIONS:
        dimension_ids = star[spec].select(spec.id_column)
        orders = flag_orphans(
            orders,
            dimension_ids,
            f"no_{spec.entity}",
            by=["order_id"],
            keys_from=star[FACT],
        )

    created, completed, status = map(
        F.col, ("order_created_date", "order_completion_date", "order_status")
    )
    rules = {f"no_{spec.entity}": F.col(f"no_{spec.entity}") for spec in DIMENSIONS} | {
        "no_created_date": created.isNull(),
        "unknown_status": status.isNull() | ~status.isin(*STATUSES),
        "done_without_date": (status == DONE) & completed.isNull(),
        "open_with_date": status.isin(*OPEN_STATUSES) & completed.isNotNull(),
        "completed_before_created": completed < created,
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    invalid_orders = orders.where(any_of(rules.values()))
    return invalid_orders.select(
        "order_id", F.explode(violations).alias("rule_name"), created, completed, status
    )


def incomplete_customer_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mart's reject table, and return incomplete customer months with their missing required columns."""
    rejects = Table(spark, output_dir or create_scratch_folder(spark), REJECTS)
    rejects.overwrite(
        add_rejection_reasons(
            customer_months(Star.read(spark, data_dir)).where(~is_publishable())
        )
    )
    incomplete = rejects.read().where("missing_columns != ''")
    return incomplete.select(
        "customer_id",
        "report_period",
        "missing_columns",
        "count_order",
        "customer_money",
    )


def order_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all warehouse orders by month and mart outcome: reported, in a rejected month, or dangling.

    Orders with a dangling foreign key never reach the mart. Undated orders form one row with a null period.
    """
    star = Star.read(spark, data_dir)
    months = customer_months(star).withColumn("reported", is_publishable())
    aggregates = []
    for outcome, condition in (
        ("reported", F.col("reported")),
        ("rejected", ~F.col("reported")),
    ):
        aggregates.append(
            F.sum(F.when(condition, F.col("count_order"))).alias(f"{outcome}_orders")
        )
        aggregates.append(
            total_amount(F.when(condition, F.col("customer_money"))).alias(
                f"{outcome}_money"
            )
        )
    mart_totals = months.groupBy(F.col("report_period").alias("period_seen")).agg(
        *aggregates
    )

    fact_counts = (
        star[FACT].groupBy(month_start("order_created_date").alias("month")).count()
    )
    fact_counts = fact_counts.select(
        format_period("month").alias("report_period"),
        F.col("count").alias("stored_orders"),
    )
    joined = (
        fact_counts.join(mart_totals, F.expr("report_period <=> period_seen"), "left")
        .drop("period_seen")
        .fillna(0)
    )
    return joined.withColumn(
        "dangling_orders", F.expr("stored_orders - reported_orders - rejected_orders")
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse orders by creation month and the lag in months until their last write.

    ``settled_share`` is the cumulative share of a month's orders last written within that lag. It shows when a
    report month can be treated as final, and how far back a backfill must reach.
    """
    fact = Star.read(spark, data_dir).dated()[FACT]
    month = month_start("order_created_date").alias("month")
    months_later = (month_number(LOAD_TIME) - month_number("order_created_date")).alias(
        "months_later"
    )
    month_window = Window.partitionBy("month")
    cumulative_share = F.sum("count").over(
        month_window.orderBy("months_later")
    ) / F.sum("count").over(month_window)
    return (
        fact.groupBy(month, months_later)
        .count()
        .select(
            format_period("month").alias("report_period"),
            "months_later",
            F.col("count").alias("orders_written"),
            cumulative_share.alias("settled_share"),
        )
    )


def _report_duplicate_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    duplicates = stage(
        find_duplicate_key_rows(rows, spec.key, spec.id_column).drop(*spec.key)
    )
    is_first = F.col(spec.id_column) == F.col("first_id")
    first_rows = duplicates.where(is_first).select(
        "first_id", F.struct(*spec.attributes).alias("original")
    )
    return skew_join(
        duplicates.where(~is_first), first_rows, ["first_id"], by=[spec.id_column]
    ).select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.id_column).alias("row_id"),
        "first_id",
        "key_rows",
        (~differs_from("original", spec.attributes)).alias("same_values"),
    )
