"""Operational reports: revenue, top sellers, lead times and backlog."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import completed_years, format_period
from stallbook.functions.measures import (
    STATUS_COUNTS,
    commission,
    median_contribution,
    status_counts,
    sum_columns,
    total_amount,
)
from stallbook.model import DONE, MEDIAN, TOTAL, UNKNOWN_BIRTHDAY
from stallbook.operators.joins import skew_join
from stallbook.operators.numbering import compute_prefix_sums
from stallbook.operators.winners import top_n_per_group
from stallbook.storage.scratch import stage, stage_and_measure
from stallbook.warehouse.star import Star

AGE_GROUP_YEARS = 10
UNKNOWN_AGE = -1

# Grouping sets of the revenue report, ordered by Spark's grouping id.
_GRAINS = {
    "month_type": ("month", "product_type"),
    "month": ("month",),
    "type": ("product_type",),
    "total": (),
}


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, orders, revenue, commission and status counts by month and category, with all subtotals."""
    group_cols = _GRAINS["month_type"]
    orders = (
        Star.read(spark, data_dir)
        .dated()
        .shared_orders(*group_cols, "customer_id", "product_price", "order_status")
    )
    sales = orders.groupBy(*group_cols).agg(
        F.count("*").alias("count_order"),
        total_amount().alias("money"),
        *status_counts(),
    )
    sales = sales.groupingSets(list(_GRAINS.values()), *group_cols).agg(
        F.grouping_id().cast("int").alias("level"),
        *sum_columns("count_order", "money", *STATUS_COUNTS),
    )
    totals = (
        sales.unionByName(_get_customers_by_grain(orders), allowMissingColumns=True)
        .groupBy("level", *group_cols)
        .agg(
            total_amount("money").alias("money"),
            *sum_columns("customers", "count_order", *STATUS_COUNTS),
        )
    )
    return totals.select(
        F.lit(list(_GRAINS))[F.col("level")].alias("grain"),
        format_period("month").alias("report_period"),
        "product_type",
        "customers",
        "count_order",
        "money",
        commission("money").alias("platform_money"),
        *STATUS_COUNTS,
    )


def _get_customers_by_grain(orders: DataFrame) -> DataFrame:
    """Return one row per customer for each revenue report row they count towards.

    Each customer's (month, category) pairs are collected once and the subtotals derived from them, so no task holds a
    set of customers per subtotal. The collected set is bounded by the report size, regardless of order count.
    """
    customer_purchases = orders.groupBy("customer_id").agg(
        F.collect_set(F.struct("month", "product_type")).alias("cells")
    )

    def build_struct_sql(
        grain: str, month: str = "date(null)", category: str = "string(null)"
    ) -> str:
        return f"struct({list(_GRAINS).index(grain)} as level, {month} as month, {category} as product_type)"

    grain_exprs = (
        f"transform(cells, cell -> {build_struct_sql('month_type', 'cell.month', 'cell.product_type')})",
        f"transform(array_distinct(cells.month), item -> {build_struct_sql('month', month='item')})",
        f"transform(array_distinct(cells.product_type), item -> {build_struct_sql('type', category='item')})",
        f"array({build_struct_sql('total')})",
    )
    return customer_purchases.selectExpr(
        f"inline(concat({', '.join(grain_exprs)}))", "1L as customers"
    )


def completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and mean days from order creation to completion per category and month."""
    group_cols = ["product_type", "month"]
    orders = Star.read(spark, data_dir).dated().orders(*group_cols, "days")
    histogram = orders.groupBy(*group_cols, "days").agg(
        F.count("*").alias("count_order"), F.count("days").alias("count_timed")
    )
    return (
        histogram.withColumn(
            "median", median_contribution("days", F.col("count_timed"), group_cols)
        )
        .groupBy(*group_cols)
        .agg(
            format_period("month").alias("report_period"),
            *sum_columns("count_order", "count_timed"),
            F.sum("median").cast(MEDIAN).alias("median_days"),
            F.try_divide(
                F.sum(F.col("days") * F.col("count_timed")), F.sum("count_timed")
            ).alias("mean_days"),
        )
        .drop("month")
    )


def age_group_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by age group and category. ``affinity`` above 1 means an above-average share of orders."""
    columns = (
        "customer_id",
        "customer_birthday",
        "order_created_date",
        "product_type",
        "product_price",
    )
    birth_date = F.col("customer_birthday")
    created_date = F.col("order_created_date")
    age = completed_years(birth_date, created_date)
    is_age_known = (birth_date != UNKNOWN_BIRTHDAY) & (birth_date <= created_date)
    age_from = F.when(is_age_known, age - age % AGE_GROUP_YEARS).otherwise(UNKNOWN_AGE)
    spend = (
        Star.read(spark, data_dir)
        .orders(*columns)
        .groupBy(age_from.alias("age_from"), "product_type")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count("*").alias("count_order"),
            total_amount().alias("money"),
        )
    )
    spend, metrics = stage_and_measure(spend, orders=F.sum("count_order"))
    share_in_group = F.col("count_order") / F.sum("count_order").over(
        Window.partitionBy("age_from")
    )
    share_overall = F.sum("count_order").over(
        Window.partitionBy("product_type")
    ) / F.lit(metrics["orders"])
    return spend.withColumn("affinity", share_in_group / share_overall)


def craftsman_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top craftsmen by order count per category and month, with their rank in the previous month."""
    group_cols = ["product_type", "month"]
    craftsman_keys = ["product_type", "month", "craftsman_id"]
    orders = (
        Star.read(spark, data_dir)
        .dated()
        .orders(*craftsman_keys, "product_price")
        .where("product_type is not null")
    )
    sales = stage(
        orders.groupBy(*craftsman_keys).agg(
            F.count("*").alias("count_order"), total_amount().alias("money")
        )
    )
    rank_order = [F.desc("count_order"), F.desc("money"), "craftsman_id"]
    top_craftsmen = stage(
        top_n_per_group(sales, group_cols, rank_order, places, "place")
    )

    # Derive the previous rank by counting craftsmen who sorted at or ahead of each top craftsman, avoiding a full ranking.
    sort_key = F.struct(
        (-F.col("count_order")).alias("orders"),
        (-F.col("money")).alias("money"),
        "craftsman_id",
    )
    previous_month = sales.withColumn("month", F.add_months("month", 1)).select(
        *craftsman_keys, sort_key.alias("standing")
    )
    competitors = previous_month.select(*group_cols, F.col("standing").alias("rival"))
    previous_ranks = (
        skew_join(
            competitors,
            stage(previous_month.join(top_craftsmen, craftsman_keys, "left_semi")),
            group_cols,
            by=["rival"],
        )
        .groupBy(*craftsman_keys)
        .agg(
            F.count_if(F.col("rival") <= F.col("standing"))
            .cast("int")
            .alias("previous_place")
        )
    )
    leaderboard = top_craftsmen.join(previous_ranks, craftsman_keys, "left").withColumn(
        "report_period", format_period("month")
    )
    return leaderboard.select(
        "product_type",
        "report_period",
        "place",
        "craftsman_id",
        "count_order",
        "money",
        "previous_place",
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily created and completed order counts, and the count and value of orders open at end of day.

    Orders with invalid dates are excluded: those completed before creation, or done without a completion date.
    """
    created_date = F.col("order_created_date")
    completion_date = F.col("order_completion_date")
    has_valid_dates = F.coalesce(
        completion_date >= created_date, ~F.col("order_status").eqNullSafe(DONE)
    )
    orders = Star.read(spark, data_dir).dated().where(has_valid_dates)
    orders = orders.orders(
        "order_created_date", "order_completion_date", "product_price"
    )

    def build_event(
        event_date: Column, created_count: int, completed_count: int, amount: Column
    ) -> Column:
        counts = (
            F.lit(created_count).alias("created_orders"),
            F.lit(completed_count).alias("completed_orders"),
        )
        return F.struct(
            event_date.alias("calendar_date"), *counts, amount.alias("money")
        )

    # Emit two events per order (created, completed) instead of one row per open day.
    price = F.col("product_price")
    events = orders.select(
        F.inline(
            F.array(
                build_event(created_date, 1, 0, price),
                build_event(completion_date, 0, 1, -price),
            )
        )
    )
    event_totals = stage(
        events.groupBy("calendar_date").agg(
            *sum_columns("created_orders", "completed_orders", "money")
        )
    )
    date_spine = F.explode(
        F.sequence(F.min("calendar_date"), F.max("calendar_date"))
    ).alias("calendar_date")
    daily_totals = (
        event_totals.where("created_orders > 0")
        .select(date_spine)
        .join(event_totals, "calendar_date", "left")
        .fillna(0)
    )

    deltas = {
        "open_orders": F.expr("created_orders - completed_orders"),
        "open_money": F.col("money").cast(TOTAL),
    }
    return compute_prefix_sums(daily_totals, ["calendar_date"], deltas).rows.select(
        "calendar_date",
        "created_orders",
        "completed_orders",
        (F.col("open_orders") + deltas["open_orders"]).alias("open_orders"),
        (F.col("open_money") + deltas["open_money"]).cast(TOTAL).alias("open_money"),
    )
