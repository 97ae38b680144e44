"""Customer loyalty reports based on purchase recency, frequency and spend.

Per-customer windows and arrays hold days or months rather than orders, so their size is bounded by the date range.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook import defaults
from stallbook.functions.dates import (
    month_number,
    month_start,
    months_after,
    format_period,
)
from stallbook.functions.measures import commission, median_contribution, total_amount
from stallbook.model import CUSTOMER, FACT, MEDIAN, TOTAL
from stallbook.operators.joins import skew_join
from stallbook.operators.numbering import compute_prefix_sums
from stallbook.operators.winners import most_frequent
from stallbook.storage.scratch import stage, stage_and_measure
from stallbook.warehouse.star import Star, read_table

# A customer gets the first tier whose threshold exceeds the share of total spend from higher-spending customers.
TIERS = {"gold": Decimal("0.5"), "silver": Decimal("0.8")}
DEFAULT_TIER = "bronze"

SCORE_LEVELS = 5


def lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored customer's order count, spend, commission, first and last order date and median order gap."""
    star = Star.read(spark, data_dir)
    daily = _compute_order_gaps(
        star.orders("customer_id", "order_created_date", "product_price")
    )
    daily = daily.withColumn(
        "median",
        median_contribution("gap", F.isnotnull("gap").cast("int"), ["customer_id"]),
    )
    month = month_start("order_created_date")
    is_first_in_month = month.isNotNull() & ~month.eqNullSafe(month_start("day_before"))
    customer_stats = daily.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"),
        total_amount("money").alias("money"),
        F.min("order_created_date").alias("first_order_date"),
        F.max("order_created_date").alias("last_order_date"),
        F.count_if(is_first_in_month).alias("months"),
        F.sum("median").cast(MEDIAN).alias("median_gap_days"),
    )
    total_spend = _coalesce_zero("money").cast(TOTAL)
    return (
        star[CUSTOMER]
        .join(customer_stats, "customer_id", "left")
        .select(
            "customer_id",
            _coalesce_zero("orders").alias("count_order"),
            total_spend.alias("customer_money"),
            commission(total_spend).alias("platform_money"),
            "first_order_date",
            "last_order_date",
            _coalesce_zero("months").alias("active_months"),
            "median_gap_days",
        )
    )


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend since each customer's first order, with its change, rolling 3-month and running totals."""
    orders = (
        Star.read(spark, data_dir)
        .dated()
        .orders("customer_id", "month", "product_price")
    )
    activity = orders.groupBy("customer_id", "month").agg(
        F.count("*").alias("orders"), total_amount().alias("money")
    )
    activity, metrics = stage_and_measure(activity, last_month=F.max("month"))

    # Fill gaps by generating the inactive months after each active one, which needs only one shuffle by customer.
    by_month = Window.partitionBy("customer_id").orderBy("month")
    span_end = F.coalesce(
        F.add_months(F.lead("month").over(by_month), -1), F.lit(metrics["last_month"])
    )
    spans = activity.withColumn(
        "quiet_months", month_number(span_end) - month_number("month")
    )
    is_active = F.col("step") == 0
    monthly_spend = spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), "quiet_months"))
    ).select(
        "customer_id",
        F.add_months("month", "step").alias("month"),
        F.when(is_active, F.col("orders")).otherwise(0).alias("count_order"),
        F.when(is_active, F.col("money"))
        .otherwise(0)
        .cast(TOTAL)
        .alias("customer_money"),
    )
    spend = F.col("customer_money")
    rolling_spend = (
        spend + F.lag(spend, 1, 0).over(by_month) + F.lag(spend, 2, 0).over(by_month)
    )
    cumulative_window = by_month.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly_spend.select(
        "customer_id",
        format_period("month").alias("report_period"),
        "count_order",
        spend,
        (spend - F.lag(spend).over(by_month)).cast(TOTAL).alias("money_change"),
        rolling_spend.cast(TOTAL).alias("money_3_months"),
        F.sum(spend).over(cumulative_window).cast(TOTAL).alias("money_to_date"),
    )


def loyalty_tiers(
    spark: SparkSession, data_dir: str, report_date: date = defaults.REPORT_DATE
) -> DataFrame:
    """Rank customers with positive spend in the twelve months before ``report_date`` and assign them to ``TIERS``."""
    trailing_year = Star.read(spark, data_dir).created_before(report_date)
    trailing_year = trailing_year.where(
        F.col("order_created_date") >= months_after(report_date, -12)
    )
    orders = trailing_year.orders("customer_id", "product_price")
    spend = orders.groupBy("customer_id").agg(total_amount().alias("customer_money"))
    paying_customers = stage(spend.where("customer_money > 0"))

    # Rank distinct amounts so that customers with equal spend get the same result, however many are tied.
    spend_counts = paying_customers.groupBy("customer_money").count()
    sums = {
        "customers_ahead": F.col("count"),
        "money_ahead": (F.col("customer_money") * F.col("count")).cast(TOTAL),
    }
    prefix_sums, totals = compute_prefix_sums(
        spend_counts, [F.desc("customer_money")], sums
    )
    preceding_spend = F.col("money_ahead").cast(TOTAL)
    total_spend = F.lit(totals["money_ahead"]).cast(TOTAL)
    tier_cases = [
        F.when(preceding_spend < total_spend * F.lit(share), tier)
        for tier, share in TIERS.items()
    ]
    return skew_join(
        paying_customers, prefix_sums, ["customer_money"], by=["customer_id"]
    ).select(
        "customer_id",
        "customer_money",
        (F.col("customers_ahead") + 1).alias("spend_rank"),
        (preceding_spend.cast("double") / total_spend.cast("double")).alias(
            "share_ahead"
        ),
        F.coalesce(*tier_cases, F.lit(DEFAULT_TIER)).alias("tier"),
    )


def compute_rfm_metrics(star: Star, report_date: date) -> DataFrame:
    """Compute days since the last order, order count and spend per customer, from orders before ``report_date``."""
    orders = star.created_before(report_date).orders(
        "customer_id", "order_created_date", "product_price"
    )
    return orders.groupBy("customer_id").agg(
        F.datediff(F.lit(report_date), F.max("order_created_date")).alias(
            "recency_days"
        ),
        F.count("*").alias("count_order"),
        total_amount().alias("customer_money"),
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, report_date: date = defaults.REPORT_DATE
) -> DataFrame:
    """Score customers 1 to 5 on recency, frequency and spend, using the exact fraction of customers ranked lower."""
    customers = compute_rfm_metrics(Star.read(spark, data_dir), report_date)
    customers, metrics = stage_and_measure(customers, size=F.count("*"))
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("count_order"),
        "m_score": F.col("customer_money"),
    }
    measures = {score_name: value.cast(TOTAL) for score_name, value in measures.items()}

    # Rank all three measures in one global ordering; each measure offsets the next by the number of customers.
    unpivoted = customers.select(
        F.posexplode(F.array(*measures.values())).alias("measure", "merit")
    )
    prefix_sums = compute_prefix_sums(
        unpivoted.groupBy("measure", "merit").count(),
        ["measure", "merit"],
        {"before": F.col("count")},
    )
    num_customers = F.lit(metrics["size"]).cast("long")
    num_lower = F.col("before") - F.col("measure") * num_customers
    levels = prefix_sums.rows.withColumn(
        "level",
        (F.call_function("div", num_lower * SCORE_LEVELS, num_customers) + 1).cast(
            "int"
        ),
    )

    # Levels are monotonic in the value, so each level's minimum (at most 15 in total) is enough to score all customers.
    thresholds = (
        levels.groupBy("measure", "level").agg(F.min("merit").alias("lowest")).collect()
    )
    for measure_index, (score_name, value) in enumerate(measures.items()):
        level_cases = [
            F.when(value >= row.lowest, row.level)
            for row in thresholds
            if row.measure == measure_index
        ]
        customers = customers.withColumn(
            score_name, F.array_max(F.array(F.lit(1), *level_cases))
        )
    return customers


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month. Includes every dated fact row."""
    fact = read_table(spark, data_dir, FACT).where("order_created_date is not null")
    customers = fact.groupBy("customer_id").agg(
        F.collect_set(month_start("order_created_date")).alias("months")
    )
    activity = customers.select(
        F.array_min("months").alias("first"), F.explode("months").alias("month")
    )
    month_offset = month_number("month") - month_number("first")
    cohorts = (
        activity.groupBy("first", "month")
        .count()
        .groupBy("first")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month_offset, "count"))).alias(
                "active"
            )
        )
    )
    last_month = F.lit(
        fact.agg(month_number(F.max("order_created_date"))).first()[0]
    ).cast("int")
    grid = cohorts.withColumn(
        "months_since",
        F.explode(F.sequence(F.lit(0), last_month - month_number("first"))),
    )
    cohort_size = F.col("active")[0]
    num_active = _coalesce_zero(F.try_element_at("active", "months_since"))
    return grid.select(
        format_period("first").alias("cohort"),
        "months_since",
        cohort_size.alias("cohort_size"),
        num_active.alias("active_customers"),
        (num_active / cohort_size).alias("retention"),
    )


def lapsed_customers(
    spark: SparkSession,
    data_dir: str,
    report_date: date = defaults.REPORT_DATE,
    min_order_days: int = 3,
) -> DataFrame:
    """Return a win-back list of regular customers whose current inactivity exceeds their longest gap between orders."""
    star = Star.read(spark, data_dir).created_before(report_date)
    orders = star.shared_orders(
        "customer_id", "order_created_date", "product_type", "product_price"
    )
    gap_stats = (
        _compute_order_gaps(orders)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            F.max("gap").alias("longest_gap_days"),
            F.datediff(F.lit(report_date), F.max("order_created_date")).alias(
                "silent_days"
            ),
        )
    )
    lapsed = gap_stats.where(
        (F.col("order_days") >= min_order_days)
        & (F.col("silent_days") > F.col("longest_gap_days"))
    )
    return (
        lapsed.join(
            most_frequent(
                orders, "customer_id", "product_type", "top_product_category"
            ),
            "customer_id",
        )
        .join(star[CUSTOMER], "customer_id")
        .select(
            "customer_id",
            "customer_email",
            *gap_stats.columns[1:],
            "top_product_category"
        )
    )


def _compute_order_gaps(orders: DataFrame) -> DataFrame:
    """Aggregate by customer and order date, adding the previous order date (``day_before``) and the ``gap`` in days."""
    daily = orders.groupBy("customer_id", "order_created_date").agg(
        F.count("*").alias("orders"), F.sum("product_price").alias("money")
    )
    prev_date = F.lag("order_created_date").over(
        Window.partitionBy("customer_id").orderBy("order_created_date")
    )
    return daily.withColumn("day_before", prev_date).withColumn(
        "gap", F.datediff("order_created_date", "day_before")
    )


def _coalesce_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))
