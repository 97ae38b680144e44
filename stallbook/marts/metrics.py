"""Monthly metrics shared by the customer and craftsman marts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import format_period
from stallbook.functions.measures import (
    STATUS_COUNTS,
    commission,
    median_contribution,
    status_counts,
    status_indicators,
)
from stallbook.model import BIGINT, DONE, MEDIAN, PRICE, STATUSES, TOTAL
from stallbook.operators.joins import (
    HotKeys,
    fits_broadcast,
    repartition_by_key,
    estimate_sort_partitions,
)
from stallbook.operators.winners import most_frequent_from_counts

# The ``Star.orders`` columns needed to compute a mart.
ORDER_COLUMNS = (
    "customer_id",
    "craftsman_id",
    "month",
    "days",
    "order_status",
    "product_type",
    "product_price",
)

ADDITIVE_MEASURES = ("count_order", "money", "priced", *STATUS_COUNTS)

# Descriptions of the columns shared by both marts.
COLUMN_DESCRIPTIONS = {
    "id": "Number of the row. It is unique, and stays the same for as long as the row is in the mart.",
    "report_period": "The month in which the orders were created, as yyyy-MM.",
    "platform_money": "The platform's 10% of the month's turnover, rounded half away from zero to whole units.",
    "count_order": "Orders created in the month, whatever their status.",
    "avg_price_order": "Mean of the known prices of the month's orders, rounded half away from zero to cents.",
    "median_time_order_completed": "Median days from creation to completion; null if no order has both dates.",
    "top_product_category": "The category with the most orders over all months. Ties go to the first by code point.",
    **{
        name: f"The month's orders whose status is exactly '{status}'."
        for name, status in zip(STATUS_COUNTS[:-1], STATUSES, strict=True)
    },
    STATUS_COUNTS[
        -1
    ]: f"The month's orders that have a status, and one other than '{DONE}'.",
}


class Tallies(NamedTuple):
    """Partial aggregates per owner (customer or craftsman) for building a mart. New orders can be merged by summing.

    Attributes:
        durations: ``ADDITIVE_MEASURES`` per month and days to completion. Rows with the same key are additive.
        categories: ``count_order`` per product category.
        partners: ``count_order`` per craftsman of a customer, or customer of a craftsman.

    Owners whose orders are all unaggregated in ``durations``, with category and partner, are omitted from
    ``categories`` and ``partners``.
    """

    durations: DataFrame
    categories: DataFrame
    partners: DataFrame

    @classmethod
    def of(cls, orders: DataFrame, owner_col: str, partner_col: str) -> "Tallies":
        """Build partial aggregates. For large inputs, pre-aggregate only the hot keys that would overload a task.

        Pre-aggregation would barely reduce the other owners' orders, so they are shuffled once, unaggregated.
        """
        if fits_broadcast(orders):
            return cls._added_up(orders, owner_col, partner_col)
        is_hot = HotKeys.find(
            orders, [owner_col], estimate_sort_partitions(orders)
        ).is_hot()
        hot_aggs = cls._added_up(orders.where(is_hot), owner_col, partner_col)
        unaggregated = _to_histogram_rows(
            orders.where(~is_hot), owner_col, "product_type", partner_col
        )
        return hot_aggs._replace(
            durations=hot_aggs.durations.unionByName(
                unaggregated, allowMissingColumns=True
            )
        )

    @classmethod
    def of_each(cls, orders: DataFrame, owner_col: str, partner_col: str) -> "Tallies":
        """Build one unaggregated row per order, for callers that aggregate downstream."""
        unit_count = F.lit(1).cast(BIGINT).alias("count_order")
        value_counts = (
            orders.select(owner_col, col, unit_count)
            for col in ("product_type", partner_col)
        )
        return cls(_to_histogram_rows(orders, owner_col), *value_counts)

    @classmethod
    def _added_up(
        cls, orders: DataFrame, owner_col: str, partner_col: str
    ) -> "Tallies":
        order_count = F.count("*").alias("count_order")
        value_counts = (
            orders.groupBy(owner_col, col).agg(order_count)
            for col in ("product_type", partner_col)
        )
        return cls(build_duration_histogram(orders, owner_col), *value_counts)


def build_duration_histogram(orders: DataFrame, owner_col: str) -> DataFrame:
    """Aggregate orders by owner, month and days to completion, producing ``Tallies.durations``."""
    return orders.groupBy(owner_col, "month", "days").agg(
        F.count("*").alias("count_order"),
        F.sum("product_price").alias("money"),
        F.count("product_price").alias("priced"),
        *status_counts(),
    )


def compute_monthly_metrics(
    histogram: DataFrame, owner_col: str, **mode_cols: str
) -> DataFrame:
    """Compute turnover, commission, mean price, exact median days and status counts per owner and report period.

    ``histogram`` is the output of ``build_duration_histogram``. Undated orders form one group with a null period.
    ``mode_cols`` maps output names to source columns. Each output holds the source column's most frequent value
    across the owner's rows. Ties go to the smallest value.
    """
    weight = F.when(F.isnotnull("days"), F.col("count_order")).otherwise(0)
    # A single sort is reused for the modes, the median, the monthly sums and the downstream joins.
    # A groupBy would hold all of a task's months in a hash table and lose the sort order.
    df = repartition_by_key(histogram, owner_col).sortWithinPartitions(
        owner_col, "month", "days"
    )
    owner_window = Window.partitionBy(owner_col)
    month_window = Window.partitionBy(owner_col, "month").orderBy("days")
    full_month_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    df = df.withColumns(
        {
            name: F.mode(col, deterministic=True).over(owner_window)
            for name, col in mode_cols.items()
        }
    )
    contributions = df.withColumn(
        "median", median_contribution("days", weight, [owner_col, "month"])
    )
    totals = {
        name: F.sum(name).over(full_month_window)
        for name in (*ADDITIVE_MEASURES, "median")
    }
    monthly = contributions.withColumns(
        {**totals, "_place": F.row_number().over(month_window)}
    ).where("_place = 1")
    turnover = F.col("money").cast(TOTAL)
    return monthly.select(
        owner_col,
        format_period("month").alias("report_period"),
        turnover.alias("money"),
        commission(turnover).alias("platform_money"),
        "count_order",
        F.try_divide(turnover, "priced").cast(PRICE).alias("avg_price_order"),
        F.col("median").cast(MEDIAN).alias("median_time_order_completed"),
        *STATUS_COUNTS,
        *mode_cols,
    )


def build_monthly_report(
    aggregates: Tallies, owner_col: str, partner_col: str, top_partner_col: str
) -> DataFrame:
    """Compute the monthly metrics and add each owner's most frequent category and partner across all their orders."""
    top_category = most_frequent_from_counts(
        aggregates.categories,
        owner_col,
        "product_type",
        "count_order",
        "top_product_category",
    )
    top_partner = most_frequent_from_counts(
        aggregates.partners, owner_col, partner_col, "count_order", top_partner_col
    )
    top_values = top_category.join(top_partner, owner_col)
    if partner_col not in aggregates.durations.columns:
        return compute_monthly_metrics(aggregates.durations, owner_col).join(
            top_values, owner_col
        )
    monthly = compute_monthly_metrics(
        aggregates.durations, owner_col, _category="product_type", _partner=partner_col
    )
    fallback_cols = {"top_product_category": "_category", top_partner_col: "_partner"}
    coalesced = {
        name: F.coalesce(name, fallback) for name, fallback in fallback_cols.items()
    }
    return (
        monthly.join(top_values, owner_col, "left")
        .withColumns(coalesced)
        .drop(*fallback_cols.values())
    )


def _to_histogram_rows(
    orders: DataFrame, owner_col: str, *extra_cols: str
) -> DataFrame:
    unit_count = F.lit(1).cast(BIGINT).alias("count_order")
    has_price = F.isnotnull("product_price").cast(BIGINT).alias("priced")
    amount = F.col("product_price").alias("money")
    return orders.select(
        owner_col,
        "month",
        "days",
        unit_count,
        amount,
        has_price,
        *status_indicators(),
        *extra_cols,
    )
