"""Business measures shared by all marts and reports."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from stallbook.model import BIGINT, DONE, STATUSES, TOTAL

# The platform's share of every order.
COMMISSION_RATE = Decimal("0.1")

STATUS_COUNTS = (
    *(f"count_order_{status.replace(' ', '_')}" for status in STATUSES),
    "count_order_not_done",
)
_STATUS_CONDITIONS = (
    *(f"order_status = '{name}'" for name in STATUSES),
    f"order_status != '{DONE}'",
)


def commission(revenue: Column | str) -> Column:
    """Compute the platform's commission on revenue, rounded half away from zero to an integer."""
    amount = F.col(revenue) if isinstance(revenue, str) else revenue
    return F.round(amount * F.lit(COMMISSION_RATE)).try_cast(BIGINT)


def total_amount(amount: Column | str = "product_price") -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def status_counts() -> list[Column]:
    """Return the ``STATUS_COUNTS`` aggregates. Statuses match exactly, and null statuses are not counted."""
    return [
        F.expr(f"count_if({condition}) as {name}")
        for name, condition in zip(STATUS_COUNTS, _STATUS_CONDITIONS, strict=True)
    ]


def status_indicators() -> list[Column]:
    """Return a per-order 0/1 indicator column for each of the ``status_counts``."""
    return [
        F.expr(f"if({condition}, 1L, 0L) as {name}")
        for name, condition in zip(STATUS_COUNTS, _STATUS_CONDITIONS, strict=True)
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to combine partial aggregates."""
    return [F.expr(f"sum({column}) as {column}") for column in columns]


def median_contribution(
    value_col: str, weight: Column, group_cols: Sequence[str]
) -> Column:
    """Return a histogram row's contribution to the median. Summing over the group gives its exact median.

    ``weight`` is the frequency of the integer in ``value_col``, and must be 0 where that value is null. Using a
    histogram bounds the window size by the number of distinct values, regardless of the group's row count.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    cumulative_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_weight = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )

    def contains_position(position: Column) -> Column:
        return (
            (cumulative_weight - weight < position) & (position <= cumulative_weight)
        ).cast("int")

    midpoint_count = contains_position(
        F.shiftright(total_weight + 1, 1)
    ) + contains_position(F.shiftright(total_weight, 1) + 1)
    # Half-integers are represented exactly as doubles.
    return F.col(value_col) / 2 * midpoint_count
