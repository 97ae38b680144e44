"""Schema and transformations for the customer mart: one row per customer and month with orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.measures import STATUS_COUNTS
from stallbook.functions.rows import (
    all_not_null,
    matching_condition_names,
    null_columns,
)
from stallbook.marts.metrics import (
    COLUMN_DESCRIPTIONS,
    ORDER_COLUMNS,
    Tallies,
    compute_monthly_metrics,
    build_monthly_report,
    build_duration_histogram,
)
from stallbook.model import (
    BIGINT,
    CUSTOMER,
    DATE,
    LOAD_TIME,
    MEAN_PRICE,
    MEDIAN,
    PRICE,
    TEXT,
    TOTAL,
    TableSpec,
)
from stallbook.warehouse.star import Star

_COLUMNS = {
    "customer_id": BIGINT,
    "customer_name": TEXT,
    "customer_address": TEXT,
    "customer_birthday": DATE,
    "customer_email": TEXT,
    "customer_money": PRICE,
    "platform_money": BIGINT,
    "count_order": BIGINT,
    "avg_price_order": MEAN_PRICE,
    "median_time_order_completed": MEDIAN,
    "top_product_category": TEXT,
    "top_craftsman": BIGINT,
    **dict.fromkeys(STATUS_COUNTS, BIGINT),
    "report_period": TEXT,
}

# The median is null for a month with no completed orders. All other columns must be non-null.
REQUIRED = tuple(name for name in _COLUMNS if name != "median_time_order_completed")

# Amounts are computed in these wider types, and may overflow the mart's column types.
_WIDE_TYPES = {"customer_money": TOTAL, "avg_price_order": PRICE}
_OVERSIZED = {
    name: f"{name} is not null and try_cast({name} as {_COLUMNS[name].simpleString()}) is null"
    for name in _WIDE_TYPES
}

MART = TableSpec(
    "customer_report_datamart",
    {"id": BIGINT, **_COLUMNS},
    required=("id", *REQUIRED),
    id_column="id",
    key=("customer_id", "report_period"),
    partition_by="report_period",
    descriptions={
        **COLUMN_DESCRIPTIONS,
        "customer_id": "The warehouse's id of the customer who placed the orders.",
        "customer_name": "The customer's name, as the warehouse holds it now.",
        "customer_address": "The customer's present address, also in rows of earlier months.",
        "customer_birthday": "The customer's date of birth; 1900-01-01 where the order systems don't know it.",
        "customer_email": "The customer's email address, which may be empty.",
        "customer_money": "What the customer spent in the month: the sum of the orders' known prices.",
        "top_craftsman": "Id of the craftsman with the most of the customer's orders ever. Ties go to the lowest.",
    },
    checks_ids=True,
)
REJECTS = TableSpec(
    "customer_report_rejects",
    {**_COLUMNS, **_WIDE_TYPES, "missing_columns": TEXT, "oversized_columns": TEXT},
    key=MART.key,
)


def customer_months(star: Star, orders: DataFrame | None = None) -> DataFrame:
    """Build one row per customer and month, before constraint validation and without the surrogate key.

    ``orders`` restricts the computation to a subset of customers, and must contain their full order history.
    """
    orders = star.shared_orders(*ORDER_COLUMNS) if orders is None else orders
    return customer_months_from_aggregates(
        Tallies.of(orders, "customer_id", "craftsman_id"), star[CUSTOMER]
    )


def customer_months_from_aggregates(
    aggregates: Tallies, customers: DataFrame
) -> DataFrame:
    """Build the ``customer_months`` rows from full-history aggregates and the customer dimension."""
    report = build_monthly_report(
        aggregates, "customer_id", "craftsman_id", "top_craftsman"
    )
    enriched = report.join(customers.drop(LOAD_TIME), "customer_id")
    return enriched.withColumnRenamed("money", "customer_money").select(*_COLUMNS)


def is_publishable() -> Column:
    """Return a predicate for rows whose required columns are non-null and whose amounts fit the mart's types."""
    return all_not_null(REQUIRED) & ~F.expr(" or ".join(_OVERSIZED.values()))


def add_rejection_reasons(rejected: DataFrame) -> DataFrame:
    """Convert rejected rows to the ``REJECTS`` schema, listing the columns that are missing or overflow."""
    reasons = {
        "missing_columns": null_columns(REQUIRED),
        "oversized_columns": matching_condition_names(_OVERSIZED),
    }
    return rejected.select(*_COLUMNS).withColumns(reasons)


def customer_monthly_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's metrics for every customer and month, including rows that the mart rejects.

    Finance needs these to reconcile the mart with the orders: unlike the mart, they cover every order.
    """
    orders = Star.read(spark, data_dir).orders(
        "customer_id", "month", "days", "order_status", "product_price"
    )
    metrics = compute_monthly_metrics(
        build_duration_histogram(orders, "customer_id"), "customer_id"
    )
    return metrics.withColumnRenamed("money", "customer_money")
