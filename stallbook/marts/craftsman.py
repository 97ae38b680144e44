"""The craftsman mart: the seller-side counterpart of the customer mart."""

from pyspark.sql import DataFrame

from stallbook.functions.measures import STATUS_COUNTS
from stallbook.marts.metrics import (
    COLUMN_DESCRIPTIONS,
    ORDER_COLUMNS,
    Tallies,
    build_monthly_report,
)
from stallbook.model import BIGINT, CRAFTSMAN, MEDIAN, PRICE, TEXT, TOTAL, TableSpec
from stallbook.warehouse.star import Star

CRAFTSMAN_MART = TableSpec(
    "craftsman_report_datamart",
    {
        "id": BIGINT,
        "craftsman_id": BIGINT,
        "report_period": TEXT,
        "craftsman_name": TEXT,
        "sales_money": TOTAL,
        "platform_money": BIGINT,
        "count_order": BIGINT,
        "avg_price_order": PRICE,
        "median_time_order_completed": MEDIAN,
        "top_product_category": TEXT,
        "top_customer": BIGINT,
        **dict.fromkeys(STATUS_COUNTS, BIGINT),
    },
    required=("id", "craftsman_id", "report_period"),
    id_column="id",
    key=("craftsman_id", "report_period"),
    partition_by="report_period",
    descriptions={
        **COLUMN_DESCRIPTIONS,
        "craftsman_id": "The warehouse's id of the craftsman who got the orders.",
        "craftsman_name": "The craftsman's name, as the warehouse holds it now.",
        "sales_money": "What the craftsman sold in the month: the sum of the orders' known prices.",
        "top_customer": "Id of the customer with the most of the craftsman's orders ever. Ties go to the lowest.",
    },
    checks_ids=True,
)


def craftsman_months(star: Star, orders: DataFrame | None = None) -> DataFrame:
    """Build one row per craftsman and month with orders, without the surrogate key.

    Undated orders count only towards the top category and top customer.
    ``orders`` restricts the computation to a subset of craftsmen, and must contain their full order history.
    """
    orders = star.shared_orders(*ORDER_COLUMNS) if orders is None else orders
    aggregates = Tallies.of(orders, "craftsman_id", "customer_id")
    report = build_monthly_report(
        aggregates, "craftsman_id", "customer_id", "top_customer"
    )
    enriched = report.join(
        star[CRAFTSMAN].select("craftsman_id", "craftsman_name"), "craftsman_id"
    )
    dated_rows = enriched.where("report_period is not null")
    return dated_rows.withColumnRenamed("money", "sales_money").select(
        *CRAFTSMAN_MART.columns[1:]
    )
