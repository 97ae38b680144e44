"""Keys and required columns, spelt out. The jobs and the SQL that checks them both take these from the model."""

from stallbook.marts.customer import MART, REQUIRED
from stallbook.model import ORDER_KEY, WAREHOUSE_TABLES


def test_natural_keys_and_updatable_columns():
    assert {
        spec.name: (spec.id_column, spec.key, spec.attributes)
        for spec in WAREHOUSE_TABLES
    } == {
        "d_customer": (
            "customer_id",
            ("customer_name", "customer_email"),
            ("customer_address", "customer_birthday"),
        ),
        "d_craftsman": (
            "craftsman_id",
            ("craftsman_name", "craftsman_email"),
            ("craftsman_address", "craftsman_birthday"),
        ),
        "d_product": (
            "product_id",
            ("product_name", "product_description", "product_price"),
            ("product_type",),
        ),
        "f_order": (
            "order_id",
            ("product_id", "craftsman_id", "customer_id", "order_created_date"),
            ("order_completion_date", "order_status"),
        ),
    }
    assert " ".join(ORDER_KEY) == (
        "customer_name customer_email craftsman_name craftsman_email product_name product_description product_price "
        "order_created_date"
    )


def test_mart_grain_is_customer_month_and_only_median_is_optional():
    assert (MART.id_column, MART.key) == ("id", ("customer_id", "report_period"))
    assert " ".join(REQUIRED) == (
        "customer_id customer_name customer_address customer_birthday customer_email customer_money platform_money "
        "count_order avg_price_order top_product_category top_craftsman count_order_created count_order_in_progress "
        "count_order_delivery count_order_done count_order_not_done report_period"
    )
