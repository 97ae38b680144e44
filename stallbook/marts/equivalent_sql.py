"""Reference DuckDB SQL for the marts, written against the input tables. Tests compare job output with it.

Surrogate keys are omitted because their values are arbitrary.
"""

from stallbook.warehouse.equivalent_sql import ORDERS, orders

WATERMARK = "timestamp '2024-11-01 02:00:00'"

STATUS_COUNTS = """
    count(*) filter (order_status = 'created') as count_order_created,
    count(*) filter (order_status = 'in progress') as count_order_in_progress,
    count(*) filter (order_status = 'delivery') as count_order_delivery,
    count(*) filter (order_status = 'done') as count_order_done,
    count(*) filter (order_status <> 'done') as count_order_not_done
"""

# DuckDB averages decimals as doubles, so the mean is computed and rounded in integer cents instead.
_METRICS = f"""
    sum(product_price)::decimal(25, 2) as money,
    round(sum(product_price) * 0.1)::bigint as platform_money,
    count(*) as count_order,
    (sign(sum(product_price)) * (((abs(sum(product_price)) * 200)::hugeint + count(product_price))
        // nullif(2 * count(product_price), 0))::decimal(20, 0) * 0.01)::decimal(15, 2) as avg_price_order,
    median(days)::decimal(10, 1) as median_time_order_completed,
    {STATUS_COUNTS}
"""


def most_frequent_sql(relation: str, owner_col: str, value_col: str, alias: str) -> str:
    """Return SQL for the most frequent non-null ``value_col`` per ``owner_col``. Ties go to the smallest value."""
    return f"""
    select {owner_col}, {value_col} as {alias} from {relation} where {value_col} is not null group by {owner_col}, {value_col}
    qualify row_number() over (partition by {owner_col} order by count(*) desc, {value_col}) = 1
    """


def customer_months_sql(orders_sql: str) -> str:
    """Return SQL that aggregates the given orders by customer and month, before constraint validation."""
    return f"""
    with sold as materialized ({orders_sql})
    select * rename (money as customer_money) from (
        select customer_id, customer_name, customer_address, customer_birthday, customer_email, report_period,
            {_METRICS}
        from sold group by all
    )
    left join ({most_frequent_sql("sold", "customer_id", "product_type", "top_product_category")}) using (customer_id)
    left join ({most_frequent_sql("sold", "customer_id", "craftsman_id", "top_craftsman")}) using (customer_id)
    """


def customer_mart_sql(orders_sql: str) -> str:
    """Return SQL that builds the customer mart from the given orders."""
    return f"""
    select customer_id, customer_name, customer_address, customer_birthday, customer_email,
        try_cast(customer_money as decimal(15, 2)) as customer_money, platform_money, count_order,
        try_cast(avg_price_order as decimal(10, 2)) as avg_price_order, median_time_order_completed,
        top_product_category, top_craftsman, count_order_created, count_order_in_progress,
        count_order_delivery, count_order_done, count_order_not_done, report_period
    from ({customer_months_sql(orders_sql)})
    where columns(* exclude (median_time_order_completed)) is not null
        and abs(customer_money) < 10000000000000 and abs(avg_price_order) < 100000000
    """


def craftsman_mart_sql(orders_sql: str) -> str:
    """Return SQL that builds the craftsman mart from the given orders."""
    return f"""
    with sold as materialized ({orders_sql})
    select craftsman_id, report_period, craftsman_name, money as sales_money, platform_money, count_order,
        avg_price_order, median_time_order_completed, top_product_category, top_customer, count_order_created,
        count_order_in_progress, count_order_delivery, count_order_done, count_order_not_done
    from (select craftsman_id, craftsman_name, report_period, {_METRICS} from sold group by all)
    left join ({most_frequent_sql("sold", "craftsman_id", "product_type", "top_product_category")}) using (craftsman_id)
    left join ({most_frequent_sql("sold", "craftsman_id", "customer_id", "top_customer")}) using (craftsman_id)
    where report_period is not null
    """


CUSTOMER_MART = customer_mart_sql(ORDERS)
CUSTOMER_MART_AT_WATERMARK = customer_mart_sql(
    orders(visible=f"load_dttm <= {WATERMARK}")
)

CUSTOMER_MONTHLY_METRICS = f"""
select * rename (money as customer_money)
from (select customer_id, report_period, {_METRICS} from ({ORDERS}) group by all)
"""

CRAFTSMAN_MART = craftsman_mart_sql(ORDERS)

CHANGED_ORDERS = f"""
select order_id, customer_id, craftsman_id, product_id, report_period,
    order_loaded > {WATERMARK} as order_changed, customer_loaded > {WATERMARK} as customer_changed,
    craftsman_loaded > {WATERMARK} as craftsman_changed, product_loaded > {WATERMARK} as product_changed,
    max(last_load_dttm) over () as next_mark
from ({ORDERS})
where order_changed or customer_changed or craftsman_changed or product_changed
"""

AFFECTED_CUSTOMERS = f"""
select customer_id, delta_orders, history_orders, first_period,
    coalesce(reported, 0) as mart_rows, reported is not null as already_reported
from (
    select customer_id, count(*) filter (last_load_dttm > {WATERMARK}) as delta_orders, count(*) as history_orders,
        min(report_period) filter (last_load_dttm > {WATERMARK}) as first_period
    from ({ORDERS}) group by customer_id
)
left join (select customer_id, count(*) as reported from ({CUSTOMER_MART_AT_WATERMARK}) group by all)
    using (customer_id)
where delta_orders > 0
"""
