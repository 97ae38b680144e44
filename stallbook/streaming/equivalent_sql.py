"""Reference DuckDB SQL over the input tables. The tests compare it with the streaming jobs' final output."""

from stallbook.sources.equivalent_sql import (
    EXTERNAL_SITE_ORDERS,
    HAS_ORDER_KEY,
    ORDER_KEY_LIST,
    TWO_TABLE_SYSTEM_ORDERS,
)
from stallbook.warehouse.equivalent_sql import load_ctes_sql

LANDED_ORDERS = f"select distinct * from src1_orders_wide where {HAS_ORDER_KEY}"

ASSEMBLED_ORDERS = f"select distinct * from ({TWO_TABLE_SYSTEM_ORDERS})"

STREAMED_EXTERNAL_LOAD = f"""
{load_ctes_sql(EXTERNAL_SITE_ORDERS)}
select prior_id, {ORDER_KEY_LIST}, customer_address, craftsman_address, product_type, order_completion_date,
    order_status
from described where action <> 'keep'
"""

LOYALTY_TOTALS = f"""
select customer_name, customer_email, year(order_created_date)::int as order_year, count(*) as count_order,
    count(*) filter (done) as count_order_done, sum(product_price)::decimal(25, 2) as customer_money,
    max(order_created_date) as last_order_date
from (
    select {ORDER_KEY_LIST}, bool_or(order_status = 'done') as done
    from src1_orders_wide where {HAS_ORDER_KEY} group by all
)
group by all
"""

LOAD_VOLUME = """
select start::timestamp as window_start, (start + 7)::timestamp as window_end, count(*) as orders_written,
    count(*) filter (order_status = 'done') as orders_done,
    count(*) filter (strftime(order_created_date, '%Y-%m') < strftime(load_dttm, '%Y-%m')) as earlier_month_orders,
    min(order_created_date) as oldest_created_date
from (select *, load_dttm::date - unnest(range(7))::int as start from f_order)
group by start
"""
