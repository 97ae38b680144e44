"""What the exact reports return, as plain DuckDB SQL over the input tables. The tests compare the two.

The SQL is the most direct statement of each result, and is only meant for small tables.
"""

from stallbook.marts.equivalent_sql import STATUS_COUNTS, most_frequent_sql
from stallbook.warehouse.equivalent_sql import ORDERS

_ORDERS_CTE = f"sold as materialized ({ORDERS})"
_DATED_ORDERS_CTE = (
    f"sold as materialized (from ({ORDERS}) where order_created_date is not null)"
)
_ORDERS_BEFORE_REPORT_CTE = (
    f"sold as materialized (from ({ORDERS}) where order_created_date < '2024-12-01')"
)
_TOTAL_AMOUNT_EXPR = "coalesce(sum(product_price), 0)::decimal(25, 2)"

CATEGORY_PROFILE = f"""
with {_ORDERS_CTE}
select customer_id, product_type, count(*) as count_product, sum(product_price)::decimal(25, 2) as money,
    count(*) / sum(count(*)) over (partition by customer_id) as share,
    (rank() over (partition by customer_id order by count(*) desc))::int as category_rank,
    row_number() over (partition by customer_id order by count(*) desc, product_type) = 1 as is_top
from sold where product_type is not null group by customer_id, product_type
"""

CRAFTSMAN_PROFILE = f"""
with {_ORDERS_CTE}
select customer_id, craftsman_id, count(*) as count_order, {_TOTAL_AMOUNT_EXPR} as money,
    count(*) / sum(count(*)) over (partition by customer_id) as share,
    rank() over (partition by customer_id order by count(*) desc) as craftsman_rank
from sold group by customer_id, craftsman_id
"""

FAVOURITE_CRAFTSMEN = f"""
with {_ORDERS_CTE},
counts as (
    select customer_id, craftsman_id, count(*) as n, max(count(*)) over (partition by customer_id) as most
    from sold group by customer_id, craftsman_id
)
select customer_id, min(craftsman_id) filter (n = most) as top_craftsman, max(n) as top_orders,
    count(*) filter (n = most) as tied_craftsmen, count(*) as craftsmen, sum(n)::bigint as count_order
from counts group by customer_id
"""

MIXED_GRAIN_AUDIT = f"""
with {_ORDERS_CTE},
tops as (
    select customer_id from sold group by customer_id, product_type
    qualify rank() over (partition by customer_id order by count(product_type) desc) = 1
)
select customer_id, periods, top_categories, craftsmen, periods * top_categories * craftsmen as legacy_rows,
    legacy_rows - periods as surplus_rows, money::decimal(25, 2) as true_money,
    (money * (top_categories * craftsmen))::decimal(38, 2) as legacy_money
from (
    select customer_id, count(distinct coalesce(report_period, 'undated')) as periods,
        count(distinct craftsman_id) as craftsmen, sum(product_price) as money
    from sold group by customer_id
)
join (select customer_id, count(*) as top_categories from tops group by customer_id) using (customer_id)
"""

FAVOURITE_CRAFTSMAN_OFFERS = f"""
with {_ORDERS_CTE}
select customer_id,
    (row_number() over (partition by customer_id order by buyers desc, product_id))::int as offer_rank,
    craftsman_id, product_id, buyers
from ({most_frequent_sql("sold", "customer_id", "craftsman_id", "craftsman_id")})
join (select craftsman_id, product_id, count(distinct customer_id) as buyers from sold group by all)
    using (craftsman_id)
anti join (select customer_id, product_id from sold) using (customer_id, product_id)
qualify offer_rank <= 3
"""

_ORDER_GAPS_CTE = """
gaps as (
    select customer_id, day, day - lag(day) over (partition by customer_id order by day) as gap
    from (select distinct customer_id, order_created_date as day from sold where order_created_date is not null)
)
"""

LIFETIME_SUMMARY = f"""
with {_ORDERS_CTE}, {_ORDER_GAPS_CTE}
select customer_id, count(order_id) as count_order, {_TOTAL_AMOUNT_EXPR} as customer_money,
    round({_TOTAL_AMOUNT_EXPR} * 0.1)::bigint as platform_money, min(order_created_date) as first_order_date,
    max(order_created_date) as last_order_date, count(distinct report_period) as active_months,
    any_value(usual_gap)::decimal(10, 1) as median_gap_days
from d_customer left join sold using (customer_id)
left join (select customer_id, median(gap) as usual_gap from gaps group by all) using (customer_id)
group by customer_id
"""

SPEND_TREND = f"""
with {_DATED_ORDERS_CTE},
calendar as (
    select customer_id, strftime(unnest(generate_series(
        date_trunc('month', min(order_created_date)), (select max(order_created_date) from sold), interval 1 month
    )), '%Y-%m') as report_period
    from sold group by customer_id
),
months as (
    select customer_id, report_period, count(order_id) as count_order, {_TOTAL_AMOUNT_EXPR} as customer_money
    from calendar left join sold using (customer_id, report_period) group by all
)
select *, (customer_money - lag(customer_money) over by_month)::decimal(25, 2) as money_change,
    (sum(customer_money) over (by_month rows 2 preceding))::decimal(25, 2) as money_3_months,
    (sum(customer_money) over by_month)::decimal(25, 2) as money_to_date
from months window by_month as (partition by customer_id order by report_period)
"""

LOYALTY_TIERS = f"""
with {_ORDERS_CTE},
spend as (
    select customer_id, {_TOTAL_AMOUNT_EXPR} as customer_money from sold
    where order_created_date between '2023-12-01' and '2024-11-30' group by all having customer_money > 0
),
ranked as (
    select *, rank() over (order by customer_money desc) as spend_rank, sum(customer_money) over () as total,
        sum(customer_money) over (order by customer_money desc)
            - sum(customer_money) over (partition by customer_money) as ahead
    from spend
)
select customer_id, customer_money, spend_rank, ahead / total as share_ahead,
    case when ahead * 2 < total then 'gold' when ahead * 5 < total * 4 then 'silver' else 'bronze' end as tier
from ranked
"""

RFM_SCORES = f"""
with {_ORDERS_BEFORE_REPORT_CTE}
select *,
    (1 + 5 * (rank() over (order by recency_days desc) - 1) // count(*) over ())::int as r_score,
    (1 + 5 * (rank() over (order by count_order) - 1) // count(*) over ())::int as f_score,
    (1 + 5 * (rank() over (order by customer_money) - 1) // count(*) over ())::int as m_score
from (
    select customer_id, (date '2024-12-01' - max(order_created_date))::int as recency_days,
        count(*) as count_order, {_TOTAL_AMOUNT_EXPR} as customer_money
    from sold group by customer_id
)
"""

COHORT_RETENTION = """
with visits as (
    select distinct customer_id, date_trunc('month', order_created_date) as month,
        min(date_trunc('month', order_created_date)) over (partition by customer_id) as joined
    from f_order where order_created_date is not null
),
calendar as (
    select joined, count(distinct customer_id) as cohort_size,
        unnest(generate_series(joined, (select max(month) from visits), interval 1 month)) as month
    from visits group by joined
)
select strftime(joined, '%Y-%m') as cohort, date_diff('month', joined, month)::int as months_since, cohort_size,
    count(customer_id) as active_customers, active_customers / cohort_size as retention
from calendar left join visits using (joined, month) group by joined, month, cohort_size
"""

LAPSED_CUSTOMERS = f"""
with {_ORDERS_BEFORE_REPORT_CTE}, {_ORDER_GAPS_CTE}
select customer_id, customer_email, order_days, longest_gap_days, silent_days, top_product_category
from (
    select customer_id, count(*) as order_days, max(gap)::int as longest_gap_days,
        (date '2024-12-01' - max(day))::int as silent_days
    from gaps group by customer_id
)
join d_customer using (customer_id)
left join ({most_frequent_sql("sold", "customer_id", "product_type", "top_product_category")}) using (customer_id)
where order_days >= 3 and silent_days > longest_gap_days
"""

REVENUE_ROLLUP = f"""
with {_DATED_ORDERS_CTE}
select ['month_type', 'month', 'type', 'total'][grouping(report_period, product_type) + 1] as grain,
    report_period, product_type, count(distinct customer_id) as customers, count(*) as count_order,
    {_TOTAL_AMOUNT_EXPR} as money, round({_TOTAL_AMOUNT_EXPR} * 0.1)::bigint as platform_money, {STATUS_COUNTS}
from sold group by cube (report_period, product_type) having count(*) > 0
"""

COMPLETION_TIMES = f"""
with {_DATED_ORDERS_CTE}
select product_type, report_period, count(*) as count_order, count(days) as count_timed,
    median(days)::decimal(10, 1) as median_days, avg(days) as mean_days
from sold group by all
"""

AGE_GROUP_SPEND = f"""
with {_ORDERS_CTE},
aged as (
    select *, if(customer_birthday <> '1900-01-01' and customer_birthday <= order_created_date,
        (strftime(order_created_date, '%Y%m%d')::int - strftime(customer_birthday, '%Y%m%d')::int) // 100000 * 10,
        -1) as age_from
    from sold
)
select age_from, product_type, count(distinct customer_id) as customers, count(*) as count_order, {_TOTAL_AMOUNT_EXPR} as money,
    count(*) / sum(count(*)) over (partition by age_from)
        / (sum(count(*)) over (partition by product_type) / sum(count(*)) over ()) as affinity
from aged group by age_from, product_type
"""

CRAFTSMAN_LEADERBOARD = f"""
with {_DATED_ORDERS_CTE},
boards as (
    select *, (row_number() over (
        partition by product_type, month order by count_order desc, money desc, craftsman_id))::int as place
    from (
        select product_type, date_trunc('month', order_created_date) as month, craftsman_id,
            count(*) as count_order, {_TOTAL_AMOUNT_EXPR} as money
        from sold where product_type is not null group by all
    )
)
select b.product_type, strftime(b.month, '%Y-%m') as report_period, b.place, b.craftsman_id, b.count_order,
    b.money, p.place as previous_place
from boards b left join boards p
    on p.product_type = b.product_type and p.craftsman_id = b.craftsman_id and p.month = b.month - interval 1 month
where b.place <= 10
"""

OPEN_ORDER_BACKLOG = f"""
with {_DATED_ORDERS_CTE},
spans as (
    select order_created_date as opened, order_completion_date as closed, product_price from sold
    where (closed < opened) is not true and (order_status = 'done' and closed is null) is not true
),
calendar as (select unnest(generate_series(min(opened), max(opened), interval 1 day))::date as day from spans)
select day as calendar_date, count(*) filter (opened = day) as created_orders,
    count(*) filter (closed = day) as completed_orders,
    count(opened) filter (closed is distinct from day) as open_orders,
    coalesce(sum(product_price) filter (closed is distinct from day), 0)::decimal(25, 2) as open_money
from calendar left join spans on day between opened and coalesce(closed, date '9999-12-31') group by day
"""

PRODUCTS_BOUGHT_TOGETHER = """
with lines as (select distinct customer_id, order_created_date, product_id from f_order
    where order_created_date is not null),
buyers as (select product_id, count(distinct customer_id) as n from lines group by all)
select product_a, product_b, customers, x.n as buyers_a, y.n as buyers_b, customers / sqrt(x.n * y.n) as cosine
from (
    select a.product_id as product_a, b.product_id as product_b, count(distinct customer_id) as customers
    from lines a join lines b using (customer_id, order_created_date)
    where a.product_id < b.product_id group by all having customers >= 3
)
join buyers x on x.product_id = product_a join buyers y on y.product_id = product_b
"""

SIMILAR_CRAFTSMEN = """
with edges as (
    select craftsman_id, customer_id, count(*) over (partition by craftsman_id) as n
    from (select distinct craftsman_id, customer_id from f_order)
)
select a.craftsman_id as craftsman_a, b.craftsman_id as craftsman_b, count(*) as shared_buyers,
    count(*) / (a.n + b.n - count(*)) as jaccard
from edges a join edges b using (customer_id) where a.craftsman_id < b.craftsman_id
group by a.craftsman_id, b.craftsman_id, a.n, b.n
having count(*) >= 3 and count(*) * 10 >= a.n + b.n - count(*)
"""

PRICE_CHANGE_EFFECT = """
with sold as materialized (
    select product_name, product_description, product_price as paid, order_created_date as day
    from f_order join d_product using (product_id)
    where product_name is not null and product_description is not null and paid is not null and day is not null
), changes as (
    select product_name, product_description, paid as product_price,
        lag(paid) over (partition by product_name, product_description order by min(day), paid) as previous_price,
        min(day) as change_date
    from sold group by product_name, product_description, paid qualify previous_price is not null
)
select changes.*,
    count(*) filter (day - change_date between -30 and -1) as orders_before,
    count(*) filter (day - change_date between 0 and 29) as orders_after,
    coalesce(sum(paid) filter (day - change_date between -30 and -1), 0)::decimal(25, 2) as money_before,
    coalesce(sum(paid) filter (day - change_date between 0 and 29), 0)::decimal(25, 2) as money_after
from changes join sold using (product_name, product_description) group by all
"""
