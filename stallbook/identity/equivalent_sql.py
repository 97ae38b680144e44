"""Reference DuckDB queries over the input tables, which the tests compare with the identity reports."""

CUSTOMER_CROSSWALK = """
with known as (
    select distinct source_system, customer_id as source_customer_id, customer_name, customer_email from (
        select *, 'src1' as source_system from src1_orders_wide
        union all by name select *, 'src2' as source_system from src2_orders
        union all by name select *, 'src3' as source_system from src3_customers
        union all by name select *, 'ext' as source_system from ext_customers
    ) where customer_id is not null and customer_name is not null and customer_email is not null
)
select *,
    (select min(customer_id) from d_customer d
        where d.customer_name = k.customer_name and d.customer_email = k.customer_email) as warehouse_customer_id,
    (count(distinct source_system) over (partition by customer_name, customer_email))::int as systems
from known k
"""

CUSTOMER_CLUSTERS = """
with recursive traits as (
    select customer_id, nullif(lower(trim(customer_email, ' ')), '') as email,
        nullif(lower(trim(customer_name, ' ')), '') as name, nullif(customer_birthday, date '1900-01-01') as birthday
    from d_customer
),
links as (
    select a.customer_id as here, b.customer_id as there from traits a join traits b using (email)
    union select a.customer_id, b.customer_id from traits a join traits b using (name, birthday)
),
reached(customer_id, other) as (
    select customer_id, customer_id from traits
    union select customer_id, there from reached join links on here = other
)
select customer_id, min(other) as cluster_id, count(*) as cluster_size from reached group by customer_id
"""
