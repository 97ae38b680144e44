"""What the quality reports return, as plain DuckDB SQL over the input tables. The tests compare the two."""

from stallbook.marts.customer import REQUIRED
from stallbook.marts.equivalent_sql import CUSTOMER_MART, customer_months_sql
from stallbook.model import (
    DIMENSIONS,
    EXT_CUSTOMERS,
    EXT_ORDERS,
    ORDER_KEY,
    TEXT,
    WAREHOUSE_TABLES,
    TableSpec,
)
from stallbook.sources.equivalent_sql import (
    DISTINCT_SOURCE_ROWS,
    HAS_ORDER_KEY,
    ORDER_KEY_LIST,
    ROWS_BY_SYSTEM,
)
from stallbook.warehouse.equivalent_sql import ORDERS

_LATEST_STATE = "order_completion_date desc nulls last, order_status desc nulls last"


def _has_key_sql(key: tuple[str, ...]) -> str:
    return " and ".join(f"{name} is not null" for name in key)


def _column_profile_sql(spec: TableSpec, name: str) -> str:
    text = f"count(*) filter (regexp_full_match({name}, ' *')), max(length({name}))::int, null, null"
    other = f"null, null, min({name})::varchar, max({name})::varchar"
    return f"""
    select '{spec.name}', '{name}', count(*), count(*) - count({name}), count(distinct {name}),
        {text if spec.types[name] == TEXT else other}
    from {spec.name}
    """


EXTERNAL_SITE_PROFILE = f"""
from ({" union all ".join(_column_profile_sql(t, name) for t in (EXT_ORDERS, EXT_CUSTOMERS) for name in t.columns)})
    as profile(table_name, column_name, row_count, null_count, distinct_count, blank_count, max_length,
        min_value, max_value)
"""

ORPHANED_ORDERS = """
select source_system, order_id, order_created_date, craftsman_id, product_id, customer_id, missing from (
    select *, 'src2' as source_system, 'listing' as missing
    from src2_orders anti join src2_products using (craftsman_id, product_id)
    union all by name
    select *, 'ext' as source_system, 'customer' as missing
    from ext_orders anti join ext_customers using (customer_id)
    union all by name
    select *, 'src3' as source_system,
        case when no_craftsman and no_customer then 'both' when no_craftsman then 'craftsman' else 'customer' end
            as missing
    from (
        select *, not exists (from src3_craftsmen c where c.craftsman_id = o.craftsman_id) as no_craftsman,
            not exists (from src3_customers c where c.customer_id = o.customer_id) as no_customer
        from src3_orders o
    ) where no_craftsman or no_customer
)
"""


def _conflicts_sql(spec: TableSpec) -> str:
    name, detail, price = (*spec.key, "null::decimal(15, 2)")[:3]
    value = spec.attributes[0]
    return f"""
    select '{spec.entity}' as entity, {name} as key_name, {detail} as key_detail, {price} as key_price,
        count(distinct row({", ".join(spec.attributes)})) as versions, count(*) as source_rows,
        first({value} order by order_created_date desc nulls last, {value} desc nulls last) as kept_value
    from incoming where {_has_key_sql(spec.key)} group by {", ".join(spec.key)} having versions > 1
    """


ATTRIBUTE_CONFLICTS = f"""
with incoming as materialized ({DISTINCT_SOURCE_ROWS}) {" union all ".join(map(_conflicts_sql, DIMENSIONS))}
"""

ORDER_COLLISIONS = f"""
select {ORDER_KEY_LIST}, count(*) as source_rows, count(distinct order_id) as order_ids,
    count(distinct row(order_completion_date, order_status)) as states,
    first(order_completion_date order by {_LATEST_STATE}) as kept_completion_date,
    first(order_status order by {_LATEST_STATE}) as kept_status
from ({DISTINCT_SOURCE_ROWS}) where {HAS_ORDER_KEY} group by {ORDER_KEY_LIST} having source_rows > 1
"""

_ENTITY_KEYS = {spec.entity: spec.key for spec in DIMENSIONS} | {"order": ORDER_KEY}
_KEYS_BY_SYSTEM = " union ".join(
    f"select source_system, '{entity}' as entity, [{', '.join(f'{name}::varchar' for name in key)}] as key "
    f"from incoming where {_has_key_sql(key)}"
    for entity, key in _ENTITY_KEYS.items()
)

SYSTEM_OVERLAP = f"""
with incoming as materialized ({ROWS_BY_SYSTEM}),
known as materialized ({_KEYS_BY_SYSTEM}),
systems as (
    select entity, unnest(['ext', 'src1', 'src2', 'src3']) as name
    from (select unnest(['customer', 'craftsman', 'product', 'order']) as entity)
)
select *, shared_keys / nullif(keys_a + keys_b - shared_keys, 0) as jaccard from (
    select a.entity, a.name as system_a, b.name as system_b,
        (select count(*) from known k where k.entity = a.entity and source_system = a.name) as keys_a,
        (select count(*) from known k where k.entity = a.entity and source_system = b.name) as keys_b,
        (select count(*) from known x join known y using (entity, key)
            where x.entity = a.entity and x.source_system = a.name and y.source_system = b.name) as shared_keys
    from systems a join systems b on a.entity = b.entity and a.name < b.name
)
"""

RECONCILIATION = f"""
with offered as (
    from ({ROWS_BY_SYSTEM}) where {HAS_ORDER_KEY}
    qualify row_number() over (partition by source_system, {ORDER_KEY_LIST} order by {_LATEST_STATE}) = 1
),
compared as (
    select source_system, {ORDER_KEY_LIST}, count(s.order_id) = 0 as missing,
        bool_or(s.order_id is not null and s.order_status is not distinct from o.order_status
            and s.order_completion_date is not distinct from o.order_completion_date) as agreeing
    from offered o left join ({ORDERS}) s using ({ORDER_KEY_LIST}) group by all
)
select source_system, strftime(order_created_date, '%Y-%m') as report_period, count(*) as source_orders,
    count(*) filter (missing) as missing_orders, count(*) filter (not missing and not agreeing) as differing_orders,
    count(*) filter (agreeing) as agreeing_orders,
    coalesce(sum(product_price) filter (missing), 0)::decimal(25, 2) as missing_money
from compared group by all
"""


def _duplicate_keys_sql(spec: TableSpec) -> str:
    same = " and ".join(
        f"{name} is not distinct from first({name}) over copies"
        for name in spec.attributes
    )
    return f"""
    (select '{spec.name}' as table_name, {spec.id_column} as row_id, min({spec.id_column}) over copies as first_id,
        count(*) over (partition by {", ".join(spec.key)}) as key_rows, {same} as same_values
    from {spec.name} where {_has_key_sql(spec.key)}
    window copies as (partition by {", ".join(spec.key)} order by {spec.id_column})
    qualify row_id > first_id)
    """


DUPLICATE_KEYS = " union all ".join(map(_duplicate_keys_sql, WAREHOUSE_TABLES))

_AUDIT_RULES = {
    "no_customer": "customer_id not in (select customer_id from d_customer)",
    "no_craftsman": "craftsman_id not in (select craftsman_id from d_craftsman)",
    "no_product": "product_id not in (select product_id from d_product)",
    "no_created_date": "order_created_date is null",
    "unknown_status": "coalesce(order_status, '') not in ('created', 'in progress', 'delivery', 'done')",
    "done_without_date": "order_status = 'done' and order_completion_date is null",
    "open_with_date": "order_status in ('created', 'in progress', 'delivery') and order_completion_date is not null",
    "completed_before_created": "order_completion_date < order_created_date",
}

ORDER_AUDIT = " union all ".join(
    f"select order_id, '{name}' as rule_name, order_created_date, order_completion_date, order_status "
    f"from f_order where {test}"
    for name, test in _AUDIT_RULES.items()
)

INCOMPLETE_CUSTOMER_MONTHS = f"""
select customer_id, report_period,
    concat_ws(',', {", ".join(f"if({name} is null, '{name}', null)" for name in REQUIRED)}) as missing_columns,
    count_order, customer_money
from ({customer_months_sql(ORDERS)}) where missing_columns <> ''
"""

ORDER_ACCOUNTING = f"""
with outcomes as (
    select strftime(f.order_created_date, '%Y-%m') as report_period, o.product_price,
        case when o.order_id is null then 'dangling' when m.customer_id is null then 'rejected' else 'reported' end
            as outcome
    from f_order f
    left join ({ORDERS}) o on o.order_id = f.order_id
    left join ({CUSTOMER_MART}) m on m.customer_id = o.customer_id and m.report_period = o.report_period
)
select report_period, count(*) as stored_orders,
    count(*) filter (outcome = 'reported') as reported_orders,
    coalesce(sum(product_price) filter (outcome = 'reported'), 0)::decimal(25, 2) as reported_money,
    count(*) filter (outcome = 'rejected') as rejected_orders,
    coalesce(sum(product_price) filter (outcome = 'rejected'), 0)::decimal(25, 2) as rejected_money,
    count(*) filter (outcome = 'dangling') as dangling_orders
from outcomes group by report_period
"""

LOAD_LATENESS = """
select report_period, months_later, count(*) as orders_written, max(settled) as settled_share
from (
    select strftime(order_created_date, '%Y-%m') as report_period,
        date_diff('month', order_created_date, load_dttm::date)::int as months_later,
        cume_dist() over (partition by report_period order by months_later) as settled
    from f_order where order_created_date is not null
)
group by all
"""
