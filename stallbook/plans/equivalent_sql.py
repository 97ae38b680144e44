"""What the trial runs return, as plain DuckDB SQL over the input tables. The tests compare the two.

Newly generated order and mart ids are left out, because their values are arbitrary.
"""

from stallbook.marts.customer import MART
from stallbook.marts.equivalent_sql import (
    CUSTOMER_MART,
    CUSTOMER_MART_AT_WATERMARK,
    WATERMARK,
    craftsman_mart_sql,
    customer_mart_sql,
)
from stallbook.model import (
    CRAFTSMAN,
    CUSTOMER,
    FACT,
    PRODUCT,
    WAREHOUSE_TABLES,
    TableSpec,
)
from stallbook.sources.equivalent_sql import (
    DISTINCT_SOURCE_ROWS,
    EXTERNAL_SITE_ORDERS,
    ORDER_KEY_LIST,
)
from stallbook.warehouse.equivalent_sql import (
    ORDERS,
    load_ctes_sql,
    upsert_sql,
    orders,
    resolve_ids_sql,
)

_SOURCES = f"({DISTINCT_SOURCE_ROWS})"
_LOAD_CTES = load_ctes_sql(DISTINCT_SOURCE_ROWS)
_INITIAL_WATERMARK = "timestamp '1900-01-01'"
_DENORMALIZED_COLUMNS = f"""
    {ORDER_KEY_LIST}, customer_address, customer_birthday, craftsman_address, craftsman_birthday, product_type,
    order_completion_date, order_status, load_dttm
"""

FULL_LOAD = f"{_LOAD_CTES} select prior_id, {_DENORMALIZED_COLUMNS} from described"

# Every row that a load writes is the same as if nothing had been stored.
FIRST_LOAD = f"{_LOAD_CTES} select distinct {_DENORMALIZED_COLUMNS} from described where action <> 'keep'"

EXTERNAL_SITE_LOAD = f"""
{load_ctes_sql(EXTERNAL_SITE_ORDERS)}
select distinct {ORDER_KEY_LIST}, order_completion_date, order_status,
    customer_action = 'insert' as new_customer, craftsman_action = 'insert' as new_craftsman,
    product_action = 'insert' as new_product, action = 'insert' as new_order
from described where action <> 'keep'
"""

INTERRUPTED_LOAD = _LOAD_CTES + " union all ".join(f"""
    select '{spec.name}' as table_name, count(prior_id) as rows_before, count(*) as rows_after_restart,
        count(*) as rows_after_rerun, count(*) as distinct_ids,
        count(*) filter (action <> 'keep' or load_dttm = '2025-01-02 02:00:00') as rows_restamped,
        0::bigint as ids_changed
    from new_{spec.name}
    """ for spec in WAREHOUSE_TABLES)


def _changed_rows_sql(spec: TableSpec) -> str:
    names = ", ".join(
        f"if(a.{name} is distinct from b.{name}, '{name}', null)"
        for name in sorted(spec.attributes)
    )
    return f"""
    select '{spec.name}' as table_name, {spec.id_column} as row_id, concat_ws(',', {names}) as changed_columns,
        a.load_dttm as old_load_dttm
    from {spec.name} a join new_{spec.name} b using ({spec.id_column})
    where changed_columns <> ''
    """


CHANGES_ONLY_LOAD = _LOAD_CTES + " union all ".join(
    map(_changed_rows_sql, WAREHOUSE_TABLES)
)

CUSTOMER_UPSERT = upsert_sql(CUSTOMER, _SOURCES)
CRAFTSMAN_UPSERT = upsert_sql(CRAFTSMAN, _SOURCES)
PRODUCT_UPSERT = upsert_sql(PRODUCT, _SOURCES)
RESOLVED_FACT_ROWS = resolve_ids_sql(_SOURCES)
FACT_UPSERT = (
    f"select * exclude (order_id) from ({upsert_sql(FACT, f'({RESOLVED_FACT_ROWS})')})"
)

NEW_PRODUCT_IDS = f"""
select product_id, product_name, product_description, product_price
from ({PRODUCT_UPSERT}) where action = 'insert'
"""


def _canonical_id_join_sql(spec: TableSpec) -> str:
    return f"""
    left join (
        select {spec.id_column}, min({spec.id_column}) over (partition by {", ".join(spec.key)}) as {spec.entity}
        from {spec.name} where {" and ".join(f"{name} is not null" for name in spec.key)}
    ) using ({spec.id_column})
    """


DUPLICATE_KEY_REPAIR = f"""
select order_id, coalesce(product, product_id) as product_id, coalesce(craftsman, craftsman_id) as craftsman_id,
    coalesce(customer, customer_id) as customer_id,
    f.product_id as old_product_id, f.craftsman_id as old_craftsman_id, f.customer_id as old_customer_id
from f_order f {_canonical_id_join_sql(PRODUCT)} {_canonical_id_join_sql(CRAFTSMAN)} {_canonical_id_join_sql(CUSTOMER)}
where product <> f.product_id or craftsman <> f.craftsman_id or customer <> f.customer_id
"""

_OLD_AND_NEW = f"with old_mart as materialized ({CUSTOMER_MART_AT_WATERMARK}), new_mart as ({CUSTOMER_MART})"

INSERTED_MONTHS = f"""
{_OLD_AND_NEW}
select *, customer_id not in (select customer_id from old_mart) as new_customer
from new_mart anti join old_mart using (customer_id, report_period)
"""

UPDATED_MONTHS = f"""
{_OLD_AND_NEW}
select n.*, o.customer_money as old_customer_money, o.count_order as old_count_order,
    o.top_craftsman as old_top_craftsman
from (from new_mart except from old_mart) n
join old_mart o on o.customer_id = n.customer_id and o.report_period = n.report_period
"""

_STALE_COLUMNS = ", ".join(
    f"if(n.{name} is distinct from o.{name}, '{name}', null)"
    for name in MART.attributes
)

DRIFT_SINCE_WATERMARK = f"""
{_OLD_AND_NEW}
select customer_id, report_period,
    case when o.count_order is null then 'insert' when n.count_order is null then 'delete' else 'update' end as action,
    if(action = 'update', concat_ws(',', {_STALE_COLUMNS}), null) as stale_columns
from new_mart n full join old_mart o using (customer_id, report_period)
where stale_columns is distinct from ''
"""

BACKFILLED_MART = f"""
{_OLD_AND_NEW}
select * from new_mart where report_period in ('2024-08', '2024-09', '2024-10')
union all
select * from old_mart where report_period not in ('2024-08', '2024-09', '2024-10')
"""

INTERRUPTED_REFRESH = f"""
with loads as materialized (select last_load_dttm as loaded from ({ORDERS}))
select report_period, count(*) as mart_rows, count(*) as distinct_ids, sum(count_order)::bigint as count_order,
    sum(customer_money)::decimal(25, 2) as customer_money, sum(platform_money)::bigint as platform_money,
    0::bigint as ids_changed,
    (select coalesce(max(loaded), {_INITIAL_WATERMARK}) from loads where loaded <= {WATERMARK}) as mark_at_stop,
    (select coalesce(max(loaded), {_INITIAL_WATERMARK}) from loads) as final_mark
from ({CUSTOMER_MART}) group by report_period
"""


def _state_after_run_sql(run_no: int, visible: str) -> str:
    return f"""
    orders_{run_no} as materialized ({orders(visible=visible)}),
    mart_{run_no} as materialized ({customer_mart_sql(f"from orders_{run_no}")}),
    mark_{run_no} as (select coalesce(max(last_load_dttm), {_INITIAL_WATERMARK}) from orders_{run_no})
    """


def _refresh_report_sql(run_no: int) -> str:
    now, before = run_no, run_no - 1
    return f"""
    select {run_no} as run_no, (from mark_{before}) as old_mark, (from mark_{now}) as new_mark,
        count(*) as delta_orders, count(distinct customer_id) as affected_customers,
        (select count(*) from mart_{now} anti join mart_{before} using (customer_id, report_period))
            as rows_inserted,
        (select count(*) from (from mart_{now} except from mart_{before})
            semi join mart_{before} using (customer_id, report_period)) as rows_updated,
        (select count(*) from mart_{now}) as mart_rows
    from orders_{now} where last_load_dttm > (from mark_{before})
    """


_SNAPSHOT_FILTERS = (
    "false",
    "load_dttm < '2024-09-01'",
    "load_dttm < '2024-11-21'",
    "true",
    "true",
)

REFRESH_REPORTS = f"""
with {", ".join(_state_after_run_sql(run_no, visible) for run_no, visible in enumerate(_SNAPSHOT_FILTERS))}
{" union all ".join(map(_refresh_report_sql, range(1, len(_SNAPSHOT_FILTERS))))}
"""

CRAFTSMAN_REFRESHES = f"""
with run_1 as materialized ({craftsman_mart_sql(orders(visible="load_dttm < '2024-09-01'"))}),
run_2 as materialized ({craftsman_mart_sql(orders(visible="load_dttm < '2024-12-01'"))}),
run_3 as materialized ({craftsman_mart_sql(ORDERS)}),
writes as (
    select *, 1 as run from run_1
    union all select *, 2 from (from run_2 except from run_1)
    union all select *, 3 from (from run_3 except from run_2)
)
select *, (select coalesce(max(last_load_dttm), {_INITIAL_WATERMARK}) from ({ORDERS})) as final_mark
from run_3
join (select craftsman_id, report_period, min(run) as inserted_run, max(run) as changed_run from writes group by all)
    using (craftsman_id, report_period)
"""

MART_AFTER_NIGHTLY_RUN = f"""
{_LOAD_CTES},
new_orders as materialized ({orders("new_")})
select c.prior_id as prior_customer_id, m.*, t.top_craftsman_orders
from ({customer_mart_sql("from new_orders")}) m
join new_d_customer c on c.customer_id = m.customer_id
join (
    select customer_id, max(n) as top_craftsman_orders
    from (select customer_id, count(*) as n from new_orders group by customer_id, craftsman_id) group by all
) t on t.customer_id = m.customer_id
"""
