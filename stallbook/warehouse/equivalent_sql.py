"""The star join and the load, as plain DuckDB SQL over the input tables. The tests compare the jobs with it."""

from stallbook.model import CRAFTSMAN, CUSTOMER, FACT, PRODUCT, TableSpec


def orders(prefix: str = "", visible: str = "true") -> str:
    """Every order with all three dimension rows, from the tables whose names start with ``prefix``."""
    return f"""
    select f.* exclude (load_dttm), u.* exclude (customer_id, load_dttm),
        c.* exclude (craftsman_id, load_dttm), p.* exclude (product_id, load_dttm),
        strftime(order_created_date, '%Y-%m') as report_period,
        (order_completion_date - order_created_date)::int as days,
        f.load_dttm as order_loaded, u.load_dttm as customer_loaded,
        c.load_dttm as craftsman_loaded, p.load_dttm as product_loaded,
        greatest(f.load_dttm, u.load_dttm, c.load_dttm, p.load_dttm) as last_load_dttm
    from (select * from {prefix}f_order where {visible}) f
    join (select * from {prefix}d_customer where {visible}) u on u.customer_id = f.customer_id
    join (select * from {prefix}d_craftsman where {visible}) c on c.craftsman_id = f.craftsman_id
    join (select * from {prefix}d_product where {visible}) p on p.product_id = f.product_id
    """


def upsert_sql(spec: TableSpec, incoming: str) -> str:
    """A stored table after the rows of the relation ``incoming`` are merged in, with each row's ``action``."""
    key, row_id = ", ".join(spec.key), spec.id_column
    ranking = (
        spec.attributes if spec is FACT else ("order_created_date", *spec.attributes)
    )
    return f"""
    with winners as (
        select {key}, {", ".join(spec.attributes)}, timestamp '2025-01-01 02:00:00' as load_dttm
        from {incoming}
        where {" and ".join(f"{name} is not null" for name in spec.key)}
        qualify row_number() over (
            partition by {key} order by {", ".join(f"{name} desc nulls last" for name in ranking)}) = 1
    )
    select {", ".join(spec.columns)}, action, prior_id from (
        select *, 'keep' as action, {row_id} as prior_id from {spec.name} anti join winners using ({key})
        union all by name
        select s.{row_id}, w.*, 'update' as action, s.{row_id} as prior_id
        from winners w join {spec.name} s using ({key})
        union all by name
        select *, 'insert' as action,
            (select coalesce(max({row_id}), 0) from {spec.name}) + row_number() over (order by {key}) as {row_id}
        from winners anti join {spec.name} using ({key})
    )
    """


def resolve_ids_sql(rows: str, prefix: str = "") -> str:
    """The rows of the relation ``rows`` with the lowest ids that their three natural keys have."""
    lookups = (
        f"join (select {', '.join(spec.key)}, min({spec.id_column}) as {spec.entity}_ref "
        f"from {prefix}{spec.name} group by all) using ({', '.join(spec.key)})"
        for spec in (CUSTOMER, CRAFTSMAN, PRODUCT)
    )
    return f"""
    select order_id as source_order_id, product_ref as product_id, craftsman_ref as craftsman_id,
        customer_ref as customer_id, order_created_date, order_completion_date, order_status
    from {rows} {" ".join(lookups)}
    """


def load_ctes_sql(source_rows: str) -> str:
    """A ``with`` clause that names the four tables after a load ``new_d_customer`` and so on."""
    return f"""
    with incoming as materialized ({source_rows}),
    new_d_customer as materialized ({upsert_sql(CUSTOMER, "incoming")}),
    new_d_craftsman as materialized ({upsert_sql(CRAFTSMAN, "incoming")}),
    new_d_product as materialized ({upsert_sql(PRODUCT, "incoming")}),
    keyed as ({resolve_ids_sql("incoming", "new_")}),
    new_f_order as materialized ({upsert_sql(FACT, "keyed")}),
    described as (
        select f.*, u.* exclude (customer_id, load_dttm, action, prior_id),
            c.* exclude (craftsman_id, load_dttm, action, prior_id),
            p.* exclude (product_id, load_dttm, action, prior_id),
            u.action as customer_action, c.action as craftsman_action, p.action as product_action
        from new_f_order f
        left join new_d_customer u on u.customer_id = f.customer_id
        left join new_d_craftsman c on c.craftsman_id = f.craftsman_id
        left join new_d_product p on p.product_id = f.product_id
    )
    """


ORDERS = orders()

FLAT_ORDERS = f"""
select order_id, customer_id, customer_name, customer_address, customer_birthday, customer_email, craftsman_id,
    product_id, product_price, product_type, order_status, days as diff_order_date, report_period, last_load_dttm
from ({ORDERS})
"""


def _person_observations_sql(role: str, table: str) -> str:
    return f"""
    select '{role}' as entity, {role}_name as key_name, {role}_email as key_detail, null::decimal(15, 2) as key_price,
        {role}_address as address, {role}_birthday as birthday, null::varchar as product_type,
        order_created_date as valid_from
    from {table}
    """


def _product_observations_sql(table: str) -> str:
    return f"""
    select 'product', product_name, product_description, product_price, null, null, product_type, order_created_date
    from {table} where product_price is not null
    """


DIMENSION_HISTORY = f"""
with seen as (
    {_person_observations_sql("customer", "src1_orders_wide")} union all {_person_observations_sql("customer", "src2_orders")}
    union all {_person_observations_sql("craftsman", "src1_orders_wide")} union all {_person_observations_sql("craftsman", "ext_orders")}
    union all {" union all ".join(map(_product_observations_sql, ["src1_orders_wide", "src3_orders", "ext_orders"]))}
), winners as (
    from seen where key_name is not null and key_detail is not null and valid_from is not null
    qualify row_number() over (partition by entity, key_name, key_detail, key_price, valid_from
        order by address desc nulls last, birthday desc nulls last, product_type desc nulls last) = 1
), starts as (
    from winners window days as (partition by entity, key_name, key_detail, key_price order by valid_from)
    qualify row_number() over days = 1 or address is distinct from lag(address) over days
        or birthday is distinct from lag(birthday) over days
        or product_type is distinct from lag(product_type) over days
)
select entity, key_name, key_detail, key_price, (row_number() over versions)::int as version_no, address, birthday,
    product_type, valid_from, lead(valid_from) over versions as valid_to
from starts window versions as (partition by entity, key_name, key_detail, key_price order by valid_from)
"""
