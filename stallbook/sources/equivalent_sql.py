"""What the source jobs return, as plain DuckDB SQL over the input tables. The tests compare the two."""

from stallbook.model import ORDER_KEY, SOURCE_ROWS

_COLUMNS = ", ".join(SOURCE_ROWS.columns)
ORDER_KEY_LIST = ", ".join(ORDER_KEY)
HAS_ORDER_KEY = " and ".join(f"{name} is not null" for name in ORDER_KEY)

WIDE_SYSTEM_ORDERS = f"select {_COLUMNS} from src1_orders_wide"

TWO_TABLE_SYSTEM_ORDERS = f"""
select {_COLUMNS} from src2_orders join src2_products using (craftsman_id, product_id)
"""

THREE_TABLE_SYSTEM_ORDERS = f"""
select {_COLUMNS}
from src3_orders join src3_craftsmen using (craftsman_id) join src3_customers using (customer_id)
"""

EXTERNAL_SITE_ORDERS = (
    f"select {_COLUMNS} from ext_orders join ext_customers using (customer_id)"
)

ROWS_BY_SYSTEM = f"""
select 'src1' as source_system, * from ({WIDE_SYSTEM_ORDERS})
union all select 'src2', * from ({TWO_TABLE_SYSTEM_ORDERS})
union all select 'src3', * from ({THREE_TABLE_SYSTEM_ORDERS})
union all select 'ext', * from ({EXTERNAL_SITE_ORDERS})
"""

DISTINCT_SOURCE_ROWS = (
    f"select distinct * exclude (source_system) from ({ROWS_BY_SYSTEM})"
)

QUARANTINED_ROWS = f"""
select *, concat_ws(',', {", ".join(f"if({name} is null, '{name}', null)" for name in sorted(ORDER_KEY))})
    as missing_columns
from ({DISTINCT_SOURCE_ROWS})
where not ({HAS_ORDER_KEY})
"""
