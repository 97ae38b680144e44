"""The marketplace's tables: columns, types, required columns and keys."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(15, 2)
MEAN_PRICE = DecimalType(10, 2)
TOTAL = DecimalType(25, 2)
MEDIAN = DecimalType(10, 1)

# Order lifecycle statuses, as spelled in the source systems.
OPEN_STATUSES = ("created", "in progress", "delivery")
DONE = "done"
STATUSES = (*OPEN_STATUSES, DONE)

# Sentinel value that the source systems use for an unknown birthday.
UNKNOWN_BIRTHDAY = date(1900, 1, 1)

LOAD_TIME = "load_dttm"


class ConstraintError(Exception):
    """Raised when a table violates one of its declared constraints."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, constraints and storage options.

    Attributes:
        types: Column names and types, in order.
        required: Non-nullable columns.
        id_column: The surrogate primary key, if the table has one.
        key: The natural key, used to match incoming rows to stored ones.
        partition_by: Non-null SQL expression that splits the table into independently rewritten partitions.
        descriptions: Column comments, stored with the table and shown by its views.
        checks_ids: Whether to reject writes with duplicate ids. Costs an extra pass over the written ids.
        max_patched_rows: Maximum number of rows kept in patches, for a table too large to shuffle on every read.
    """

    name: str
    types: Mapping[str, DataType]
    required: tuple[str, ...] = ()
    id_column: str | None = None
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    descriptions: Mapping[str, str] = field(default_factory=dict)
    checks_ids: bool = False
    max_patched_rows: float = math.inf

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def attributes(self) -> tuple[str, ...]:
        """The columns that a merge overwrites: all except the id, the natural key and the load time."""
        return tuple(
            name
            for name in self.types
            if name not in (self.id_column, *self.key, LOAD_TIME)
        )

    @property
    def entity(self) -> str:
        """The entity name derived from the id column, such as ``customer``."""
        return self.id_column.removesuffix("_id")

    @property
    def row_key(self) -> tuple[str, ...]:
        """The key columns that identify the rows replaced by a patch."""
        return (self.id_column,) if self.id_column else self.key

    @property
    def schema(self) -> StructType:
        meta = {
            name: {"comment": description}
            for name, description in self.descriptions.items()
        }
        return StructType(
            [
                StructField(name, dtype, name not in self.required, meta.get(name))
                for name, dtype in self.types.items()
            ]
        )


def _ids(*entities: str) -> dict[str, DataType]:
    return {f"{entity}_id": BIGINT for entity in entities}


def _person_columns(role: str) -> dict[str, DataType]:
    return _ids(role) | {
        f"{role}_name": TEXT,
        f"{role}_address": TEXT,
        f"{role}_birthday": DATE,
        f"{role}_email": TEXT,
    }


_ORDER_LIFECYCLE = {
    "order_created_date": DATE,
    "order_completion_date": DATE,
    "order_status": TEXT,
}
_ORDER = _ids("order") | _ORDER_LIFECYCLE
_CRAFTSMAN = _person_columns("craftsman")
_CUSTOMER = _person_columns("customer")
_PRODUCT = _ids("product") | {
    "product_name": TEXT,
    "product_description": TEXT,
    "product_type": TEXT,
    "product_price": PRICE,
}

# Extracts from the four source systems. Their ids are local to each system.
SRC1_ORDERS = TableSpec("src1_orders_wide", _ORDER | _CRAFTSMAN | _PRODUCT | _CUSTOMER)
SRC2_PRODUCTS = TableSpec("src2_products", _CRAFTSMAN | _PRODUCT)
SRC2_ORDERS = TableSpec(
    "src2_orders", _ORDER | _ids("craftsman", "product") | _CUSTOMER
)
SRC3_ORDERS = TableSpec(
    "src3_orders", _ORDER | _ids("craftsman") | _PRODUCT | _ids("customer")
)
SRC3_CRAFTSMEN = TableSpec("src3_craftsmen", _CRAFTSMAN)
SRC3_CUSTOMERS = TableSpec("src3_customers", _CUSTOMER)
EXT_ORDERS = TableSpec("ext_orders", _ORDER | _CRAFTSMAN | _PRODUCT | _ids("customer"))
EXT_CUSTOMERS = TableSpec("ext_customers", _CUSTOMER)

# The common 19-column staging schema for orders from every source system.
SOURCE_ROWS = TableSpec("staged_orders", _ORDER | _CRAFTSMAN | _PRODUCT | _CUSTOMER)


def _build_warehouse_spec(
    name: str, types: Mapping[str, DataType], key: Iterable[str], **options: Any
) -> TableSpec:
    id_column = next(iter(types))
    return TableSpec(
        name,
        {**types, LOAD_TIME: TIMESTAMP},
        (id_column, LOAD_TIME),
        id_column,
        tuple(key),
        **options,
    )


CRAFTSMAN = _build_warehouse_spec(
    "d_craftsman", _CRAFTSMAN, ["craftsman_name", "craftsman_email"]
)
PRODUCT = _build_warehouse_spec(
    "d_product", _PRODUCT, ["product_name", "product_description", "product_price"]
)
CUSTOMER = _build_warehouse_spec(
    "d_customer", _CUSTOMER, ["customer_name", "customer_email"]
)
FACT = _build_warehouse_spec(
    "f_order",
    _ids("order", "product", "craftsman", "customer") | _ORDER_LIFECYCLE,
    ["product_id", "craftsman_id", "customer_id", "order_created_date"],
    partition_by="coalesce(year(order_created_date) * 100 + month(order_created_date), 0)",
    max_patched_rows=200_000,
)
DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)
WAREHOUSE_TABLES = (*DIMENSIONS, FACT)

# Natural key that identifies an order across source systems.
ORDER_KEY = (*CUSTOMER.key, *CRAFTSMAN.key, *PRODUCT.key, "order_created_date")
