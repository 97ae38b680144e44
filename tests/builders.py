"""Builders for small marketplace test datasets. All people, addresses and products are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type

from stallbook.model import (
    CRAFTSMAN,
    CUSTOMER,
    DIMENSIONS,
    FACT,
    PRODUCT,
    WAREHOUSE_TABLES,
    TableSpec,
)
from stallbook.sources.systems import SYSTEMS

ALL_TABLES = (
    *(spec for system in SYSTEMS for spec in system.tables),
    *WAREHOUSE_TABLES,
)
FIRST_LOAD = datetime(2024, 3, 1, 2)

Tables = Mapping[TableSpec, Sequence[dict]]


def write_rows(path: Path, spec: TableSpec, rows: Sequence[dict]) -> None:
    """Write rows to one Parquet file with the table's schema. Extra keys are ignored and missing ones are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(name, to_arrow_type(data_type)) for name, data_type in spec.types.items()]
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, tables: Tables) -> str:
    """Write all twelve input tables. Those missing from ``tables`` are written empty."""
    for spec in ALL_TABLES:
        write_rows(folder / f"{spec.name}.parquet", spec, tables.get(spec, []))
    return str(folder)


def _make_person(role: str, number: int) -> dict:
    return {
        f"{role}_id": number,
        f"{role}_name": f"{role} {number}",
        f"{role}_address": f"{number} Market Lane",
        f"{role}_birthday": date(1970, 1, 1) + timedelta(days=number % 9000),
        f"{role}_email": f"{role}{number}@example.test",
    }


def customer(number: int = 1, **values) -> dict:
    return {**_make_person("customer", number), "load_dttm": FIRST_LOAD, **values}


def craftsman(number: int = 1, **values) -> dict:
    return {**_make_person("craftsman", number), "load_dttm": FIRST_LOAD, **values}


def product(
    number: int = 1, price: str | None = "100", kind: str | None = "toys", **values
) -> dict:
    return {
        "product_id": number,
        "product_name": f"product {number}",
        "product_description": f"lot {number}",
        "product_type": kind,
        "product_price": None if price is None else Decimal(price),
        "load_dttm": FIRST_LOAD,
        **values,
    }


def make_order(
    number: int, created: str | None = "2024-01-10", days: int | None = None, **values
) -> dict:
    """Build a fact row with status "done" after ``days`` if given, else "created". Foreign keys default to 1."""
    created_date = created and date.fromisoformat(created)
    return {
        "order_id": number,
        "product_id": 1,
        "craftsman_id": 1,
        "customer_id": 1,
        "order_created_date": created_date,
        "order_completion_date": (
            None if days is None else created_date + timedelta(days=days)
        ),
        "order_status": "created" if days is None else "done",
        "load_dttm": FIRST_LOAD,
        **values,
    }


def make_source_row(
    number: int, created: str | None = "2024-01-10", days: int | None = None, **values
) -> dict:
    """Build a ``make_order`` row denormalized with all customer, craftsman and product columns."""
    fact = make_order(number, created, days, **values)
    return (
        customer(fact["customer_id"])
        | craftsman(fact["craftsman_id"])
        | product(fact["product_id"])
        | fact
    )


def make_warehouse_tables(orders: Sequence[dict], *overrides: dict) -> Tables:
    """Build a fact table and a default dimension row for each referenced id, unless ``overrides`` supplies one."""
    tables = {FACT: list(orders)}
    for spec, make_row in (
        (CUSTOMER, customer),
        (CRAFTSMAN, craftsman),
        (PRODUCT, product),
    ):
        rows_by_id = {
            row[spec.id_column]: make_row(row[spec.id_column]) for row in orders
        }
        rows_by_id |= {
            row[spec.id_column]: row for row in overrides if spec.id_column in row
        }
        tables[spec] = list(rows_by_id.values())
    return tables


# Deliberately colliding and malformed values, so that ties, conflicts and near-duplicates are common.
_NAMES = [
    "Zoé Oak",
    "Zoé Oak",
    "ZOÉ OAK",
    "zoé oak ",
    "Ян Дуб",
    "Ann Elm",
    "",
    "  ",
    "Bo \U0001f33f",
    "Bo ～",
]
_EMAILS = [
    *(f"{letter}@example.test" for letter in "abcdefghijklmnop"),
    "A@example.test ",
    "",
]
_ADDRESSES = ["1 Elm Row", "1 elm row", "\U0001f3e0 Quay", "～ Quay", "x" * 1300]
_BIRTHDAYS = [
    date(1900, 1, 1),
    date(2004, 2, 29),
    date(1994, 3, 1),
    date(1899, 5, 5),
    date(2030, 1, 1),
]
_PRODUCT_NAMES = ["mug", "Mug", "bowl"]
_DESCRIPTIONS = [
    "plain",
    'two\n"lines"',
    "",
    "long " * 4000 + "a",
    "long " * 4000 + "b",
]
_TYPES = ["toys", "Toys", "glass", "home décor", "a|b", ""]
_PRICES = [
    *("0", "-25.00", "0.01", "0.02", "5.00", "255.00", "265.00", "19.99") * 3,
    "9999999999999.99",
    "150000000",
]
_STATUSES = [
    "created",
    "in progress",
    "delivery",
    "done",
    "done",
    "done",
    "Done",
    "done ",
    "",
    "cancelled",
]
_DATES = [
    *(
        "2022-12-31",
        "2023-02-28",
        "2023-03-01",
        "2023-11-30",
        "2023-12-01",
        "2024-02-29",
        "2024-05-31",
        "2024-06-01",
    ),
    *(
        "2024-06-30",
        "2024-07-01",
        "2024-08-01",
        "2024-08-31",
        "2024-09-01",
        "2024-10-06",
        "2024-11-30",
        "2024-12-01",
    ),
]
_LOAD_TIMES = [
    *["2023-01-01T02:00:00"] * 6,
    *(
        "2024-08-31T23:59:59.999999",
        "2024-09-01T00:00:00",
        "2024-10-06T02:15:00",
        "2024-11-01T02:00:00",
    ),
    *("2024-11-01T02:00:00.000001", "2024-11-21T00:00:00", "2024-12-01T02:00:00"),
]


def make_edge_case_tables(seed: int, num_fact_rows: int = 1500) -> Tables:
    """Build all twelve tables with nulls, duplicates, orphan keys, boundary dates and amounts that overflow the mart.

    The keys are skewed: one customer, one craftsman and one product each account for about a third of the orders.
    """
    rng = random.Random(seed)

    def nullable_choice(values: Sequence):
        return None if rng.random() < 0.06 else rng.choice(values)

    def skewed_choice(values: Sequence):
        return (
            values[0]
            if rng.random() < 1 / 3
            else rng.choice(values[: rng.randint(1, len(values))])
        )

    def make_business_key(spec: TableSpec, choose) -> dict:
        pools = (
            [_PRODUCT_NAMES, _DESCRIPTIONS, list(map(Decimal, _PRICES))]
            if spec is PRODUCT
            else [_NAMES, _EMAILS]
        )
        return {name: choose(pool) for name, pool in zip(spec.key, pools, strict=True)}

    def make_attributes(spec: TableSpec, choose=nullable_choice) -> dict:
        pools = [_TYPES] if spec is PRODUCT else [_ADDRESSES, _BIRTHDAYS]
        return {
            name: choose(pool)
            for name, pool in zip(spec.attributes, pools, strict=True)
        }

    def make_order_state() -> dict:
        created = date.fromisoformat(rng.choice(_DATES))
        days = rng.choice([None, None, -3, 0, 1, 2, 5, 9, 400])
        return {
            "order_created_date": nullable_choice([created]),
            "order_completion_date": (
                None if days is None else created + timedelta(days=days)
            ),
            "order_status": nullable_choice(_STATUSES),
        }

    def add_load_time(row: dict) -> dict:
        return {**row, "load_dttm": datetime.fromisoformat(rng.choice(_LOAD_TIMES))}

    sizes = {CUSTOMER: 120, CRAFTSMAN: 30, PRODUCT: 60}
    keys = {
        spec: [
            make_business_key(spec, rng.choice),
            *(make_business_key(spec, nullable_choice) for _ in range(2 * size)),
        ]
        for spec, size in sizes.items()
    }
    ids = {
        spec: rng.sample([*range(1, 200), *range(2**33, 2**33 + 200)], size + 2)
        for spec, size in sizes.items()
    }
    tables = {
        spec: [
            add_load_time(
                {
                    spec.id_column: row_id,
                    **keys[spec][i],
                    **make_attributes(spec, nullable_choice if i else rng.choice),
                }
            )
            for i, row_id in enumerate(ids[spec])
            if i not in (5, 9)
        ]
        for spec in sizes
    }

    def make_foreign_keys() -> dict:
        return {spec.id_column: skewed_choice(ids[spec]) for spec in DIMENSIONS}

    tables[FACT] = [
        add_load_time(
            {"order_id": 2**32 + 3 * i, **make_order_state(), **make_foreign_keys()}
        )
        for i in range(num_fact_rows)
    ]

    def make_extract_row(choose_id) -> dict:
        row = {"order_id": rng.randint(1, 150), **make_order_state()}
        for spec in DIMENSIONS:
            row |= {
                spec.id_column: choose_id(),
                **skewed_choice(keys[spec]),
                **make_attributes(spec),
            }
        return row

    for system in SYSTEMS:
        orders = [
            make_extract_row(lambda: nullable_choice([skewed_choice(range(1, 10))]))
            for _ in range(200)
        ]
        tables[system.orders] = (
            orders
            + orders[:30]
            + [{**row, **make_order_state()} for row in orders[30:60]]
        )
        for lookup in system.lookups:
            rows = [
                make_extract_row(lambda: rng.randint(1, 7))
                for _ in range(8 ** len(lookup.on))
            ]
            rows.append(make_extract_row(lambda: 1))
            tables[lookup.table] = rows + rows[:3]
    return tables


# Words used in the product names of each synthetic category.
_PRODUCT_WORDS_BY_TYPE = {
    "toys": "puppet юла",
    "glass": "vase goblet",
    "candles": "taper bougie",
    "textiles": "quilt écharpe",
}


def make_patterned_tables(seed: int, num_customers: int = 600) -> Tables:
    """Build warehouse tables with patterns a model can learn, plus a few edge-case rows.

    Each customer orders at their own rate, mostly from one craftsman, until they churn. Each craftsman has eight
    products in one category and their own typical completion time.
    """
    rng = random.Random(seed)
    start_date = date(2023, 1, 1)
    num_days = 700
    num_craftsmen = 40
    products = []
    for product_id in range(8 * num_craftsmen):
        category = list(_PRODUCT_WORDS_BY_TYPE)[
            product_id // 8 % len(_PRODUCT_WORDS_BY_TYPE)
        ]
        name = f"{rng.choice(['small', 'plain', 'blue'])} {rng.choice(_PRODUCT_WORDS_BY_TYPE[category].split())}"
        products.append(
            product(
                product_id,
                str(rng.randint(5, 200)),
                category if product_id % 25 else None,
                product_name=name,
            )
        )
    products[1] |= {
        "product_name": None,
        "product_description": None,
        "product_price": None,
    }
    products[2] |= {
        "product_description": _DESCRIPTIONS[-1],
        "product_price": Decimal(-5),
    }

    orders = [
        make_order(-1, None),
        make_order(-2, days=-4),
        make_order(-3, order_status=None),
        make_order(-4, order_status="done"),
    ]
    for customer_id in range(num_customers):
        day = rng.randrange(num_days)
        mean_interval = rng.choice([10, 30, 90])
        preferred_craftsman = rng.randrange(num_craftsmen)
        churn_day = min(day + rng.expovariate(1 / 300), num_days)
        while day < churn_day:
            craftsman_id = (
                preferred_craftsman
                if rng.random() < 0.7
                else rng.randrange(num_craftsmen)
            )
            ids = {
                "customer_id": customer_id,
                "craftsman_id": craftsman_id,
                "product_id": 8 * craftsman_id + rng.randrange(8),
            }
            orders.append(
                make_order(
                    len(orders),
                    str(start_date + timedelta(day)),
                    craftsman_id + rng.randrange(4),
                    **ids,
                )
            )
            day += round(rng.expovariate(1 / mean_interval))
    return make_warehouse_tables(orders, *products)
