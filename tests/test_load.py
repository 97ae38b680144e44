"""Tests for the warehouse load, using tables small enough to verify by hand."""

from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stallbook.model import CUSTOMER, FACT, PRODUCT, SRC1_ORDERS, ConstraintError
from stallbook.operators.merge import INSERT, MAX_FOLDERS_PER_PART, Merge
from stallbook.plans import load_trials
from stallbook.sources.staging import ACCEPTED, QUARANTINE, validate_sources
from stallbook.storage.table import Table, read_parquet
from stallbook.warehouse.facts import UNRESOLVED
from stallbook.warehouse.load import Load, Warehouse
from stallbook.warehouse.repair import deduplicate_dimensions
from tests.builders import (
    FIRST_LOAD,
    customer,
    make_order,
    make_source_row,
    make_warehouse_tables,
    write_tables,
)
from tests.comparison import collect_sorted_rows

TONIGHT = datetime(2024, 4, 1, 2)
TOMORROW = datetime(2024, 4, 2, 2)


@pytest.fixture
def prepare(spark, tmp_path):
    def create_warehouse(seed_tables, extract=()):
        data_dir = write_tables(tmp_path / "in", {**seed_tables, SRC1_ORDERS: extract})
        return Warehouse(spark, str(tmp_path / "out"), seed_dir=data_dir), data_dir

    return create_warehouse


def test_load_deduplicates_customers_by_latest_order_and_orders_by_latest_completion(
    prepare,
):
    extract = [
        make_source_row(1, "2024-01-10", customer_address="Old Street"),
        make_source_row(2, "2024-01-10", days=4, customer_address="Zinc Street"),
        make_source_row(
            3, "2024-02-01", customer_address="New Street", product_price=None
        ),
        make_source_row(4, None, customer_address="Undated Street", product_id=2),
    ]
    warehouse, data_dir = prepare(
        make_warehouse_tables([make_order(70), make_order(71)]), extract
    )
    load_result = Load(warehouse, TONIGHT).run(data_dir)
    star = warehouse.star()

    assert collect_sorted_rows(
        star[CUSTOMER].select("customer_id", "customer_address")
    ) == [(1, "New Street")]
    assert collect_sorted_rows(star[PRODUCT].select("product_id", "product_name")) == [
        (1, "product 1"),
        (2, "product 2"),
    ]
    assert collect_sorted_rows(
        star[FACT].select("order_id", "order_completion_date", "load_dttm")
    ) == [
        (70, date(2024, 1, 14), TONIGHT),
        (71, date(2024, 1, 14), TONIGHT),
    ]
    assert collect_sorted_rows(
        load_result.quarantined.select("order_id", "missing_columns")
    ) == [
        (3, "product_price"),
        (4, "order_created_date"),
    ]


def test_load_timestamps_only_changed_rows_and_rewrites_only_their_partitions(
    prepare, tmp_path
):
    extract = [make_source_row(1, "2024-01-10"), make_source_row(2, "2024-02-10")]
    warehouse, data_dir = prepare(
        make_warehouse_tables(
            [make_order(1, "2024-01-10"), make_order(2, "2024-02-10")]
        ),
        extract,
    )
    Load(warehouse, TONIGHT, only_changed=True).run(data_dir)
    fact_table = warehouse.tables[FACT]
    january_folders = fact_table.folders(["202401"])

    next_dir = write_tables(
        tmp_path / "next",
        {SRC1_ORDERS: [extract[0], make_source_row(2, "2024-02-10", days=3)]},
    )
    counts = Load(warehouse, TOMORROW, only_changed=True).run(next_dir).counts()

    assert counts[FACT.name] == {"inserted": 0, "updated": 1, "deleted": 0}
    assert collect_sorted_rows(fact_table.read().select("order_id", "load_dttm")) == [
        (1, FIRST_LOAD),
        (2, TOMORROW),
    ]
    assert january_folders == fact_table.folders(["202401"]) != []
    assert warehouse.tables[CUSTOMER].version == 1
    with pytest.raises(ValueError, match="could miss rows"):
        Load(warehouse, TONIGHT)


@pytest.mark.parametrize(
    "change",
    [
        make_source_row(2, "2024-02-02"),
        make_source_row(1, customer_address="New Street"),
    ],
)
def test_load_is_idempotent_and_rejects_different_rows_at_same_run_time(
    prepare, tmp_path, published, change
):
    warehouse, data_dir = prepare(
        make_warehouse_tables([make_order(1)]), [make_source_row(1, days=1)]
    )
    Load(warehouse, TONIGHT).run(data_dir)
    published.clear()
    assert not any(
        merge.alters_table
        for merge in Load(warehouse, TONIGHT).run(data_dir).merges.values()
    )
    with pytest.raises(ValueError, match="could miss rows"):
        Load(warehouse, TONIGHT).run(
            write_tables(tmp_path / "other", {SRC1_ORDERS: [change]})
        )
    assert not published


@pytest.mark.parametrize("run_time", [datetime(2020, 1, 1), FIRST_LOAD])
def test_run_time_must_be_after_seed_load_time(prepare, published, run_time):
    warehouse, data_dir = prepare(
        make_warehouse_tables([make_order(1)]), [make_source_row(2, "2024-02-02")]
    )
    with pytest.raises(ValueError, match="could miss rows"):
        Load(warehouse, run_time).run(data_dir)
    assert not published


def test_one_changed_address_writes_one_row(prepare, tmp_path, published):
    warehouse, data_dir = prepare(
        make_warehouse_tables([make_order(i, customer_id=i) for i in range(50)])
    )
    Load(warehouse, TONIGHT).run(data_dir)
    next_dir = write_tables(
        tmp_path / "next",
        {SRC1_ORDERS: [make_source_row(1, customer_address="New Street")]},
    )
    Load(warehouse, TOMORROW, only_changed=True).run(next_dir)
    assert [version.written for version in published[CUSTOMER.name]] == [50, 1]
    addresses = dict(
        collect_sorted_rows(
            warehouse.star()[CUSTOMER].select("customer_id", "customer_address")
        )
    )
    assert addresses == {i: f"{i} Market Lane" for i in range(50)} | {1: "New Street"}


@pytest.mark.parametrize(
    ("job", "spec", "expected"),
    [
        (load_trials.customer_upsert, QUARANTINE, [(2, "customer_email")]),
        (load_trials.craftsman_upsert, QUARANTINE, []),
        (load_trials.product_upsert, QUARANTINE, [(3, "product_price")]),
        (
            load_trials.resolved_fact_rows,
            UNRESOLVED,
            [(2, "customer_id"), (3, "product_id"), (5, "craftsman_id")],
        ),
        (
            load_trials.fact_upsert,
            UNRESOLVED,
            [
                (2, "customer_id"),
                (3, "product_id"),
                (4, "order_created_date"),
                (5, "craftsman_id"),
            ],
        ),
        (validate_sources, ACCEPTED, [(1,), (5,)]),
    ],
)
def test_rows_are_routed_to_quarantine_unresolved_or_accepted_table(
    spark, prepare, published, job, spec, expected
):
    invalid_rows = [
        make_source_row(2, customer_email=None),
        make_source_row(3, product_price=None),
        make_source_row(4, None),
    ]
    job(
        spark,
        prepare(
            make_warehouse_tables([make_order(1)]),
            [
                make_source_row(1),
                *invalid_rows,
                *invalid_rows,
                make_source_row(5, craftsman_id=9),
            ],
        )[1],
    )
    (version,) = published[spec.name]
    assert (
        collect_sorted_rows(
            version.rows.select("order_id", *{"missing_columns"} & set(spec.columns))
        )
        == expected
    )


def test_extract_with_missing_column_is_rejected_before_any_write(prepare):
    warehouse, data_dir = prepare(
        make_warehouse_tables([make_order(1)]), [make_source_row(1)]
    )
    path = f"{data_dir}/{SRC1_ORDERS.name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns("customer_address"), path)
    with pytest.raises(ConstraintError, match="src1_orders_wide.customer_address"):
        Load(warehouse, TONIGHT).run(data_dir)
    assert not any(table.version for table in warehouse.tables.values())


def test_inserts_over_patch_limit_are_appended_until_partition_needs_compaction(
    spark, tmp_path
):
    fact_table = Table(spark, str(tmp_path / "out"), replace(FACT, max_patched_rows=0))
    folder_history = []
    for i in range(1, MAX_FOLDERS_PER_PART + 2):
        incoming_df = read_parquet(
            spark, write_tables(tmp_path / str(i), {FACT: [make_order(None)]}), FACT
        )
        Merge.prepare(
            fact_table, incoming_df.withColumn("action", F.lit(INSERT))
        ).publish()
        folder_history.append(fact_table.folders())
    assert [len(paths) for paths in folder_history] == [
        *range(1, MAX_FOLDERS_PER_PART + 1),
        1,
    ]
    assert folder_history[0][0] == folder_history[-2][0]
    assert collect_sorted_rows(fact_table.read().select("order_id")) == [
        (i,) for i in range(1, MAX_FOLDERS_PER_PART + 2)
    ]


def test_dimension_deduplication_is_idempotent_and_deleted_ids_are_not_reused(prepare):
    seed_tables = make_warehouse_tables(
        [make_order(1), make_order(2, "2024-01-11", customer_id=9)],
        customer(1, customer_id=9),
    )
    warehouse, data_dir = prepare(seed_tables, [make_source_row(1, customer_id=5)])
    with pytest.raises(ConstraintError, match=CUSTOMER.name):
        warehouse.check_keys()

    assert deduplicate_dimensions(warehouse)[CUSTOMER].deleted == 1
    warehouse.check_keys()
    assert not any(
        merge.alters_table for merge in deduplicate_dimensions(warehouse).values()
    )

    Load(warehouse, TONIGHT).run(data_dir)
    assert collect_sorted_rows(warehouse.star()[FACT].select("customer_id")) == [
        (1,),
        (1,),
        (10,),
    ]


@pytest.mark.usefixtures("no_broadcasts", "many_tasks")
def test_upsert_updates_all_existing_rows_with_hot_key(prepare):
    duplicate_customers = [customer(1, customer_id=i) for i in range(2, 900)]
    extract = [
        make_source_row(1, days=2, customer_address="New Street"),
        make_source_row(2, customer_id=1000),
    ]
    warehouse, data_dir = prepare(
        make_warehouse_tables(
            [make_order(i) for i in range(900)], *duplicate_customers
        ),
        extract,
    )
    counts = Load(warehouse, TONIGHT).run(data_dir).counts()
    assert counts[CUSTOMER.name] == {"inserted": 1, "updated": 899, "deleted": 0}
    assert counts[FACT.name] == {"inserted": 1, "updated": 900, "deleted": 0}
    assert warehouse.star()[FACT].select("order_id").distinct().count() == 901
