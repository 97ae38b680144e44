"""Tests that streaming jobs recover from a failure after a batch is written and handle late-arriving rows."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from stallbook.marts.customer import MART
from stallbook.model import (
    CUSTOMER,
    EXT_CUSTOMERS,
    EXT_ORDERS,
    FACT,
    SRC1_ORDERS,
    SRC2_ORDERS,
    SRC2_PRODUCTS,
)
from stallbook.operators.joins import HotKeys
from stallbook.storage.table import Table
from stallbook.streaming import intake, loading, totals
from stallbook.streaming.feeds import Feeds, await_all
from tests.builders import (
    customer,
    make_order,
    make_source_row,
    make_warehouse_tables,
    write_rows,
    write_tables,
)
from tests.comparison import collect_sorted_rows


class FailingFeeds(Feeds):
    """Stream config that fails after a batch is written but before Spark commits it, forcing a replay on restart."""

    def start(self, name, df, write_batch, mode="append"):
        def write_and_fail(batch_df, batch_name):
            write_batch(batch_df, batch_name)
            raise OSError("the machine is gone")

        return super().start(name, df, write_and_fail, mode)


@pytest.fixture
def run_twice(spark, tmp_path):
    """Provide a runner that fails a job on its first input, restarts it with the second and returns an output reader."""
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")

    def write_input(name, tables):
        for spec, rows in tables.items():
            write_rows(input_dir / spec.name / f"{name}.parquet", spec, rows)

    def run(job, first_batch, second_batch):
        write_input("first", first_batch)
        for query in job(FailingFeeds(spark, str(input_dir), output_dir)):
            with pytest.raises(StreamingQueryException, match="the machine is gone"):
                query.awaitTermination()
        write_input("second", second_batch)
        await_all(job(Feeds(spark, str(input_dir), output_dir)))
        return lambda spec, *columns: collect_sorted_rows(
            Table(spark, output_dir, spec).read().select(*columns)
        )

    return run


def test_ingests_each_row_exactly_once(run_twice):
    first_batch = [
        make_source_row(1),
        make_source_row(1),
        make_source_row(2, customer_email=None),
    ]
    swapped_null_rows = [
        make_source_row(3, order_status="", product_type=None),
        make_source_row(3, order_status=None, product_type=""),
    ]
    read_output = run_twice(
        intake.land_wide_orders,
        {SRC1_ORDERS: first_batch},
        {SRC1_ORDERS: first_batch + swapped_null_rows},
    )
    assert read_output(intake.LANDED, "order_id") == [(1,), (3,), (3,)]
    assert read_output(intake.LANDING_QUARANTINE, "order_id", "missing_columns") == [
        (2, "customer_email")
    ]


def test_stream_join_matches_regardless_of_arrival_order(run_twice):
    row_1, row_2, row_3, unmatched_row = (
        make_source_row(i, product_id=i) for i in (1, 2, 3, 4)
    )
    first_batch = {
        SRC2_ORDERS: [row_1, row_3, unmatched_row],
        SRC2_PRODUCTS: [row_2, row_3],
    }
    second_batch = {SRC2_ORDERS: [row_2, row_3], SRC2_PRODUCTS: [row_1, row_3]}
    read_output = run_twice(intake.assemble_two_table_orders, first_batch, second_batch)
    assert read_output(intake.ASSEMBLED, "order_id") == [(1,), (2,), (3,)]


def test_loyalty_totals_count_redelivered_order_once(run_twice):
    first_batch = [make_source_row(1), make_source_row(2, "2023-12-31", days=1)]
    second_batch = [
        make_source_row(77, days=3),
        make_source_row(1, days=4),
        make_source_row(2, "2023-12-31"),
        make_source_row(3, "2024-02-02"),
    ]
    read_output = run_twice(
        totals.keep_loyalty_totals,
        {SRC1_ORDERS: first_batch},
        {SRC1_ORDERS: second_batch},
    )
    yearly_totals = read_output(
        totals.LOYALTY_TOTALS,
        "order_year",
        "count_order",
        "count_order_done",
        "customer_money",
    )
    assert yearly_totals == [(2023, 1, 1, 100), (2024, 2, 1, 200)]


def test_load_ignores_stale_late_arriving_rows(run_twice, tmp_path):
    customer_versions = [
        customer(1, customer_address="New Street"),
        customer(1, customer_id=2, customer_address="Old Street"),
    ]
    job = partial(
        loading.load_external_orders,
        customers_dir=write_tables(
            tmp_path / "site", {EXT_CUSTOMERS: customer_versions}
        ),
    )
    first_batch = [make_source_row(1, "2024-03-01", days=2), make_source_row(9, None)]
    second_batch = [
        make_source_row(1, "2024-03-01"),
        make_source_row(2, "2024-01-01", customer_id=2),
        make_source_row(9, None),
    ]
    read_output = run_twice(job, {EXT_ORDERS: first_batch}, {EXT_ORDERS: second_batch})
    assert read_output(CUSTOMER, "customer_id", "customer_address") == [
        (1, "New Street")
    ]
    orders = read_output(FACT, "order_created_date", "order_status")
    assert orders == [(date(2024, 1, 1), "created"), (date(2024, 3, 1), "done")]
    assert read_output(loading.EXTERNAL_QUARANTINE, "order_id") == [(9,)]


def test_mart_updates_top_craftsman_after_later_batch(run_twice, tmp_path):
    first_batch = [make_order(1)]
    second_batch = [make_order(i, "2024-02-10", craftsman_id=2) for i in (2, 3)]
    dimensions_dir = write_tables(
        tmp_path / "stored", make_warehouse_tables(first_batch + second_batch)
    )
    job = partial(loading.refresh_mart_from_facts, dimensions_dir=dimensions_dir)
    read_output = run_twice(job, {FACT: first_batch}, {FACT: second_batch})
    assert read_output(MART, "report_period", "count_order", "top_craftsman") == [
        ("2024-01", 1, 2),
        ("2024-02", 2, 2),
    ]


def test_load_volume_counts_replayed_batch_once(run_twice):
    second_batch = [
        make_order(2, days=1),
        make_order(3, "2024-03-02", load_dttm=datetime(2024, 3, 2)),
    ]
    read_output = run_twice(
        totals.monitor_load_volume, {FACT: [make_order(1)]}, {FACT: second_batch}
    )
    windows = read_output(
        totals.LOAD_VOLUME,
        "window_start",
        "orders_written",
        "orders_done",
        "earlier_month_orders",
    )
    assert [window[1:] for window in windows] == [
        (2, 1, 2),
        *[(3, 1, 2)] * 6,
        (1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (lambda config, _: totals.keep_loyalty_totals(config), [SRC1_ORDERS]),
        (
            lambda config, _: intake.assemble_two_table_orders(config),
            [SRC2_ORDERS, SRC2_PRODUCTS],
        ),
        (loading.load_external_orders, [EXT_ORDERS]),
        (loading.refresh_mart_from_facts, [FACT]),
    ],
)
def test_small_batch_after_large_batch_has_bounded_write_amplification(
    spark, tmp_path, published, job, feed
):
    large_batch = [
        make_source_row(i, customer_id=i, craftsman_id=i, product_id=i)
        for i in range(200)
    ]
    static_dir = write_tables(
        tmp_path / "static",
        {**make_warehouse_tables(large_batch), EXT_CUSTOMERS: large_batch},
    )
    for name, rows in (
        ("large", large_batch),
        ("small", [make_source_row(1, days=2), make_source_row(201, "2024-02-02")]),
    ):
        published.clear()
        for spec in feed:
            write_rows(tmp_path / "inbox" / spec.name / f"{name}.parquet", spec, rows)
        await_all(
            job(
                Feeds(spark, str(tmp_path / "inbox"), str(tmp_path / "out")), static_dir
            )
        )
    assert (
        0
        < max(
            sum(version.written for version in versions)
            for versions in published.values()
        )
        <= 4 * len(rows)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_load_started_on_empty_input_still_salts_hot_customer_key(
    spark, tmp_path, monkeypatch
):
    salted_keys = []
    original_scatter = HotKeys.scatter
    monkeypatch.setattr(
        HotKeys,
        "scatter",
        lambda hot_keys, *args: salted_keys.append(hot_keys.key)
        or original_scatter(hot_keys, *args),
    )
    source_dir = tmp_path / "inbox" / EXT_ORDERS.name
    source_dir.mkdir(parents=True)
    config = Feeds(
        spark,
        str(source_dir.parent),
        str(tmp_path / "out"),
        interval="100 milliseconds",
    )
    (query,) = loading.load_external_orders(
        config, write_tables(tmp_path / "site", {EXT_CUSTOMERS: [customer(1)]})
    )
    try:
        write_rows(
            tmp_path / "orders.parquet",
            EXT_ORDERS,
            [make_source_row(i) for i in range(2000)],
        )
        (tmp_path / "orders.parquet").rename(source_dir / "orders.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert ("customer_id",) in salted_keys
