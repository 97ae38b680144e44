"""Tests for the customer mart and its refresh, using tables small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal
from itertools import count, pairwise

import pytest
from pyspark.sql import functions as F

from stallbook.catalog import create_views
from stallbook.marts.craftsman import CRAFTSMAN_MART
from stallbook.marts.customer import MART, REJECTS
from stallbook.marts.equivalent_sql import CUSTOMER_MART
from stallbook.marts.refresh import INITIAL_WATERMARK, CraftsmanMart, CustomerMart
from stallbook.model import FACT, SRC1_ORDERS, ConstraintError
from stallbook.operators.merge import Merge
from stallbook.plans import mart_trials
from stallbook.plans.nightly import run_nightly
from stallbook.sources.systems import source_rows
from stallbook.streaming.replays import replay_mart_refresh
from stallbook.warehouse.load import Load, Warehouse
from stallbook.warehouse.star import Star
from tests.builders import (
    FIRST_LOAD,
    customer,
    make_order,
    product,
    make_source_row,
    make_warehouse_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql, connect, collect_sorted_rows

LATER = datetime(2024, 4, 1, 2)
LATEST = datetime(2024, 4, 2, 2)


@pytest.fixture
def mart(spark, tmp_path):
    return CustomerMart(spark, str(tmp_path / "mart"))


@pytest.fixture
def star_of(spark, tmp_path):
    folders = (tmp_path / f"warehouse-{i}" for i in count())
    return lambda *rows: Star.read(
        spark, write_tables(next(folders), make_warehouse_tables(*rows))
    )


def test_metrics_round_half_away_from_zero_and_break_ties_by_smallest_value(
    mart, star_of
):
    orders = [
        make_order(1, days=1, product_id=1, craftsman_id=8),
        make_order(2, days=2, product_id=2, craftsman_id=8, order_status="Done"),
        make_order(3, days=5, product_id=3, craftsman_id=8, order_status=None),
        make_order(4, days=9, product_id=3, craftsman_id=4),
        make_order(5, "2024-02-29", product_id=4, craftsman_id=4),
        make_order(6, None, product_id=4, craftsman_id=4),
    ]
    products = [
        product(1, "254.99"),
        product(2, "0.02"),
        product(3, None, None),
        product(4, "-25", "glass"),
    ]
    mart.refresh(star_of(orders, *products))
    metric_columns = (
        "customer_money",
        "platform_money",
        "avg_price_order",
        "median_time_order_completed",
    )
    count_columns = ("count_order", "count_order_done", "count_order_not_done")
    assert collect_sorted_rows(
        mart.read().select(
            "report_period",
            *metric_columns,
            *count_columns,
            "top_product_category",
            "top_craftsman",
        )
    ) == [
        (
            "2024-01",
            Decimal("255.01"),
            26,
            Decimal("127.51"),
            Decimal("3.5"),
            4,
            2,
            1,
            "glass",
            4,
        ),
        ("2024-02", Decimal("-25"), -3, Decimal("-25"), None, 1, 0, 1, "glass", 4),
    ]
    assert collect_sorted_rows(
        mart.rejects.read().select("missing_columns", "count_order")
    ) == [("report_period", 1)]


def test_overflowing_amount_is_rejected_with_original_value(mart, star_of):
    mart.refresh(star_of([make_order(1)], product(1, "100000000")))
    assert mart.read().isEmpty()
    assert collect_sorted_rows(
        mart.rejects.read().select(
            "avg_price_order", "missing_columns", "oversized_columns"
        )
    ) == [(Decimal(100_000_000), "", "avg_price_order")]


def test_existing_row_that_overflows_is_deleted_by_patch(mart, star_of):
    orders = [make_order(i, customer_id=i, product_id=i) for i in range(9)]
    mart.refresh(star_of(orders))
    mart.refresh(star_of(orders, product(8, "100000000", load_dttm=LATER)))
    assert mart.table.patches
    assert collect_sorted_rows(mart.read().select("customer_id")) == [
        (i,) for i in range(8)
    ]
    assert collect_sorted_rows(
        mart.rejects.read().select("customer_id", "oversized_columns")
    ) == [(8, "avg_price_order")]


def test_new_top_craftsman_updates_past_months_without_rewriting_other_partitions(
    mart, star_of
):
    orders = [make_order(1, "2024-01-10"), make_order(2, "2023-05-05", customer_id=2)]
    mart.refresh(star_of(orders))
    old_ids = collect_sorted_rows(mart.read().select(*MART.key, "id"))
    may_folders = mart.table.folders(["2023-05"])

    orders += [
        make_order(order_id, "2024-03-20", craftsman_id=2, load_dttm=LATER)
        for order_id in (3, 4)
    ]
    star = star_of(orders)
    assert collect_sorted_rows(mart.drift(star)) == [
        (1, "2024-01", "update", "top_craftsman"),
        (1, "2024-03", "insert", None),
    ]
    report = mart.refresh(star).counts()

    assert list(report.values()) == [FIRST_LOAD, LATER, 2, 1, 1, 1, 0]
    assert mart.drift(star).isEmpty()
    assert set(old_ids) < set(collect_sorted_rows(mart.read().select(*MART.key, "id")))
    assert may_folders == mart.table.folders(["2023-05"]) != []

    versions = (mart.table.version, mart.rejects.version, mart.log.version)
    mart.refresh(star)
    assert (mart.table.version, mart.rejects.version, mart.log.version) == versions
    assert collect_sorted_rows(mart.log.read()) == [(1, FIRST_LOAD), (2, LATER)]


def test_customer_is_excluded_from_mart_while_address_is_null(mart, star_of):
    orders = [make_order(1), make_order(2, customer_id=2)]
    invalid_customer = customer(2, customer_email=None)
    mart.refresh(star_of(orders, invalid_customer))
    mart.refresh(
        star_of(
            orders,
            invalid_customer,
            customer(1, customer_address=None, load_dttm=LATER),
        )
    )
    assert mart.read().isEmpty()
    assert collect_sorted_rows(mart.rejects.read().select("missing_columns")) == [
        ("customer_address",),
        ("customer_email",),
    ]

    mart.refresh(star_of(orders, invalid_customer, customer(1, load_dttm=LATEST)))
    assert collect_sorted_rows(mart.read().select("customer_id")) == [(1,)]
    assert collect_sorted_rows(mart.rejects.read().select("customer_id")) == [(2,)]


def test_backfill_preserves_other_months_and_watermark(mart, star_of):
    orders = [
        make_order(1, "2024-01-31"),
        make_order(2, "2024-02-29"),
        make_order(3, None),
    ]
    mart.refresh(star_of(orders))
    repriced_star = star_of(orders, product(1, "7", load_dttm=LATER))
    assert mart.rebuild_periods(repriced_star, "2024-02", "2024-02").updated == 1
    assert collect_sorted_rows(
        mart.read().select("report_period", "customer_money")
    ) == [("2024-01", 100), ("2024-02", 7)]
    assert (mart.mark(), mart.rejects.read().count()) == (FIRST_LOAD, 1)
    assert not mart.rebuild_periods(repriced_star, "2024-02", "2024-02").alters_table
    with pytest.raises(ValueError, match="lies before"):
        mart.rebuild_periods(repriced_star, "2024-03", "2024-02")


def test_incremental_refresh_writes_only_changed_rows_and_matches_full_rebuild(
    spark, mart, sample_dir, published
):
    star = Star.read(spark, sample_dir)
    mart.refresh(star.loaded_before(datetime(2024, 12, 1)))
    partition_folders = mart.table.folders()
    changed_count = sum(mart.refresh(star).merge.counts().values())
    assert mart.table.folders() == partition_folders
    for initial, incremental in (published[MART.name], published[REJECTS.name]):
        assert 0 < incremental.written < initial.written / 10
    assert published[MART.name][-1].written == changed_count

    patched_rows = collect_sorted_rows(mart.read())
    assert_matches_sql(mart.read().drop("id"), CUSTOMER_MART, sample_dir)
    mart.table.compact()
    assert (
        collect_sorted_rows(spark.read.parquet(*mart.table.folders())) == patched_rows
    )
    rejected_rows = collect_sorted_rows(mart.rejects.read())
    assert not mart.rebuild(star).alters_table
    assert collect_sorted_rows(mart.rejects.read()) == rejected_rows


@pytest.mark.parametrize(
    ("job", "spec"),
    [
        (mart_trials.backfilled_mart, MART),
        (mart_trials.mart_after_one_night, MART),
        (replay_mart_refresh, MART),
        (mart_trials.craftsman_refreshes, CRAFTSMAN_MART),
    ],
)
def test_surrogate_keys_are_stable_across_published_versions(
    spark, awkward_dir, published, job, spec
):
    job(spark, awkward_dir)
    versions = [
        dict(collect_sorted_rows(version.rows.select(F.struct(*spec.key), "id")))
        for version in published[spec.name]
    ]
    assert len(versions) > 1
    for before, after in pairwise(versions):
        common_keys = before.keys() & after.keys()
        assert common_keys and all(before[key] == after[key] for key in common_keys)


def test_refresh_with_duplicate_id_leaves_mart_and_watermark_unchanged(
    mart, star_of, monkeypatch
):
    mart.refresh(star_of([make_order(1)]))
    before = collect_sorted_rows(mart.read())
    monkeypatch.setattr(mart.table, "last_id", lambda: before[0][0] - 1)
    with pytest.raises(ConstraintError, match="more than once"):
        mart.refresh(
            star_of([make_order(1), make_order(2, "2024-02-02", load_dttm=LATER)])
        )
    reopened = CustomerMart(mart.spark, mart.folder)
    assert (collect_sorted_rows(reopened.read()), reopened.mark()) == (
        before,
        FIRST_LOAD,
    )


def test_craftsman_mart_has_separate_watermark_and_is_refreshed_by_nightly_job(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    run_nightly(
        spark,
        write_tables(tmp_path / "first", {SRC1_ORDERS: [make_source_row(1)]}),
        output_dir,
        LATER,
    )
    assert CraftsmanMart(spark, output_dir).mark() == INITIAL_WATERMARK
    CraftsmanMart(spark, output_dir).refresh(Star.read(spark, output_dir))
    assert CustomerMart(spark, output_dir).log.version == 1

    second_extract_dir = write_tables(
        tmp_path / "second", {SRC1_ORDERS: [make_source_row(2, craftsman_id=2)]}
    )
    report = run_nightly(spark, second_extract_dir, output_dir, LATEST)[
        "craftsman_refresh"
    ]
    assert (
        report["old_mark"],
        report["affected_craftsmen"],
        report["rows_inserted"],
    ) == (LATER, 1, 1)
    assert collect_sorted_rows(CraftsmanMart(spark, output_dir).log.read()) == [
        (1, LATER),
        (2, LATEST),
    ]


def test_data_dictionary_has_unique_description_for_every_column(
    spark, sample_dir, empty_dir
):
    rows = mart_trials.data_dictionary(spark, sample_dir).collect()
    descriptions = {row.column_name: row.description for row in rows}
    assert (
        tuple(descriptions) == MART.columns
        and len(set(descriptions.values()) - {None, ""}) == 19
    )
    assert (
        "10%" in descriptions["platform_money"]
        and "days" in descriptions["median_time_order_completed"]
    )
    (non_null_counts,) = (
        connect(sample_dir)
        .sql(f"select count(*), count(columns(*)) from ({CUSTOMER_MART})")
        .fetchall()
    )
    assert tuple(row.filled_rows for row in rows) == non_null_counts
    assert mart_trials.data_dictionary(spark, empty_dir).collect() == [
        (*row[:-1], 0) for row in rows
    ]


def test_views_expose_column_descriptions_before_and_after_patching(
    spark, mart, star_of
):
    orders = [make_order(i, customer_id=i) for i in range(9)]
    for fact_rows in (orders, [*orders, make_order(9, load_dttm=LATER)]):
        mart.refresh(star_of(fact_rows))
        create_views(spark, mart.folder)
        assert {
            row.col_name: row.comment
            for row in spark.sql(f"describe {MART.name}").collect()
        } == MART.descriptions
    assert mart.table.patches


def test_reset_leaves_empty_typed_tables(spark, awkward_dir):
    columns = mart_trials.reset_after_refresh(spark, awkward_dir).collect()
    assert [row.column_name for row in columns] == [*MART.columns, "id", "load_dttm"]
    assert [row.data_type for row in columns if row.position in (7, 10)] == [
        "decimal(15,2)",
        "decimal(10,2)",
    ]
    assert [row.column_name for row in columns if not row.required] == [
        "median_time_order_completed"
    ]
    assert [row.column_name for row in columns if row.is_primary_key] == ["id", "id"]
    assert {(row.row_count, row.current_mark) for row in columns} == {
        (0, INITIAL_WATERMARK)
    }


def test_failed_nightly_load_leaves_mart_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    extract_dir = write_tables(tmp_path / "in", {SRC1_ORDERS: [make_source_row(1)]})
    output_dir = str(tmp_path / "out")

    def fail_on_fact_publish(merge, original_publish=Merge.publish):
        if merge.table.spec is FACT:
            raise OSError("storage is gone")
        return original_publish(merge)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(Merge, "publish", fail_on_fact_publish)
        run_nightly(spark, extract_dir, output_dir, LATER)
    assert CustomerMart(spark, output_dir).mark() == INITIAL_WATERMARK

    report = run_nightly(spark, extract_dir, output_dir, LATER)
    assert (
        report["load"]["d_customer"]["inserted"],
        report["refresh"]["rows_inserted"],
    ) == (0, 1)
    with pytest.raises(ValueError, match="would never see"):
        run_nightly(spark, extract_dir, output_dir, LATER)


def test_refresh_during_load_does_not_skip_pending_orders(spark, mart, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    Load(warehouse, LATER).run(
        write_tables(tmp_path / "first", {SRC1_ORDERS: [make_source_row(1)]})
    )
    extract_dir = write_tables(
        tmp_path / "second",
        {SRC1_ORDERS: [make_source_row(2, "2024-02-02", customer_id=2)]},
    )

    Load(warehouse, LATEST).merge_dimensions(source_rows(spark, extract_dir))
    assert mart.refresh(Star.read(spark, warehouse.folder)).new_mark == LATER
    Load(warehouse, LATEST).run(extract_dir)
    assert mart.refresh(Star.read(spark, warehouse.folder)).new_mark == LATEST
    assert collect_sorted_rows(mart.read().select("report_period")) == [
        ("2024-01",),
        ("2024-02",),
    ]
