"""Tests for the physical plan properties that jobs need to scale to large, skewed tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stallbook.analytics import favourites, loyalty, operations
from stallbook.marts.delta import get_affected_ids
from stallbook.marts.refresh import build_customer_mart
from stallbook.model import EXT_CUSTOMERS, EXT_ORDERS, FACT
from stallbook.plans.load_trials import fact_upsert, new_product_ids
from stallbook.session import settings
from stallbook.sources.systems import external_site_orders
from stallbook.warehouse.star import Star, flat_orders
from tests.builders import (
    customer,
    make_order,
    make_source_row,
    make_warehouse_tables,
    write_tables,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the physical plan of every Parquet write, including intermediate results."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "job",
    [
        build_customer_mart,
        new_product_ids,
        loyalty.loyalty_tiers,
        loyalty.rfm_scores,
        favourites.control_group,
        operations.craftsman_leaderboard,
    ],
)
def test_ranking_and_numbering_stay_distributed(
    spark, awkward_dir, job, plan_of, written_plans
):
    result_df = job(spark, awkward_dir)
    for plan in (*written_plans, plan_of(result_df)):
        assert not re.search("SinglePartition|Broadcast|Cartesian|EvalPython", plan)


def test_watermark_filter_is_pushed_down_and_fact_is_scanned_once(
    spark, sample_dir, written_plans
):
    star = Star.read(spark, sample_dir)
    # No dimension changed after the second watermark, so the filter can be pushed down to the fact scan too.
    for watermark, expected_filtered_scans in (
        (datetime(2024, 11, 1), 3),
        (datetime(2030, 1, 1), 4),
    ):
        written_plans.clear()
        get_affected_ids(star, watermark)
        scans = [
            line
            for plan in written_plans
            for line in plan.splitlines()
            if re.search("FileScan.*/[df]_", line)
        ]
        assert len(scans) == 4
        assert (
            sum(
                bool(re.search(r"DataFilters: [^\]]*load_dttm#\d+ > 20", scan))
                for scan in scans
            )
            == expected_filtered_scans
        )
        assert not any("_name" in scan for scan in scans)


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_keys_are_detected_once_and_sources_are_joined_once(
    spark, awkward_dir, monkeypatch, written_plans
):
    dataframe_cls = type(spark.range(0))
    sampled_files = []

    def record_and_sample(df, original_sample=dataframe_cls.sample, **kwargs):
        sampled_files.append({path.rpartition("/")[2] for path in df.inputFiles()})
        return original_sample(df, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", record_and_sample)
    flat_orders(spark, awkward_dir)
    assert (sampled_files, written_plans) == ([{"f_order.parquet"}], [])

    fact_upsert(spark, awkward_dir)
    assert not any("src1_orders_wide.parquet" in files for files in sampled_files)
    assert sum("src1_orders_wide" in plan for plan in written_plans) == 1


def test_foreign_key_checks_against_large_dimensions_do_not_shuffle_orders(
    spark, tmp_path, plan_of
):
    orders = [
        make_order(i, customer_id=i, craftsman_id=i, product_id=i) for i in range(3000)
    ]
    tables = make_warehouse_tables(orders)
    tables[FACT].append(make_order(-1, customer_id=-1, craftsman_id=-1, product_id=-1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        valid_df = Star.read(spark, write_tables(tmp_path, tables)).orders("order_id")
        assert "Exchange hashpartitioning" not in plan_of(valid_df)
        assert valid_df.count() == 3000


@pytest.mark.usefixtures("no_broadcasts", "many_tasks")
def test_duplicate_source_rows_are_distributed_across_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {EXT_ORDERS: [make_source_row(1)] * 3000, EXT_CUSTOMERS: [customer(1)]},
    )
    orders_df = external_site_orders(spark, data_dir).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        row["count"] for row in orders_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 1000
