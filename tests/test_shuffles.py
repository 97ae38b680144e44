"""Tests that tables too large to broadcast give the same results as small ones, with minimal shuffling of wide rows."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stallbook import model
from stallbook.analytics import equivalent_sql as analytics_sql
from stallbook.analytics import operations
from stallbook.marts import delta, intake, metrics
from stallbook.marts.customer import MART
from stallbook.marts.equivalent_sql import CUSTOMER_MART
from stallbook.marts.refresh import CustomerMart
from stallbook.operators import constraints, joins, merge
from stallbook.plans import equivalent_sql as plans_sql
from stallbook.plans import load_trials, mart_trials
from stallbook.quality import equivalent_sql as quality_sql
from stallbook.quality import extracts
from stallbook.session import settings
from stallbook.sources import systems
from stallbook.storage.patches import to_patch
from stallbook.storage.scratch import stage
from stallbook.storage.table import Table
from stallbook.streaming import loading, replays
from stallbook.warehouse import facts, keys
from stallbook.warehouse.star import Star
from tests.builders import (
    FIRST_LOAD,
    customer,
    make_order,
    make_source_row,
    make_warehouse_tables,
    write_tables,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows

LATER = datetime(2024, 12, 1, 2)


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.debug.maxToStringFields": "200",
        },
    ):
        yield


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write 3,000 warehouse orders (a third from one customer) and 300 source orders (10 from unknown customers)."""
    dimension_ids = [
        {"customer_id": i % 3 and i, "craftsman_id": i % 500, "product_id": i % 1000}
        for i in range(3000)
    ]
    orders = [
        make_order(i, days=i % 5, **overrides)
        for i, overrides in enumerate(dimension_ids)
    ]
    tables = make_warehouse_tables(
        orders, *(customer(i, load_dttm=LATER) for i in (1, 2))
    )
    tables[model.CUSTOMER].append(customer(9000, load_dttm=datetime(2030, 1, 1)))
    source_orders = [make_source_row(i, days=1, **dimension_ids[i]) for i in range(290)]
    source_orders += [make_source_row(i, customer_id=i) for i in range(5000, 5010)]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        {**tables, model.SRC1_ORDERS: source_orders + source_orders[:5]},
    )


@pytest.fixture
def small_splits(spark):
    """Shrink input splits so that a few thousand orders produce as many tasks as hundreds of millions would."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "24k",
        "spark.sql.files.openCostInBytes": "8k",
    }
    with settings(spark, {**split_conf, "spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def writes(monkeypatch):
    """Capture every DataFrame written to Parquet, including intermediate results."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(df, *columns):
    """Count the planned shuffles whose input includes all of the given columns."""
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", get_query_plan(df))
    return sum(
        all(re.search(rf"\b{name}#", line) for name in columns)
        for line in shuffle_inputs
    )


def has_stored_text_shuffle(df):
    return bool(
        count_shuffles(df, "id", "previous")
        or count_shuffles(df, "id", "customer_address")
    )


def max_shuffle_partitions(df, key):
    """Return the maximum partition count among the planned shuffles on `key`, or 0 if there are none."""
    return max(
        map(
            int,
            re.findall(rf"hashpartitioning\({key}#[^)]* (\d+)\)", get_query_plan(df)),
        ),
        default=0,
    )


def test_deduplication_compares_full_rows_only_for_duplicate_candidates(spark, market):
    source_df = systems.source_rows(spark, market)
    assert "LeftAnti" in get_query_plan(source_df)
    assert collect_sorted_rows(source_df) == collect_sorted_rows(
        systems.read_source_orders(spark, market).drop("source_system").distinct()
    )


@pytest.mark.parametrize("step", [3, 10**7])
def test_id_sets_match_plain_joins_and_avoid_shuffle_when_dense(spark, step):
    edge_cases_df = spark.createDataFrame(
        [(None,), (-(2**63),), (2**63 - 1,)], "id bigint"
    )
    ids_df = stage(spark.range(-3000 * step, 3000 * step, step).union(edge_cases_df))
    df = stage(
        spark.range(-5000, 10000)
        .union(edge_cases_df)
        .withColumn("text", F.expr("string(id)"))
    )
    id_set = joins.IdSet(ids_df)
    expected = collect_sorted_rows(df.join(ids_df, "id", "left_semi"))
    assert (
        collect_sorted_rows(id_set.keep(df))
        == collect_sorted_rows(id_set.flag(df, "found").where("found").drop("found"))
        == expected
    )
    assert collect_sorted_rows(id_set.drop(df)) == collect_sorted_rows(
        df.join(ids_df, "id", "left_anti")
    )
    assert count_shuffles(id_set.drop(df), "text") == (0 if step == 3 else 1)


def test_refresh_detects_changed_customers_without_extra_order_shuffle(
    spark, market, writes
):
    history = delta.stage_order_history(Star.read(spark, market), None, FIRST_LOAD)
    assert sum(count_shuffles(df, "order_status") for df in writes) == 1
    assert (history.orders.count(), history.latest) == (3000, LATER)
    assert collect_sorted_rows(history.delta.select("customer_id")) == [(1,), (2,)]


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_natural_keys_are_shuffled_as_text_only_on_hash_collision(
    spark, market, monkeypatch, hashes_collide
):
    if hashes_collide:
        # Force a hash collision between an unknown customer and an existing one.
        monkeypatch.setattr(
            keys,
            "_key_hash",
            lambda spec: F.xxhash64(F.regexp_replace(spec.key[0], "5000", "1")),
        )
    source_df = stage(systems.source_rows(spark, market))
    resolved_df = keys.resolve_warehouse_ids(
        source_df, Star.read(spark, market).tables
    ).select("order_id", "customer_id")
    assert (
        bool(count_shuffles(resolved_df, "order_id", "customer_email"))
        == hashes_collide
    )
    assert sorted(collect_sorted_rows(resolved_df)) == [
        (i, i % 3 and i) for i in range(290)
    ]


def test_denormalization_shuffles_only_one_dimension_with_orders(spark, market):
    star = Star.read(spark, market)
    expected_df = star[model.FACT].withColumn(
        "craftsman_id", F.expr("nullif(craftsman_id, 7)")
    )
    denormalized_df = load_trials.denormalize_orders(star.with_fact(expected_df))
    assert (
        count_shuffles(denormalized_df, "order_id", "craftsman_name")
        == count_shuffles(denormalized_df, "order_id", "product_name")
        == 0
    )
    for spec in model.DIMENSIONS:
        expected_df = expected_df.join(
            star[spec].drop(model.LOAD_TIME), spec.id_column, "left"
        )
    assert collect_sorted_rows(
        denormalized_df.select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = stage(spark.range(30000))
    keys_df = stage(spark.range(0, 30000, 10))
    candidates_df = joins.prefilter_by_keys(df, keys_df, ["id"])
    assert count_shuffles(candidates_df) == 0
    assert keys_df.subtract(candidates_df).isEmpty()
    assert candidates_df.count() < 6000


def test_large_batch_writes_aggregates_once(spark, market, published):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert (
            replays.replay_mart_refresh(spark, market)
            .agg(F.sum("count_order"))
            .first()[0]
            == 3000
        )
    assert len(published[loading.CUSTOMER_AGGREGATES.name]) == 3


def test_unresolved_rows_are_quarantined_without_widening_joins(spark, market, writes):
    warehouse = load_trials.create_scratch_warehouse(spark, market)
    assert facts.stage_facts(warehouse, market).count() == 290
    assert not any(
        count_shuffles(df, "customer_address")
        for df in writes
        if "source_order_id" in df.columns
    )
    unresolved_df = Table(spark, warehouse.folder, facts.UNRESOLVED).read()
    expected = [(i, f"{i} Market Lane", "customer_id") for i in range(5000, 5010)]
    assert (
        collect_sorted_rows(
            unresolved_df.select("customer_id", "customer_address", "missing_columns")
        )
        == expected
    )


def test_merge_on_read_with_large_patch_does_not_shuffle_base_rows(spark, tmp_path):
    spec = model.TableSpec(
        "notes", {"id": model.BIGINT, "text": model.TEXT}, ("id",), "id"
    )
    table = Table(spark, str(tmp_path), spec)
    table.overwrite(spark.range(-10000, 10000).withColumn("text", F.lit("old")))
    table.patch(
        to_patch(spark.range(-10000, 10000, 5).withColumn("text", F.lit("new")))
    )
    assert table.patches
    assert count_shuffles(table.read(), "text") == 0
    assert sorted(collect_sorted_rows(table.read())) == [
        (i, "old" if i % 5 else "new") for i in range(-10000, 10000)
    ]


def test_large_partitioned_write_does_not_shuffle(spark, market, tmp_path, writes):
    table = Table(spark, str(tmp_path), model.FACT)
    fact_df = Star.read(spark, market)[model.FACT]
    table.overwrite(fact_df)
    assert [count_shuffles(df) for df in writes] == [0]
    assert collect_sorted_rows(table.read(["202401"])) == collect_sorted_rows(fact_df)


def test_sync_reuses_existing_customer_partitioning(spark):
    spec = model.TableSpec(
        "months",
        dict.fromkeys(("id", *MART.key, "money"), model.BIGINT),
        (),
        "id",
        MART.key,
    )
    monthly_df = stage(
        spark.range(3000).selectExpr(
            "id", "id div 3 customer_id", "id % 3 report_period", "1L money"
        )
    )
    source_df = (
        monthly_df.where("id > 0")
        .withColumn("money", F.expr("if(id = 2, 2L, money)"))
        .drop("id")
    )
    changes_df = merge.plan_sync(
        monthly_df.where("id != 1"),
        source_df.repartition("customer_id"),
        spec,
        F.lit(True),
    )
    assert not re.search(
        r"hashpartitioning\([^)]*report_period", get_query_plan(changes_df)
    )
    assert collect_sorted_rows(changes_df.select(*spec.key, "action")) == [
        (0, 0, "delete"),
        (0, 1, "insert"),
        (0, 2, "update"),
    ]


def test_durations_are_preaggregated_only_for_hot_keys(spark, market):
    orders_df = stage(Star.read(spark, market).orders(*metrics.ORDER_COLUMNS))
    orders_df = orders_df.union(orders_df)
    durations_df = metrics.Tallies.of(
        orders_df, "customer_id", "craftsman_id"
    ).durations
    assert collect_sorted_rows(
        durations_df.where("customer_id < 2").groupBy("customer_id").count()
    ) == [(0, 5), (1, 2)]
    expected_df = metrics.compute_monthly_metrics(
        metrics.build_duration_histogram(orders_df, "customer_id"), "customer_id"
    )
    assert collect_sorted_rows(
        metrics.compute_monthly_metrics(durations_df, "customer_id")
    ) == collect_sorted_rows(expected_df)


def test_updated_months_are_filtered_before_join(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        make_warehouse_tables(
            [
                make_order(1),
                make_order(2, load_dttm=LATER),
                make_order(3, customer_id=2),
            ]
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        updated_df = mart_trials.updated_months(spark, data_dir)
        assert "LeftSemi" in get_query_plan(updated_df)
        assert collect_sorted_rows(
            updated_df.select("customer_id", "old_count_order", "count_order")
        ) == [(1, 1, 2)]


def test_revenue_report_does_not_shuffle_per_customer_sums(spark, market):
    report_df = operations.revenue_rollup(spark, market)
    assert count_shuffles(report_df, "customer_id", "sum") == 0
    assert_matches_sql(report_df, analytics_sql.REVENUE_ROLLUP, market)


def test_reconciliation_prefilters_warehouse_orders_before_grouping(spark, market):
    report_df = extracts.reconcile_with_warehouse(spark, market)
    assert "LeftSemi" in get_query_plan(report_df)
    assert_matches_sql(report_df, quality_sql.RECONCILIATION, market)


def test_constraint_check_prefilters_existing_ids_by_batch(spark, writes):
    spec = model.TableSpec(
        "notes",
        {"id": model.BIGINT, "text": model.TEXT},
        ("id", "text"),
        "id",
        ("text",),
    )
    rows = [
        (5, "stored", True),
        (-1, "a", True),
        (-1, "b", True),
        (-2, None, True),
        (None, "c", True),
        (-3, "", False),
    ]
    batch_df = spark.createDataFrame(rows, "id bigint, text string, expected boolean")
    flagged_df = constraints.flag_violations(batch_df, spark.range(10000), spec, "bad")
    assert collect_sorted_rows(
        flagged_df.select("id", "text", "bad")
    ) == collect_sorted_rows(batch_df)
    assert "LeftSemi" in get_query_plan(writes[-1])


def test_batch_report_does_not_shuffle_per_id_sums(spark, market, tmp_path):
    mart = CustomerMart(spark, str(tmp_path))
    mart.rebuild(Star.read(spark, market))
    report_df = intake.try_append_batch(mart, mart.read().where("customer_id = 1"))
    assert count_shuffles(report_df, "id", "sum") == 0
    assert collect_sorted_rows(report_df.drop("customer_money")) == [
        (1, 1, False, 2001, 2001)
    ]


def test_refresh_compares_months_without_shuffling_stored_text(
    spark, market, tmp_path, writes
):
    star = Star.read(spark, market)
    mart = CustomerMart(spark, str(tmp_path))
    mart.refresh(star.loaded_by(FIRST_LOAD))
    customer_updates = {
        "customer_address": F.expr(
            "if(customer_id = 4, customer_address || ' ', customer_address)"
        ),
        model.LOAD_TIME: F.expr("timestamp_ntz '2024-12-01 02:00:00'"),
    }
    merge_result = mart.refresh(
        Star(
            {
                **star.tables,
                model.CUSTOMER: star[model.CUSTOMER].withColumns(customer_updates),
            }
        )
    ).merge
    assert merge_result.counts() == {"inserted": 2, "updated": 1, "deleted": 0}
    assert not any(
        has_stored_text_shuffle(df) for df in writes if "action" in df.columns
    )


@pytest.mark.parametrize(
    "roles", [("customer_id", "craftsman_id"), ("craftsman_id", "customer_id")]
)
def test_favourites_and_monthly_metrics_share_one_shuffle(spark, roles):
    owner_col, partner_col = roles
    orders_df = spark.range(6000).selectExpr(
        f"if(id % 3 = 0, 0, id % 700) as {owner_col}",
        f"xxhash64(id) % 3 as {partner_col}",
        "if(id % 11 = 0, null, make_date(2024, int(id % 9) + 1, 1)) as month",
        "nullif(int(id % 13), 0) as days",
        "array('done', 'created', null)[pmod(hash(id, 1), 3)] as order_status",
        "array('Z', 'a', 'é', '', null, null, null)[pmod(hash(id, 2), 7)] as product_type",
        "cast(nullif(id % 17, 0) / 4 as decimal(15, 2)) as product_price",
    )
    report_df = metrics.build_monthly_report(
        metrics.Tallies.of(orders_df, *roles), *roles, "top_partner"
    )
    assert count_shuffles(report_df, "days", "product_type", partner_col) == 1
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        expected_df = metrics.build_monthly_report(
            metrics.Tallies.of(orders_df, *roles), *roles, "top_partner"
        )
    assert collect_sorted_rows(report_df) == collect_sorted_rows(expected_df)


def test_unique_source_orders_are_not_shuffled_despite_many_duplicates(spark, tmp_path):
    source_orders = [make_source_row(i) for i in range(1500)]
    near_duplicates = [
        make_source_row(i, customer_address="elsewhere") for i in range(400, 600)
    ]
    source_df = systems.source_rows(
        spark,
        write_tables(
            tmp_path,
            {model.SRC1_ORDERS: source_orders + source_orders[:500] + near_duplicates},
        ),
    )
    assert re.search(r"Join condition: .*xxhash64\(order_id", get_query_plan(source_df))
    assert sorted(collect_sorted_rows(source_df.select("order_id"))) == sorted(
        (i,) for i in (*range(1500), *range(400, 600))
    )


def test_large_lookup_is_deduplicated_without_full_shuffle(spark, awkward_dir):
    source_df = systems.SRC2.rows(spark, awkward_dir, keep_repeats=False)
    assert "LeftAnti" in get_query_plan(source_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        expected = collect_sorted_rows(
            systems.SRC2.rows(spark, awkward_dir, keep_repeats=False)
        )
    assert collect_sorted_rows(source_df) == expected


def test_data_dictionary_is_built_without_shuffling_stored_text(spark, market, writes):
    dictionary_df = mart_trials.data_dictionary(spark, market, FIRST_LOAD)
    assert not any(
        has_stored_text_shuffle(df) for df in writes if "action" in df.columns
    )
    assert (
        dict(collect_sorted_rows(dictionary_df.select("column_name", "description")))
        == MART.descriptions
    )
    assert collect_sorted_rows(dictionary_df.select("filled_rows").distinct()) == [
        (2001,)
    ]


def test_inserting_months_does_not_shuffle_stored_text(spark, tmp_path, writes):
    orders = [
        make_order(1),
        make_order(2, load_dttm=LATER),
        make_order(3, customer_id=2, load_dttm=LATER),
    ]
    inserted_df = mart_trials.inserted_months(
        spark, write_tables(tmp_path, make_warehouse_tables(orders))
    )
    assert collect_sorted_rows(
        inserted_df.select("customer_id", "count_order", "new_customer")
    ) == [(2, 1, True)]
    assert not any(
        has_stored_text_shuffle(df) for df in writes if "action" in df.columns
    )


def test_audit_fetches_stored_values_only_for_stale_months(spark, tmp_path):
    orders = [
        make_order(1),
        make_order(2, load_dttm=LATER),
        make_order(3, customer_id=2),
        make_order(4, customer_id=3, load_dttm=LATER),
    ]
    data_dir = write_tables(tmp_path, make_warehouse_tables(orders))
    drift_df = mart_trials.drift_since_mark(spark, data_dir)
    assert "LeftSemi" in get_query_plan(drift_df)
    assert "FullOuter" not in get_query_plan(drift_df)
    assert collect_sorted_rows(drift_df.select("customer_id", "action")) == [
        (1, "update"),
        (3, "insert"),
    ]
    assert_matches_sql(drift_df, plans_sql.DRIFT_SINCE_WATERMARK, data_dir)


@pytest.mark.usefixtures("small_splits")
def test_sort_partition_size_stays_bounded_as_orders_grow(spark):
    def get_max_partition_size(order_count):
        exprs = (
            "date'2024-01-01' month",
            "1 days",
            "'done' order_status",
            "cast(hash(id) as decimal) product_price",
        )
        orders_df = stage(
            spark.range(order_count, numPartitions=1).selectExpr(
                "id customer_id", *exprs
            )
        )
        monthly_df = metrics.compute_monthly_metrics(
            metrics.build_duration_histogram(orders_df, "customer_id"), "customer_id"
        )
        partition_sizes = [
            size
            for _, size in monthly_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == order_count
        return max(partition_sizes)

    assert get_max_partition_size(12000) < 1.5 * get_max_partition_size(3000)


@pytest.mark.usefixtures("small_splits")
def test_refresh_with_more_partitions_produces_same_mart_and_dictionary(
    spark, market, writes, published
):
    dictionary_df = mart_trials.data_dictionary(spark, market, FIRST_LOAD)
    initial_changes_df = next(df for df in writes if "action" in df.columns)
    assert max_shuffle_partitions(initial_changes_df, "customer_id") > 2
    assert count_shuffles(initial_changes_df, "platform_money") == 0
    assert (
        dict(collect_sorted_rows(dictionary_df.select("column_name", "description")))
        == MART.descriptions
    )
    assert_matches_sql(published[MART.name][-1].rows.drop("id"), CUSTOMER_MART, market)


def test_partitioned_insert_limits_rows_per_task_regardless_of_compression(
    spark, tmp_path
):
    column_types = {"id": model.BIGINT, "month": model.BIGINT, "text": model.TEXT}
    table = Table(
        spark,
        str(tmp_path),
        model.TableSpec("notes", column_types, ("id",), "id", partition_by="month"),
    )
    exprs = (
        "bigint(null) id",
        "id % 3 month",
        "repeat('alike', 50) text",
        "'insert' action",
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.files.openCostInBytes": "64k",
    }
    with settings(spark, {**split_conf, "spark.sql.files.minPartitionNum": "1"}):
        merge_result = merge.Merge.prepare(
            table, spark.range(30000, numPartitions=1).selectExpr(*exprs)
        ).publish()
    assert (
        table.read().groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 6000
    )
    assert sorted(collect_sorted_rows(table.read().select("id", "month"))) == [
        (i + 1, i % 3) for i in range(30000)
    ]


def test_inserted_months_flag_new_customers_without_shuffle(spark, tmp_path):
    orders = [make_order(i, customer_id=i) for i in range(1500)]
    orders += [
        make_order(1500 + i, "2024-11-05", customer_id=i, load_dttm=LATER)
        for i in range(1400, 1600)
    ]
    inserted_df = mart_trials.inserted_months(
        spark, write_tables(tmp_path, make_warehouse_tables(orders))
    )
    assert not has_stored_text_shuffle(inserted_df)
    assert sorted(
        collect_sorted_rows(inserted_df.select("customer_id", "new_customer"))
    ) == [(i, i > 1499) for i in range(1400, 1600)]


@pytest.mark.usefixtures("small_splits")
def test_dimension_join_partition_count_scales_with_order_volume(spark, market):
    columns = (*metrics.ORDER_COLUMNS, "customer_name")
    orders_df = Star.read(spark, market).orders(*columns)
    assert (
        max_shuffle_partitions(orders_df, "product_id")
        == max_shuffle_partitions(orders_df, "customer_id")
        > 2
    )
    assert count_shuffles(orders_df, "order_status") == 2
    actual = collect_sorted_rows(orders_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert actual == collect_sorted_rows(Star.read(spark, market).orders(*columns))


def test_audit_stages_new_values_only_for_stale_months(spark, tmp_path, writes):
    orders = [
        make_order(1),
        make_order(2, load_dttm=LATER),
        make_order(3, customer_id=2, load_dttm=LATER),
    ]
    data_dir = write_tables(tmp_path, make_warehouse_tables(orders))
    drift_df = mart_trials.drift_since_mark(spark, data_dir)
    assert collect_sorted_rows(writes[-1].select("action", "customer_address")) == [
        ("insert", None),
        ("update", "1 Market Lane"),
    ]
    assert_matches_sql(drift_df, plans_sql.DRIFT_SINCE_WATERMARK, data_dir)
