"""Dry runs of the warehouse load, for previewing its changes before running it in production.

Each takes a directory containing the extracts and the warehouse as plain Parquet, runs the real load or one of
its steps against scratch storage, and returns what was written. The input directory is never modified.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import defaults
from stallbook.functions.dates import timestamp_literal
from stallbook.functions.rows import all_not_null, columns_differing_from
from stallbook.model import (
    CRAFTSMAN,
    CUSTOMER,
    FACT,
    LOAD_TIME,
    ORDER_KEY,
    PRODUCT,
    WAREHOUSE_TABLES,
    TableSpec,
)
from stallbook.operators.joins import IdSet, fits_broadcast, skew_join, union_all
from stallbook.operators.merge import INSERT, KEEP, UPDATE, Merge
from stallbook.operators.numbering import add_row_numbers
from stallbook.session import run_concurrently
from stallbook.sources.staging import rejected, stage_sources
from stallbook.sources.systems import EXTERNAL, read_source_orders
from stallbook.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    stage,
    stage_and_measure,
)
from stallbook.warehouse.facts import stage_facts
from stallbook.warehouse.keys import DIMENSION_IDS
from stallbook.warehouse.load import Load, Warehouse
from stallbook.warehouse.repair import deduplicate_dimensions
from stallbook.warehouse.star import Star, sample_hot_keys, read_table

_ATTRIBUTES = (
    *CUSTOMER.attributes,
    *CRAFTSMAN.attributes,
    *PRODUCT.attributes,
    *FACT.attributes,
)
_LISTING_ID_COLUMNS = ("product_id", "craftsman_id")

_trial_load = partial(Load, rehearsal=True)


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in scratch storage, seeded from the one in ``data_dir``."""
    return Warehouse(spark, create_scratch_folder(spark), seed_dir=data_dir)


def denormalize_orders(
    star: Star, told_apart_by: Sequence[str] = ("order_id",)
) -> DataFrame:
    """Join every fact row to its dimension attributes, which are null for orphaned foreign keys.

    Each shuffle includes the string columns added by earlier joins. Broadcast dimensions are therefore joined last,
    and large craftsman and product tables are pre-joined if the same pairs recur across orders.
    """
    orders_df = star[FACT]
    hot_keys = sample_hot_keys(star[FACT])
    specs = sorted(
        (CUSTOMER, CRAFTSMAN, PRODUCT),
        key=lambda spec: fits_broadcast(star[spec].drop(LOAD_TIME)),
    )
    listings_df = _denormalize_listings(star)
    for spec in specs if listings_df is None else [CUSTOMER]:
        dimension_df = star[spec].drop(LOAD_TIME)
        orders_df = skew_join(
            orders_df,
            dimension_df,
            [spec.id_column],
            "left",
            by=told_apart_by,
            keys_like=hot_keys,
        )
    if listings_df is None:
        return orders_df
    join_key = _null_safe_listing_key()
    salt_cols = [name for name in told_apart_by if name not in _LISTING_ID_COLUMNS]
    orders_df = orders_df.withColumns(join_key).drop(*_LISTING_ID_COLUMNS)
    return skew_join(
        orders_df,
        listings_df.withColumns(join_key),
        list(join_key),
        by=salt_cols,
        keys_like=star[FACT].withColumns(join_key),
    )


def prior_id(spec: TableSpec, max_existing_id: int) -> Column:
    """Return the row's id if the row existed before the load, otherwise null."""
    return F.when(
        F.col(spec.id_column) <= max_existing_id, F.col(spec.id_column)
    ).alias("prior_id")


def full_load(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Load all four source systems into the existing warehouse and return all orders, denormalized."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    with scratch_scope():
        max_existing_id = (
            _trial_load(warehouse, run_time).run(data_dir).merges[FACT].last_old_id
        )
    return denormalize_orders(warehouse.star()).select(
        "order_id", prior_id(FACT, max_existing_id), *ORDER_KEY, *_ATTRIBUTES, LOAD_TIME
    )


def first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Load all four source systems into an empty warehouse, validate its keys, and return every order with its ids."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    with scratch_scope():
        _trial_load(warehouse, run_time).run(data_dir)
    warehouse.check_keys()
    return denormalize_orders(warehouse.star()).select(
        "order_id",
        "customer_id",
        "craftsman_id",
        "product_id",
        *ORDER_KEY,
        *_ATTRIBUTES,
        LOAD_TIME,
    )


def interrupted_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = defaults.RUN_TIME,
    rerun_time: datetime = defaults.RERUN_TIME,
) -> DataFrame:
    """Simulate failure recovery: interrupt a load before the fact merge, restart it, then rerun it.

    Returns control counts per table, all read from storage. The rerun must not add rows or change ids.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    initial_state = warehouse.star()
    with scratch_scope():
        _trial_load(warehouse, run_time).merge_dimensions(
            stage_sources(spark, data_dir, warehouse.folder)
        )

    def reopen_warehouse() -> Warehouse:
        return Warehouse(spark, warehouse.folder, seed_dir=data_dir)

    states = [initial_state, reopen_warehouse().star()]
    for load_time in (run_time, rerun_time):
        with scratch_scope():
            _trial_load(reopen_warehouse(), load_time).run(data_dir)
        states.append(reopen_warehouse().star())
    return union_all(
        _compute_recovery_counts(spec, [star[spec] for star in states], rerun_time)
        for spec in WAREHOUSE_TABLES
    )


def changes_only_load(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Load the sources, updating only rows whose values differ, and return those rows' ids and changed columns."""
    load_result = _trial_load(
        create_scratch_warehouse(spark, data_dir), run_time, only_changed=True
    ).run(data_dir)
    return union_all(
        merge.rows(UPDATE).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.id_column).alias("row_id"),
            columns_differing_from("previous", sorted(spec.attributes)).alias(
                "changed_columns"
            ),
            F.col(f"previous.{LOAD_TIME}").alias("old_load_dttm"),
        )
        for spec, merge in load_result.merges.items()
    )


def external_site_load(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Load only the external site's history and return its orders with flags for newly inserted records."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    merges = _trial_load(warehouse, run_time).run(data_dir, [EXTERNAL]).merges
    # Existing orders that share a key all received the same update, so deduplicate them.
    orders_df = (
        merges[FACT].changes.select(*FACT.key, *FACT.attributes, "action").distinct()
    )
    return denormalize_orders(
        warehouse.star().with_fact(orders_df), told_apart_by=FACT.key
    ).select(
        *ORDER_KEY,
        *FACT.attributes,
        *(
            (F.col(spec.id_column) > merges[spec].last_old_id).alias(
                f"new_{spec.entity}"
            )
            for spec in (CUSTOMER, CRAFTSMAN, PRODUCT)
        ),
        (F.col("action") == INSERT).alias("new_order"),
    )


def customer_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Merge the sources' customers on name and email, and return the dimension with what became of each row."""
    return _run_dimension_upsert(spark, data_dir, CUSTOMER, run_time)


def craftsman_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Merge the sources' craftsmen on name and email, and return the dimension with what became of each row."""
    return _run_dimension_upsert(spark, data_dir, CRAFTSMAN, run_time)


def product_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Upsert source products on name, description and price; return the dimension with each row's merge action."""
    return _run_dimension_upsert(spark, data_dir, PRODUCT, run_time)


def resolved_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage source rows with surrogate keys from the existing dimensions. Unresolved rows are written separately."""
    return stage_facts(
        create_scratch_warehouse(spark, data_dir), data_dir, DIMENSION_IDS
    )


def fact_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Upsert dated orders that match the existing dimensions; return the fact table with each row's merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    return _read_with_merge_actions(
        _trial_load(warehouse, run_time).merge_orders(stage_facts(warehouse, data_dir))
    )


def new_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids the next load assigns to new products: consecutive, in key order and stable across retries."""
    existing_df = read_table(spark, data_dir, PRODUCT)
    source_keys_df = (
        read_source_orders(spark, data_dir)
        .where(all_not_null(PRODUCT.key))
        .select(*PRODUCT.key)
        .distinct()
    )
    new_keys_df = stage(
        source_keys_df.join(
            existing_df.select(*PRODUCT.key).distinct(), list(PRODUCT.key), "left_anti"
        )
    )
    max_existing_id = existing_df.agg(F.max("product_id")).first()[0] or 0
    return add_row_numbers(
        new_keys_df, PRODUCT.key, "product_id", max_existing_id
    ).select("product_id", *PRODUCT.key)


def double_insert_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dimensions and return the orders whose foreign keys were remapped, with their old ids."""
    foreign_keys = [name for name in FACT.key if name in DIMENSION_IDS]
    remapped_df = deduplicate_dimensions(create_scratch_warehouse(spark, data_dir))[
        FACT
    ].changes
    return remapped_df.select(
        "order_id",
        *foreign_keys,
        *(F.col(f"previous.{name}").alias(f"old_{name}") for name in foreign_keys),
    )


def _denormalize_listings(star: Star) -> DataFrame | None:
    """Join the orders' distinct product-craftsman pairs to both dimensions; return ``None`` if that saves no work."""
    dimensions = {
        spec.id_column: star[spec].drop(LOAD_TIME) for spec in (CRAFTSMAN, PRODUCT)
    }
    if any(map(fits_broadcast, dimensions.values())):
        return None
    pairs_df, metrics = stage_and_measure(
        star[FACT].groupBy(*_LISTING_ID_COLUMNS).count(), orders_each=F.avg("count")
    )
    if (metrics["orders_each"] or 0) < 2:
        return None
    listings_df = pairs_df.drop("count")
    for id_col, dimension_df in dimensions.items():
        listings_df = skew_join(
            listings_df,
            dimension_df,
            [id_col],
            "left",
            by=_LISTING_ID_COLUMNS,
            keys_like=pairs_df,
        )
    return listings_df


def _null_safe_listing_key() -> dict[str, Column]:
    """Build a null-safe join key from a listing's product and craftsman ids."""
    coalesced_ids = {
        f"_{name}": F.coalesce(name, F.lit(0)) for name in _LISTING_ID_COLUMNS
    }
    return coalesced_ids | {
        f"_no_{name}": F.isnull(name) for name in _LISTING_ID_COLUMNS
    }


def _run_dimension_upsert(
    spark: SparkSession, data_dir: str, spec: TableSpec, run_time: datetime
) -> DataFrame:
    load = _trial_load(create_scratch_warehouse(spark, data_dir), run_time)
    # Skip staging the source rows: a single dimension reads few columns and ignores duplicates.
    source_df = read_source_orders(spark, data_dir).drop("source_system")
    merges, _ = run_concurrently(
        spark,
        lambda: load.merge_dimensions(source_df, [spec]),
        lambda: load.quarantine(rejected(source_df, spec.key).distinct()),
    )
    return _read_with_merge_actions(merges[spec])


def _read_with_merge_actions(merge: Merge) -> DataFrame:
    """Read the merged table from storage and add each row's ``action`` and ``prior_id``."""
    spec = merge.table.spec
    flagged_df = IdSet(merge.rows(UPDATE).select(spec.id_column)).flag(
        merge.table.read(), "updated"
    )
    action = (
        F.when(F.col(spec.id_column) > merge.last_old_id, INSERT)
        .when(F.col("updated"), UPDATE)
        .otherwise(KEEP)
    )
    return flagged_df.select(
        *spec.columns, action.alias("action"), prior_id(spec, merge.last_old_id)
    )


def _compute_recovery_counts(
    spec: TableSpec, states: Sequence[DataFrame], rerun_time: datetime
) -> DataFrame:
    """Compare a table's snapshots before the load, at the interruption, after the restart and after the rerun."""
    state_names = ("before", "stop", "restart", "rerun")
    has_rerun_timestamp = (F.col(LOAD_TIME) == timestamp_literal(rerun_time)).alias(
        "stamped"
    )
    snapshots_df = union_all(
        state_df.select(
            spec.id_column,
            F.xxhash64(*spec.key).alias("key"),
            has_rerun_timestamp,
            F.lit(name).alias("state"),
        )
        for name, state_df in zip(state_names, states, strict=True)
    )
    # No task reads an id twice, so partial aggregation before the shuffle would only widen the rows.
    id_counts_df = (
        snapshots_df.repartition(spec.id_column)
        .groupBy(spec.id_column)
        .agg(
            *(F.count_if(F.col("state") == name).alias(name) for name in state_names),
            F.count_if((F.col("state") == "rerun") & F.col("stamped")).alias(
                "restamped"
            ),
            (F.min("key") != F.max("key")).alias("names_another_key"),
        )
    )
    id_changed = (F.col("before") + F.col("stop") > 0) & (
        (F.col("rerun") == 0) | F.col("names_another_key")
    )

    def sum_or_zero(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return id_counts_df.agg(
        F.lit(spec.name).alias("table_name"),
        sum_or_zero("before").alias("rows_before"),
        sum_or_zero("restart").alias("rows_after_restart"),
        sum_or_zero("rerun").alias("rows_after_rerun"),
        F.count_if(F.col("rerun") > 0).alias("distinct_ids"),
        sum_or_zero("restamped").alias("rows_restamped"),
        F.count_if(id_changed).alias("ids_changed"),
    )
