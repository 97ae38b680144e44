"""Report extract rows that the load would silently drop or merge, and reconcile the extracts with the warehouse."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import month_start, format_period
from stallbook.functions.measures import total_amount
from stallbook.functions.rows import all_not_null, file_position_hash, nullify_except
from stallbook.model import (
    BIGINT,
    DATE,
    DIMENSIONS,
    FACT,
    ORDER_KEY,
    PRICE,
    PRODUCT,
    TableSpec,
)
from stallbook.operators.joins import (
    flag_orphans,
    prefilter_by_keys,
    skew_join,
    union_all,
)
from stallbook.operators.winners import max_per_key
from stallbook.session import run_concurrently
from stallbook.sources.staging import filter_accepted_rows
from stallbook.sources.systems import (
    SYSTEMS,
    SourceSystem,
    read_source_orders,
    source_rows,
)
from stallbook.storage.scratch import stage
from stallbook.storage.table import read_parquet
from stallbook.warehouse.keys import get_precedence_columns, resolve_warehouse_ids
from stallbook.warehouse.repair import find_dimension_duplicates, remap_foreign_keys
from stallbook.warehouse.star import Star


def orphaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source orders that reference a listing, craftsman or customer missing from their system's extracts."""
    return union_all(
        _find_orphaned_orders(spark, data_dir, system)
        for system in SYSTEMS
        if system.lookups
    )


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers, craftsmen and products with conflicting source attributes, and the value the load keeps."""
    dimension_rows = source_rows(spark, data_dir).select(
        "order_created_date", F.inline(F.array(*map(_to_dimension_struct, DIMENSIONS)))
    )
    key = ["entity", "key_name", "key_detail", "key_price"]
    versions = (
        dimension_rows.where("whole_key")
        .groupBy(*key, "value", "birthday")
        .agg(F.count("*").alias("rows"), F.max("order_created_date").alias("last_seen"))
    )
    key_stats = versions.groupBy(*key).agg(
        F.count("*").alias("versions"),
        F.sum("rows").alias("source_rows"),
        F.max(F.struct("last_seen", "value"))["value"].alias("kept_value"),
    )
    return key_stats.where("versions > 1")


def order_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order keys with multiple source rows that deduplicate to one fact row, and the state the load keeps."""
    state = F.struct(*get_precedence_columns(FACT))
    rows = filter_accepted_rows(read_source_orders(spark, data_dir)).drop(
        "source_system"
    )
    # Most keys are unique. Filter them out by hash before the expensive aggregation on string columns.
    rows = rows.withColumn("key_hash", F.xxhash64(*ORDER_KEY))
    duplicate_hashes = stage(
        rows.groupBy("key_hash").count().where("count > 1").select("key_hash")
    )
    candidates = skew_join(
        rows.distinct(),
        duplicate_hashes,
        ["key_hash"],
        "left_semi",
        by=["order_id"],
        keys_like=rows,
    )
    candidates = candidates.select(*ORDER_KEY, "order_id", state.alias("state"))
    # An order has few states. Collecting them avoids a second distinct count, which would triple the shuffle.
    key_stats = candidates.groupBy(*ORDER_KEY).agg(
        F.count("*").alias("source_rows"),
        F.count_distinct("order_id").alias("order_ids"),
        F.collect_set("state").alias("states"),
    )
    latest_state = F.array_max("states")
    return key_stats.where("source_rows > 1").withColumns(
        {
            "states": F.size("states").cast(BIGINT),
            "kept_completion_date": latest_state["order_completion_date"],
            "kept_status": latest_state["order_status"],
        }
    )


def system_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers, craftsmen, products and orders shared by each pair of source systems."""
    entity_keys = {spec.entity: spec.key for spec in DIMENSIONS} | {
        FACT.entity: ORDER_KEY
    }
    systems = sorted(system.name for system in SYSTEMS)
    key_structs = [
        F.struct(
            F.lit(entity).alias("entity"),
            all_not_null(key).alias("whole_key"),
            *nullify_except(key, ORDER_KEY),
        )
        for entity, key in entity_keys.items()
    ]
    presence = (
        read_source_orders(spark, data_dir)
        .select("source_system", F.inline(F.array(*key_structs)))
        .where("whole_key")
        .groupBy("entity", *ORDER_KEY)
        .agg(
            *(F.bool_or(F.col("source_system") == name).alias(name) for name in systems)
        )
    )
    presence_counts = presence.groupBy("entity", *systems).count()

    def count_keys_in(entity: str, *system_names: str) -> Column:
        in_all_systems = F.least(F.col("entity") == entity, *system_names)
        return F.coalesce(F.sum(F.when(in_all_systems, F.col("count"))), F.lit(0))

    pairs = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.lit(system_a).alias("system_a"),
            F.lit(system_b).alias("system_b"),
            count_keys_in(entity, system_a).alias("keys_a"),
            count_keys_in(entity, system_b).alias("keys_b"),
            count_keys_in(entity, system_a, system_b).alias("shared_keys"),
        )
        for entity in entity_keys
        for system_a, system_b in combinations(systems, 2)
    ]
    report = presence_counts.agg(F.array(*pairs).alias("pairs")).select(
        F.inline("pairs")
    )
    return report.withColumn(
        "jaccard", F.expr("try_divide(shared_keys, keys_a + keys_b - shared_keys)")
    )


def reconcile_with_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source orders per system and month that are missing from, differ from or match the warehouse.

    Orders are compared by natural key. Both sides are mapped to the lowest surrogate id of each key, which
    avoids joining names and descriptions onto the fact table.
    """
    star = Star.read(spark, data_dir)
    rows = filter_accepted_rows(read_source_orders(spark, data_dir))
    latest = max_per_key(
        rows, ["source_system", *ORDER_KEY], get_precedence_columns(FACT)
    )
    source_orders, duplicates = run_concurrently(
        spark, lambda: stage(latest), lambda: find_dimension_duplicates(star)
    )
    resolved = stage(
        resolve_warehouse_ids(source_orders, star.tables, "left").select(
            "source_system",
            *FACT.key,
            *FACT.attributes,
            "product_price",
            F.hash(*ORDER_KEY).alias("row"),
        )
    )
    state = F.struct(*FACT.attributes)
    warehouse_orders = prefilter_by_keys(
        remap_foreign_keys(star[FACT], duplicates), resolved, FACT.key
    )
    warehouse_orders = warehouse_orders.groupBy(*FACT.key).agg(
        F.collect_set(state).alias("states")
    )
    is_missing = F.isnull("states")
    state_matches = F.array_contains("states", state)
    return (
        skew_join(resolved, warehouse_orders, FACT.key, "left", by=["row"])
        .groupBy("source_system", month_start("order_created_date").alias("month"))
        .agg(
            format_period("month").alias("report_period"),
            F.count("*").alias("source_orders"),
            F.count_if(is_missing).alias("missing_orders"),
            F.count_if(~state_matches).alias("differing_orders"),
            F.count_if(state_matches).alias("agreeing_orders"),
            total_amount(F.when(is_missing, F.col("product_price"))).alias(
                "missing_money"
            ),
        )
        .drop("month")
    )


def _find_orphaned_orders(
    spark: SparkSession, data_dir: str, system: SourceSystem
) -> DataFrame:
    orders = read_parquet(spark, data_dir, system.orders)
    rows = orders.withColumn("_position", file_position_hash())
    for lookup in system.lookups:
        lookup_keys = (
            read_parquet(spark, data_dir, lookup.table).select(*lookup.on).distinct()
        )
        rows = flag_orphans(
            rows,
            lookup_keys,
            f"no_{lookup.subject}",
            by=["_position"],
            keys_from=orders,
        )
    return rows.select(
        F.lit(system.name).alias("source_system"),
        "order_id",
        "order_created_date",
        "craftsman_id",
        "product_id",
        "customer_id",
        _missing_lookup_label([lookup.subject for lookup in system.lookups]).alias(
            "missing"
        ),
    ).where("missing is not null")


def _missing_lookup_label(entities: Sequence[str]) -> Column:
    missing = F.array_compact(
        F.array(*(F.when(F.col(f"no_{entity}"), entity) for entity in entities))
    )
    return F.when(F.size(missing) > 1, "both").otherwise(F.get(missing, 0))


def _to_dimension_struct(spec: TableSpec) -> Column:
    """Project one dimension's source columns into a struct with a schema common to all three dimensions."""
    is_product = spec is PRODUCT
    return F.struct(
        F.lit(spec.entity).alias("entity"),
        all_not_null(spec.key).alias("whole_key"),
        F.col(spec.key[0]).alias("key_name"),
        F.col(spec.key[1]).alias("key_detail"),
        (F.col("product_price") if is_product else F.lit(None).cast(PRICE)).alias(
            "key_price"
        ),
        F.col(spec.attributes[0]).alias("value"),
        (
            F.lit(None).cast(DATE) if is_product else F.col(f"{spec.entity}_birthday")
        ).alias("birthday"),
    )
