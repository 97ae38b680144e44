"""Deduplicate source rows by natural key and resolve their warehouse ids (surrogate keys)."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.rows import all_not_null
from stallbook.model import CRAFTSMAN, CUSTOMER, DIMENSIONS, FACT, PRODUCT, TableSpec
from stallbook.operators.joins import KeySample, skew_join
from stallbook.operators.winners import max_per_key
from stallbook.session import map_concurrently
from stallbook.storage.scratch import stage_and_measure

DIMENSION_IDS = tuple(spec.id_column for spec in DIMENSIONS)


def get_precedence_columns(spec: TableSpec) -> tuple[str, ...]:
    """Return the columns that rank source rows sharing a key. The warehouse keeps the row with the greatest values.

    Sources have no update timestamp, so the most recent order takes precedence for a customer, craftsman or
    product, and the latest completion date for an order. The remaining columns are only tie-breakers.
    """
    return spec.attributes if spec is FACT else ("order_created_date", *spec.attributes)


def deduplicate_by_natural_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the key and attributes of the highest-precedence row for each non-null natural key of ``spec``."""
    deduplicated_df = max_per_key(
        rows.where(all_not_null(spec.key)), spec.key, get_precedence_columns(spec)
    )
    return deduplicated_df.select(*spec.key, *spec.attributes)


def build_id_lookup(dimension_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Map each non-null natural key to its id, taking the lowest id if the key is duplicated."""
    valid_df = dimension_df.where(all_not_null(spec.key))
    return valid_df.groupBy(*spec.key).agg(F.min(spec.id_column).alias(spec.id_column))


def resolve_warehouse_ids(
    rows: DataFrame,
    dimensions: Mapping[TableSpec, DataFrame],
    how: str = "inner",
    *,
    all_known: bool = False,
) -> DataFrame:
    """Replace each row's three source ids with warehouse ids, looked up by natural key.

    The joins never fan out. Unmatched rows are dropped, or get a null id if ``how`` is ``left``.

    Each join uses a hash of the natural key if a check finds no hash collisions, and otherwise falls back to the
    full key. ``rows`` is scanned several times. Set ``all_known`` to skip some scans when every key in ``rows`` is
    guaranteed to exist in the dimensions.
    """
    hashed_lookups = map_concurrently(
        rows.sparkSession,
        DIMENSIONS,
        lambda spec: _build_hashed_id_lookup(
            dimensions[spec], spec, None if all_known else rows
        ),
    )
    hash_columns = {_hash_column_name(spec): _key_hash(spec) for spec in DIMENSIONS}
    join_keys = {
        spec: spec.key if lookup_df is None else [_hash_column_name(spec)]
        for spec, lookup_df in hashed_lookups.items()
    }
    resolved_df = rows.withColumns(
        {"_row": F.hash(*rows.columns), **hash_columns}
    ).drop(*DIMENSION_IDS)
    key_sample = KeySample(resolved_df, join_keys.values())
    # Join products first so their long descriptions can be pruned from the other two shuffles.
    for spec in (PRODUCT, CRAFTSMAN, CUSTOMER):
        lookup_df = (
            build_id_lookup(dimensions[spec], spec)
            if hashed_lookups[spec] is None
            else hashed_lookups[spec]
        )
        resolved_df = skew_join(
            resolved_df,
            lookup_df,
            join_keys[spec],
            how,
            by=["_row"],
            keys_like=key_sample,
        )
    return resolved_df.drop("_row", *hash_columns)


def _hash_column_name(spec: TableSpec) -> str:
    return f"_{spec.entity}_hash"


def _key_hash(spec: TableSpec) -> Column:
    return F.when(all_not_null(spec.key), F.xxhash64(*spec.key))


def _build_hashed_id_lookup(
    dimension_df: DataFrame, spec: TableSpec, source_df: DataFrame | None
) -> DataFrame | None:
    """Return ``build_id_lookup`` keyed by hash, or ``None`` on any hash collision across dimension and source keys."""
    keys_df = dimension_df.select(*spec.key, spec.id_column)
    id_column = spec.id_column
    if source_df is not None:
        keys_df = keys_df.unionByName(
            source_df.select(*spec.key), allowMissingColumns=True
        )
    grouped_by_hash = build_id_lookup(keys_df, spec).groupBy(
        _key_hash(spec).alias(_hash_column_name(spec))
    )
    lookup_df, metrics = stage_and_measure(
        grouped_by_hash.agg(
            F.min(id_column).alias(id_column), F.count("*").alias("keys")
        ),
        most=F.max("keys"),
    )
    return (
        None
        if (metrics["most"] or 0) > 1
        else lookup_df.where(F.isnotnull(id_column)).drop("keys")
    )
