"""Deduplicate dimensions by natural key and remap the orders' foreign keys to the surviving rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.rows import differs_from
from stallbook.model import DIMENSIONS, FACT, TableSpec
from stallbook.operators.constraints import find_duplicate_key_rows
from stallbook.operators.joins import skew_join
from stallbook.operators.merge import DELETE, UPDATE, Merge
from stallbook.session import map_concurrently
from stallbook.storage.scratch import stage
from stallbook.warehouse.keys import DIMENSION_IDS
from stallbook.warehouse.load import Warehouse
from stallbook.warehouse.star import Star, sample_hot_keys


def find_dimension_duplicates(star: Star) -> dict[TableSpec, DataFrame]:
    """Return each dimension's rows that duplicate an earlier row's natural key, with that row's id as ``first_id``."""

    def find_duplicates(spec: TableSpec) -> DataFrame:
        duplicates_df = find_duplicate_key_rows(star[spec], spec.key, spec.id_column)
        return stage(duplicates_df.where(F.col(spec.id_column) != F.col("first_id")))

    return map_concurrently(star.spark, DIMENSIONS, find_duplicates)


def remap_foreign_keys(
    fact_df: DataFrame, duplicates: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return all orders with duplicates' ids replaced by the surviving ids, and the original ids in ``previous``."""
    orders_df = fact_df.withColumn("previous", F.struct(*DIMENSION_IDS))
    key_sample = sample_hot_keys(fact_df)
    for spec, duplicates_df in duplicates.items():
        id_mapping_df = duplicates_df.select(spec.id_column, "first_id")
        orders_df = skew_join(
            orders_df,
            id_mapping_df,
            [spec.id_column],
            "left",
            by=["order_id"],
            keys_like=key_sample,
        )
        orders_df = orders_df.withColumn(
            spec.id_column, F.coalesce("first_id", spec.id_column)
        ).drop("first_id")
    return orders_df


def deduplicate_dimensions(warehouse: Warehouse) -> dict[TableSpec, Merge]:
    """Deduplicate each dimension by natural key, keeping the row with the lowest id.

    Orders are never removed or merged. Load times are unchanged, so rebuild the marts afterwards. The fact table is
    published first, so an interrupted repair leaves no orphaned orders and is safe to rerun.
    """
    star = warehouse.star()
    duplicates = find_dimension_duplicates(star)
    remapped_df = remap_foreign_keys(star[FACT], duplicates).where(
        differs_from("previous", DIMENSION_IDS)
    )
    fact_merge = Merge.prepare(
        warehouse.tables[FACT], remapped_df.withColumn("action", F.lit(UPDATE))
    ).publish()

    def delete_duplicates(spec: TableSpec) -> Merge:
        return Merge.prepare(
            warehouse.tables[spec], duplicates[spec].withColumn("action", F.lit(DELETE))
        ).publish()

    return {
        **map_concurrently(warehouse.spark, DIMENSIONS, delete_duplicates),
        FACT: fact_merge,
    }
