"""Merge-on-read patches: small changes stored alongside a large table and applied at read time.

A patch has the table's schema plus three metadata columns. ``REPLACES`` marks a row that supersedes all earlier rows
with the same key. ``REMOVED`` marks a tombstone, which only identifies a key to delete. ``NUMBER`` is the patch's
increasing sequence number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.model import TableSpec

REPLACES, REMOVED, NUMBER = MARKS = ("_replaces", "_removed", "_patch")


def patch_schema(spec: TableSpec) -> StructType:
    return (
        spec.schema.add(REPLACES, "boolean")
        .add(REMOVED, "boolean")
        .add(NUMBER, "integer")
    )


def to_patch(
    df: DataFrame, replaces: Column | bool = True, removed: Column | bool = False
) -> DataFrame:
    """Add the ``REPLACES`` and ``REMOVED`` flags that ``Table.patch`` expects."""
    return df.withColumns({REPLACES: F.lit(replaces), REMOVED: F.lit(removed)})


def difference(current_df: DataFrame, desired_df: DataFrame) -> DataFrame:
    """Compute the patch that turns ``current_df`` into ``desired_df``. Both must have one row per key."""
    combined_df = to_patch(desired_df).unionByName(to_patch(current_df, removed=True))
    counts_df = combined_df.groupBy(*desired_df.columns, REPLACES).agg(
        F.count("*").alias("_sides"), F.max(REMOVED).alias(REMOVED)
    )
    return counts_df.where("_sides = 1").drop("_sides")


def compact_patches(patches_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Merge several patches into one, dropping rows that a later patch replaces."""
    last_replacing_patch = F.max(
        F.when(F.col(REPLACES), F.col(NUMBER)).otherwise(0)
    ).over(Window.partitionBy(*spec.row_key))
    return (
        patches_df.withColumn("_stands", F.col(NUMBER) >= last_replacing_patch)
        .where("_stands")
        .drop("_stands")
    )


def drop_replaced_rows(
    df: DataFrame, patches_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Drop rows whose key is replaced by a patch, using a null-safe anti join."""
    replaced_keys_df = patches_df.where(REPLACES).select(
        *(F.col(name).alias(f"_{name}") for name in spec.row_key)
    )
    join_conditions = (
        f"{name} {'=' if name in spec.required else '<=>'} _{name}"
        for name in spec.row_key
    )
    return df.join(replaced_keys_df, F.expr(" and ".join(join_conditions)), "left_anti")
