"""Source order systems. To add one, declare its tables in ``model`` and register it in ``SYSTEMS``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import model
from stallbook.functions.rows import file_position_hash
from stallbook.model import SOURCE_ROWS, TableSpec
from stallbook.operators.joins import (
    fits_broadcast,
    skew_join,
    union_all,
    deduplicate_wide_rows,
)
from stallbook.storage.table import read_parquet


@dataclass(frozen=True)
class Lookup:
    """A lookup table that enriches a system's orders, with the entity it describes and its join keys."""

    subject: str
    table: TableSpec
    on: tuple[str, ...]


@dataclass(frozen=True)
class SourceSystem:
    """A source system: its orders table and the lookups needed to conform it to the common schema."""

    name: str
    orders: TableSpec
    lookups: tuple[Lookup, ...] = ()

    @property
    def tables(self) -> tuple[TableSpec, ...]:
        return (self.orders, *(lookup.table for lookup in self.lookups))

    def rows(
        self, spark: SparkSession, data_dir: str, *, keep_repeats: bool = True
    ) -> DataFrame:
        """Read the system's orders in the common 19-column schema. Orders with no lookup match are dropped.

        Duplicate lookup rows produce duplicate orders. Callers that don't need duplicates should pass
        ``keep_repeats=False``, which deduplicates the lookups before the join can fan out.
        """
        return self.complete(
            read_parquet(spark, data_dir, self.orders),
            data_dir,
            keep_repeats=keep_repeats,
        )

    def complete(
        self, orders: DataFrame, data_dir: str, *, keep_repeats: bool
    ) -> DataFrame:
        """Join the lookups to the given scan of orders. See ``rows`` for details."""
        enriched_df = orders.withColumn("_position", file_position_hash())
        for lookup in self.lookups:
            lookup_df = read_parquet(orders.sparkSession, data_dir, lookup.table)
            if not keep_repeats:
                lookup_df = (
                    lookup_df.distinct()
                    if fits_broadcast(lookup_df)
                    else deduplicate_wide_rows(lookup_df, lookup_df)
                )
            enriched_df = skew_join(
                enriched_df, lookup_df, lookup.on, by=["_position"], keys_like=orders
            )
        return enriched_df.select(*SOURCE_ROWS.columns)


LISTINGS = Lookup("listing", model.SRC2_PRODUCTS, ("craftsman_id", "product_id"))

SRC1 = SourceSystem("src1", model.SRC1_ORDERS)
SRC2 = SourceSystem("src2", model.SRC2_ORDERS, (LISTINGS,))
SRC3 = SourceSystem(
    "src3",
    model.SRC3_ORDERS,
    (
        Lookup("craftsman", model.SRC3_CRAFTSMEN, ("craftsman_id",)),
        Lookup("customer", model.SRC3_CUSTOMERS, ("customer_id",)),
    ),
)
EXTERNAL = SourceSystem(
    "ext",
    model.EXT_ORDERS,
    (Lookup("customer", model.EXT_CUSTOMERS, ("customer_id",)),),
)
SYSTEMS = (SRC1, SRC2, SRC3, EXTERNAL)


def read_source_orders(
    spark: SparkSession, data_dir: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Union the orders of the given systems, tagged with ``source_system``. The result may contain duplicates."""
    return union_all(
        system.rows(spark, data_dir, keep_repeats=False).withColumn(
            "source_system", F.lit(system.name)
        )
        for system in systems
    )


def source_rows(
    spark: SparkSession, data_dir: str, systems: Sequence[SourceSystem] = SYSTEMS
) -> DataFrame:
    """Return the orders of the given systems, deduplicated on all 19 columns.

    Lookups are deduplicated before the join, so duplicates can only come from orders that match on the columns shared
    by every system's orders table. Only those candidates are shuffled for a full comparison.
    """
    enriched_df = read_source_orders(spark, data_dir, systems).drop("source_system")
    shared_columns = [
        name
        for name in SOURCE_ROWS.columns
        if all(name in system.orders.types for system in systems)
    ]
    orders = union_all(
        read_parquet(spark, data_dir, system.orders).select(*shared_columns)
        for system in systems
    )
    return deduplicate_wide_rows(enriched_df, orders)


def wide_system_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first system's orders, which already use the common schema."""
    return SRC1.rows(spark, data_dir)


def two_table_system_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the second system's orders, joined to every listing with the same craftsman and product."""
    return SRC2.rows(spark, data_dir)


def three_table_system_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the third system's orders, joined to every matching craftsman and customer row."""
    return SRC3.rows(spark, data_dir)


def external_site_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the external site's orders, joined to every matching customer row."""
    return EXTERNAL.rows(spark, data_dir)
