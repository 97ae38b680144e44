"""Read access to the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal, month_start, format_period
from stallbook.model import (
    CUSTOMER,
    DIMENSIONS,
    FACT,
    LOAD_TIME,
    WAREHOUSE_TABLES,
    TableSpec,
)
from stallbook.operators.joins import (
    IdSet,
    KeySample,
    fits_broadcast,
    materialize_unless_small,
    estimate_sort_partitions,
    skew_join,
    union_all,
    drop_orphans,
)
from stallbook.storage.scratch import stage
from stallbook.storage.table import Table
from stallbook.warehouse.runs import get_last_finished_load


def load_time_of(spec: TableSpec) -> str:
    """Return the name of a table's load time column in ``Star.orders``, e.g. ``customer_load_dttm``."""
    return f"{spec.entity}_{LOAD_TIME}"


@dataclass(frozen=True)
class Star:
    """The order fact table and its three dimensions as DataFrames: ``star[FACT]``, ``star[CUSTOMER]``, etc.

    If ``complete_until`` is set, rows with a later load time belong to an unfinished load.
    """

    tables: Mapping[TableSpec, DataFrame]
    complete_until: datetime | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Star:
        """Read the four tables from a folder written by the load job or containing plain Parquet."""
        # Read the watermark first, so the tables are guaranteed to include at least that load.
        complete_until = get_last_finished_load(spark, folder)
        return cls(
            {spec: read_table(spark, folder, spec) for spec in WAREHOUSE_TABLES},
            complete_until,
        )

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        return self.tables[spec]

    @property
    def spark(self) -> SparkSession:
        return self[FACT].sparkSession

    def with_fact(self, fact_df: DataFrame) -> Star:
        """Return a copy with the given fact table and the same dimensions."""
        return replace(self, tables={**self.tables, FACT: fact_df})

    def where(self, condition: Column) -> Star:
        """Filter the fact table by the condition."""
        return self.with_fact(self[FACT].where(condition))

    def dated(self) -> Star:
        """Filter to orders with a non-null creation date."""
        return self.where(F.isnotnull("order_created_date"))

    def created_before(self, day: date) -> Star:
        return self.where(F.col("order_created_date") < day)

    def loaded_before(self, cutoff: datetime) -> Star:
        """Filter all four tables to rows last written before ``cutoff``."""
        return self._loaded(F.col(LOAD_TIME) < timestamp_literal(cutoff))

    def loaded_by(self, cutoff: datetime) -> Star:
        """Filter all four tables to rows last written at or before ``cutoff``."""
        return self._loaded(F.col(LOAD_TIME) <= timestamp_literal(cutoff))

    def last_load_time(self) -> datetime | None:
        """Return the latest load time across the four tables, or ``None`` if all are empty."""
        return (
            union_all(df.select(LOAD_TIME) for df in self.tables.values())
            .agg(F.max(LOAD_TIME))
            .first()[0]
        )

    def orders(self, *columns: str, of: DataFrame | None = None) -> DataFrame:
        """Return the requested columns for every order whose customer, craftsman and product all exist.

        In addition to the columns of the four tables, callers can request ``month`` (first day of the creation
        month), ``days`` (from creation to completion), each table's ``load_time_of`` column and their maximum,
        ``last_load_dttm``. A dimension with no requested columns is only used to check that the id exists.
        ``of`` is a single-column DataFrame of distinct customer or craftsman ids used to pre-filter the orders.
        """
        fact_df = self[FACT]
        required_columns = set(columns)
        derived_columns = {
            "month": month_start("order_created_date"),
            "days": F.datediff("order_completion_date", "order_created_date"),
        }
        if "last_load_dttm" in required_columns:
            load_time_columns = [load_time_of(spec) for spec in WAREHOUSE_TABLES]
            required_columns.update(load_time_columns)
            derived_columns["last_load_dttm"] = F.greatest(*load_time_columns)

        lookups = {}
        for spec in DIMENSIONS:
            dim_df = self[spec].withColumnRenamed(LOAD_TIME, load_time_of(spec))
            dim_columns = [
                name
                for name in dim_df.columns
                if name in required_columns and name != spec.id_column
            ]
            lookups[spec] = dim_df.select(spec.id_column, *dim_columns)

        orders_df = fact_df.withColumnRenamed(LOAD_TIME, load_time_of(FACT))
        if of is not None:
            (filter_spec,) = (
                spec for spec in DIMENSIONS if [spec.id_column] == of.columns
            )
            filtered_dim_df = materialize_unless_small(
                lookups.pop(filter_spec).join(of, of.columns, "left_semi")
            )
            if (
                filtered_dim_df.columns == of.columns
                and (filter_ids := IdSet(filtered_dim_df)).is_small
            ):
                orders_df = fact_df = filter_ids.keep(orders_df)
            else:
                orders_df = skew_join(
                    orders_df, filtered_dim_df, of.columns, by=["order_id"]
                )
                if not all(map(fits_broadcast, lookups.values())):
                    # Preparing a shuffle join takes an extra pass, which should scan only the filtered orders.
                    orders_df = fact_df = stage(orders_df)
        hot_keys = sample_hot_keys(fact_df, estimate_sort_partitions(fact_df))
        for spec, lookup_df in lookups.items():
            if len(lookup_df.columns) > 1:
                orders_df = skew_join(
                    orders_df,
                    lookup_df,
                    [spec.id_column],
                    by=["order_id"],
                    keys_like=hot_keys,
                )
            elif (dim_ids := IdSet(lookup_df)).is_small:
                orders_df = dim_ids.keep(orders_df)
            else:
                orders_df = drop_orphans(
                    orders_df, lookup_df, by=["order_id"], keys_from=fact_df
                )
        return orders_df.withColumns(derived_columns).select(*columns)

    def shared_orders(self, *columns: str, of: DataFrame | None = None) -> DataFrame:
        """``orders`` for a caller that reads them more than once.

        They are written down if the joins need a shuffle. If not, scanning the fact again is cheaper.
        """
        orders_df = self.orders(*columns, of=of)
        return orders_df if self.has_small_dimensions() else stage(orders_df)

    def has_small_dimensions(self) -> bool:
        """Return whether all three dimensions can be broadcast, avoiding a shuffle of the fact table."""
        return all(fits_broadcast(self[spec]) for spec in DIMENSIONS)

    def _loaded(self, visible: Column) -> Star:
        return replace(
            self, tables={spec: df.where(visible) for spec, df in self.tables.items()}
        )


def sample_hot_keys(fact_df: DataFrame, num_partitions: int | None = None) -> KeySample:
    """Sample the fact table for hot customer, craftsman and product keys, for reuse by all three joins."""
    return KeySample(fact_df, [[spec.id_column] for spec in DIMENSIONS], num_partitions)


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the latest published version of a warehouse table in ``folder``, falling back to plain Parquet."""
    return Table(spark, folder, spec, seed_dir=folder).read()


def flat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per order with its customer, price, category, month and days to completion."""
    customer_cols = [name for name in CUSTOMER.columns if name != LOAD_TIME]
    base_cols = [
        "order_id",
        *customer_cols,
        "craftsman_id",
        "product_id",
        "product_price",
        "product_type",
        "order_status",
    ]
    orders_df = Star.read(spark, data_dir).orders(
        *base_cols, "days", "order_created_date", "last_load_dttm"
    )
    return orders_df.select(
        *base_cols,
        F.col("days").alias("diff_order_date"),
        format_period("order_created_date").alias("report_period"),
        "last_load_dttm",
    )
