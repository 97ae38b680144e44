"""Mapping from source system customer ids to warehouse ids, for tracing orders across the cutover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.rows import all_not_null
from stallbook.model import CUSTOMER
from stallbook.operators.joins import skew_join, union_all
from stallbook.sources.systems import SYSTEMS, SourceSystem
from stallbook.storage.table import read_parquet
from stallbook.warehouse.star import read_table


def customer_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source customer with their warehouse id and the number of source systems they appear in."""
    source_customers = union_all(
        _read_source_customers(spark, data_dir, system) for system in SYSTEMS
    ).distinct()
    warehouse_customers = (
        read_table(spark, data_dir, CUSTOMER)
        .where(all_not_null(CUSTOMER.key))
        .select("customer_id", *CUSTOMER.key)
    )
    system_flags = [
        F.max(F.col("source_system").eqNullSafe(system.name).cast("int"))
        for system in SYSTEMS
    ]
    customer_lookup = (
        source_customers.unionByName(warehouse_customers, allowMissingColumns=True)
        .groupBy(*CUSTOMER.key)
        .agg(
            F.min("customer_id").alias("warehouse_customer_id"),
            sum(system_flags).alias("systems"),
        )
    )
    mapped = skew_join(
        source_customers, customer_lookup, CUSTOMER.key, by=["source_customer_id"]
    )
    return mapped.select(*source_customers.columns, "warehouse_customer_id", "systems")


def _read_source_customers(
    spark: SparkSession, data_dir: str, system: SourceSystem
) -> DataFrame:
    customer_spec = next(
        spec for spec in system.tables if "customer_email" in spec.columns
    )
    customers = read_parquet(spark, data_dir, customer_spec).where(
        all_not_null(["customer_id", *CUSTOMER.key])
    )
    return customers.select(
        F.lit(system.name).alias("source_system"),
        F.col("customer_id").alias("source_customer_id"),
        *CUSTOMER.key
    )
