"""Catalog of the tables published to a folder, used for SQL queries and table maintenance."""

from pyspark.sql import SparkSession

from stallbook.marts.craftsman import CRAFTSMAN_MART
from stallbook.marts.customer import MART, REJECTS
from stallbook.marts.refresh import get_load_log_spec
from stallbook.model import SOURCE_ROWS, SRC2_ORDERS, SRC2_PRODUCTS, WAREHOUSE_TABLES
from stallbook.sources.staging import ACCEPTED, QUARANTINE
from stallbook.storage.table import Table
from stallbook.streaming.intake import ASSEMBLED, LANDED, LANDING_QUARANTINE
from stallbook.streaming.loading import (
    CUSTOMER_AGGREGATES,
    EXTERNAL_QUARANTINE,
    SURVIVING_RECORDS,
)
from stallbook.streaming.totals import LOAD_VOLUME, LOYALTY_TOTALS
from stallbook.warehouse.facts import STAGED_FACTS, UNRESOLVED
from stallbook.warehouse.history import HISTORY

_STAGING_TABLES = (SOURCE_ROWS, ACCEPTED, QUARANTINE, STAGED_FACTS, UNRESOLVED)
_MART_TABLES = (MART, REJECTS, CRAFTSMAN_MART, HISTORY, LOYALTY_TOTALS, LOAD_VOLUME)
_STATE_TABLES = (
    get_load_log_spec(MART),
    get_load_log_spec(CRAFTSMAN_MART),
    SURVIVING_RECORDS,
    CUSTOMER_AGGREGATES,
)
_FEED_TABLES = (
    LANDED,
    LANDING_QUARANTINE,
    ASSEMBLED,
    SRC2_ORDERS,
    SRC2_PRODUCTS,
    EXTERNAL_QUARANTINE,
)


def get_published_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    """Return the tables that have been written to the folder, keyed by name."""
    tables = (
        Table(spark, folder, spec)
        for spec in (
            *_STAGING_TABLES,
            *WAREHOUSE_TABLES,
            *_MART_TABLES,
            *_STATE_TABLES,
            *_FEED_TABLES,
        )
    )
    return {table.spec.name: table for table in tables if table.version}


def create_views(spark: SparkSession, folder: str) -> None:
    """Register the current snapshot of each published table as a temporary view of the same name."""
    for name, table in get_published_tables(spark, folder).items():
        table.read().createOrReplaceTempView(name)
