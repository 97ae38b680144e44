"""Intermediate results, written as Parquet under the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, is read column by column, and tells Spark its true size before
the next join is planned. Only folders created here, by this process, are ever removed.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stallbook.session import file_open_cost
from stallbook.storage.files import TemporaryFolder

# Names and addresses take about a third less space than with Spark's default codec.
COMPRESSION = "zstd"

# Minimum size of a value during a sort, regardless of how well it compresses.
_VALUE_BYTES = 8

_scope_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_staging_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(
        spark, f"{_get_scratch_root(spark)}/stallbook-{uuid4().hex}"
    )
    if (created_folders := _scope_folders.get()) is not None:
        created_folders.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    return str(_create_temp_folder(spark))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Later reads must not depend on them."""
    created_folders: list[TemporaryFolder] = []
    token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def stage(
    rows: DataFrame,
    read_with: SparkSession | None = None,
    compression: str | None = COMPRESSION,
    to_sort: bool = False,
) -> DataFrame:
    """Eagerly materialize ``rows`` as Parquet and return a scan of the result, truncating the lineage.

    Pass ``compression=None`` to use the session's codec.

    Set ``to_sort`` if the reading tasks will sort the rows. Spark sizes input partitions by compressed size plus a
    fixed open cost per file, so capping the records per file keeps a task's uncompressed rows within its memory.
    """
    spark = read_with or rows.sparkSession
    folder = _create_temp_folder(spark)
    writer = rows.write
    if to_sort:
        writer = writer.option(
            "maxRecordsPerFile",
            file_open_cost(spark) // (_VALUE_BYTES * len(rows.columns)),
        )
    writer.parquet(f"{folder}/rows", compression=compression)
    staged_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _staging_folders[staged_df] = folder
    return staged_df


def discard(*staged_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``stage``. Later reads must not depend on them."""
    for df in staged_dfs:
        _staging_folders.pop(df).remove()


def stage_and_measure(
    rows: DataFrame,
    compression: str | None = COMPRESSION,
    to_sort: bool = False,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` with ``stage`` and compute ``aggregates`` over them in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return stage(observed_df, compression=compression, to_sort=to_sort), observation.get
