"""Shared DataFrame helpers for word counts, row keys and materializing intermediate results."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.llm.batches import Batches
from stallbook.operators.joins import fits_broadcast
from stallbook.session import settings
from stallbook.storage.scratch import stage, stage_and_measure

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Column names produced by ``row_key``.
ROW_KEY = ["id", "text_hash"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def row_key(id_column: str, text_column: str) -> dict[str, Column]:
    """Build a non-null join key that identifies a row's text even with null or duplicate ids. Null ids sort last."""
    return {
        "id": F.coalesce(F.col(id_column).cast("bigint"), F.lit(_MAX_ID)),
        "text_hash": F.xxhash64(text_column),
    }


def select_aliased(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Select the given columns, aliasing each to its keyword name."""
    return rows.select(
        *(
            (F.col(c) if isinstance(c, str) else c).alias(name)
            for name, c in columns.items()
        )
    )


def wrap_rows(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest the original row in a ``row`` struct to avoid column name collisions."""
    return select_aliased(rows, row=F.struct("*"), **columns)


def unwrap_rows(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``. A replaced column of the same name keeps its position."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, F.col(column) if isinstance(column, str) else column)
    return rows.select(row.alias("row")).select("row.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def with_hash_join_hint(rows: DataFrame) -> DataFrame:
    """Broadcast the build side of a join if it fits; otherwise hint a shuffle hash join to avoid sorting text."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows.hint("shuffle_hash")


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Call ``mapInArrow`` with the output schema given as a PyArrow schema."""
    return rows.mapInArrow(func, from_arrow_schema(schema))


def materialize(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` and immediately clean up the upstream shuffle files, which can be as large as the corpus."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(rows, compression=None)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also compute ``aggregates`` over all rows in the same pass."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage_and_measure(rows, compression=None, **aggregates)
