"""Checks for key constraints, which Parquet doesn't enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.rows import all_not_null
from stallbook.model import ConstraintError, TableSpec
from stallbook.operators.joins import IdSet, materialize_unless_small, skew_join


def require_unique(rows: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``ConstraintError`` on duplicate keys. As in SQL, keys containing a null never count as duplicates."""
    duplicate_count = (
        rows.where(all_not_null(key)).groupBy(*key).count().where("count > 1").count()
    )
    if duplicate_count:
        raise ConstraintError(
            f"{table_name}: {duplicate_count} values of ({', '.join(key)}) occur more than once"
        )


def flag_violations(
    batch_df: DataFrame, target_df: DataFrame, spec: TableSpec, flag: str
) -> DataFrame:
    """Add a ``flag`` column marking rows with a null required value or an id duplicated in the batch or target.

    Only target ids that also occur in the batch are counted.
    """
    batch_ids = batch_df.select(spec.id_column)
    ids = batch_ids.union(IdSet(batch_ids).keep(target_df.select(spec.id_column)))
    duplicates = materialize_unless_small(
        ids.groupBy(spec.id_column).agg((F.count("*") > 1).alias(flag)).where(flag)
    )
    flagged = skew_join(batch_df, duplicates, [spec.id_column], "left", by=spec.key)
    return flagged.withColumn(flag, F.coalesce(flag, ~all_not_null(spec.required)))


def find_duplicate_key_rows(
    rows: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """The rows whose null-free key occurs more than once.

    Adds ``key_rows``, the number of rows with the key, and ``first_id``, the lowest of their ids.
    """
    keyed_rows = rows.where(all_not_null(key))
    key_stats = keyed_rows.groupBy(*key).agg(
        F.min(id_column).alias("first_id"), F.count("*").alias("key_rows")
    )
    return skew_join(
        keyed_rows,
        materialize_unless_small(key_stats.where("key_rows > 1")),
        key,
        by=[id_column],
    )
