"""Row-level predicates and labels over multiple columns.

Expressions are built as SQL strings where possible: every ``Column`` operator makes a dozen JVM calls,
which adds up to seconds over the columns of a few wide tables.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true where at least one condition is true."""
    return reduce(operator.or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all the columns are non-null. Empty strings count as non-null."""
    return F.expr(" and ".join(f"{column} is not null" for column in columns))


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return the comma-separated names of the true SQL conditions in the given order, or an empty string if none."""
    labels = ", ".join(
        f"if({condition}, '{name}', null)" for name, condition in conditions.items()
    )
    return F.expr(f"concat_ws(',', {labels})")


def null_columns(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that are null."""
    return matching_condition_names({column: f"{column} is null" for column in columns})


def differs_from(struct_col: str, columns: Iterable[str]) -> Column:
    """Return true where any column differs from the struct field of the same name, using null-safe comparison."""
    return F.expr(" or ".join(_build_diff_conditions(struct_col, columns).values()))


def columns_differing_from(struct_col: str, columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that make ``differs_from`` true."""
    return matching_condition_names(_build_diff_conditions(struct_col, columns))


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the column values, treating nulls as equal."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def file_position_hash() -> Column:
    """Hash a row's Parquet file path and row index to distinguish exact duplicates deterministically across retries."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def nullify_except(keep_cols: Iterable[str], columns: Iterable[str]) -> list[Column]:
    """Return ``columns`` with all but ``keep_cols`` set to null, so that different kinds of key share one schema."""
    keep_set = set(keep_cols)
    return [
        F.expr(
            column if column in keep_set else f"if(false, {column}, null) as {column}"
        )
        for column in columns
    ]


def _build_diff_conditions(struct_col: str, columns: Iterable[str]) -> dict[str, str]:
    return {
        column: f"{column} is distinct from {struct_col}.{column}" for column in columns
    }
