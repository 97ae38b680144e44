"""Global row numbers and running totals, computed without a single-partition window.

Rows are range-partitioned, and each partition is counted or summed separately. Only one total per partition is
collected, and each partition is then offset by the totals of the preceding ones. Partitions are always materialized
first, because Spark resamples range bounds, and may order rows differently, each time it executes a plan.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.storage.scratch import stage, stage_and_measure

_PARTITION_ID = "_slice"
_ROW_INDEX = "_place"

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


class RunningTotals(NamedTuple):
    rows: DataFrame
    grand_totals: dict[str, int | Decimal]


class NumberedRows(NamedTuple):
    rows: DataFrame
    highest: int
    measures: dict[str, Any]


def compute_prefix_sums(
    rows: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> RunningTotals:
    """Add a column for each entry in ``amounts`` with its sum over all preceding rows, ordered by ``order_by``.

    ``order_by`` must be unique per row, so aggregate ties first; amounts must not be null. ``rows`` is read twice.
    """
    partitioned_df = stage(
        rows.repartitionByRange(*order_by).withColumn(
            _PARTITION_ID, F.spark_partition_id()
        )
    )
    totals_df = partitioned_df.groupBy(_PARTITION_ID).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    collected_totals = totals_df.collect()
    window = (
        Window.partitionBy(_PARTITION_ID)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    prefix_sums, grand_totals = {}, {}
    for name, amount in amounts.items():
        totals = {row[_PARTITION_ID]: row[name] for row in collected_totals}
        data_type = totals_df.schema[name].dataType.simpleString()
        prefix_sums[name] = (
            _partition_offset(totals, data_type) + F.sum(amount).over(window) - amount
        ).cast(data_type)
        grand_totals[name] = sum(totals.values())
    return RunningTotals(
        partitioned_df.withColumns(prefix_sums).drop(_PARTITION_ID), grand_totals
    )


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1``, ordered by ``order_by``, regardless of input partitioning.

    ``rows`` is read twice. The result is a plain scan, so it is cheap to read again.
    """
    indexed_df = _add_partition_row_index(
        rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    indexed_df, metrics = stage_and_measure(indexed_df, last_slice=F.max(_PARTITION_ID))
    partition_sizes = (
        dict(indexed_df.groupBy(_PARTITION_ID).count().collect())
        if metrics["last_slice"]
        else {}
    )
    row_number = (
        _partition_offset(partition_sizes, "bigint") + F.col(_ROW_INDEX) + (after + 1)
    )
    return indexed_df.withColumn(output_col, row_number).drop(_PARTITION_ID, _ROW_INDEX)


def stage_numbered(
    rows: DataFrame,
    output_col: str,
    after: int = 0,
    to_sort: bool = False,
    **aggregates: Column,
) -> NumberedRows:
    """Run ``stage_and_measure`` and assign each row a unique number from ``after + 1`` up to ``highest``.

    Numbers are interleaved across partitions, which avoids a shuffle and a second pass. The order is
    arbitrary, and uneven partition sizes leave gaps.
    """
    size_aggregates = {
        "slices": F.max(_PARTITION_ID) + 1,
        "depth": F.max(_ROW_INDEX) + 1,
    }
    indexed_df, metrics = stage_and_measure(
        _add_partition_row_index(rows), to_sort=to_sort, **size_aggregates, **aggregates
    )
    num_partitions = metrics.pop("slices") or 0
    max_rows = metrics.pop("depth") or 0
    row_number = F.col(_ROW_INDEX) * num_partitions + F.col(_PARTITION_ID) + (after + 1)
    return NumberedRows(
        indexed_df.withColumn(output_col, row_number).drop(_PARTITION_ID, _ROW_INDEX),
        after + num_partitions * max_rows,
        metrics,
    )


def _add_partition_row_index(rows: DataFrame) -> DataFrame:
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    return rows.withColumns(
        {_PARTITION_ID: F.spark_partition_id(), _ROW_INDEX: row_index}
    )


def _partition_offset(totals: Mapping[int, int | Decimal], data_type: str) -> Column:
    """Return each row's offset: the sum of the totals of all preceding partitions."""
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    # One string literal, constant-folded into an array, is far cheaper than one literal per partition.
    return F.split(F.lit(",".join(map(str, offsets))), ",").cast(f"array<{data_type}>")[
        F.col(_PARTITION_ID)
    ]
