"""Skew-aware joins for data where one key, such as a wholesale customer, has a large share of the rows.

Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a shuffle and
nothing downstream reuses the partitioning. That excludes joins to an aggregate, joins followed by a grouping
on the join key and joins inside a stateful stream, so hot keys are salted explicitly here.

A join side is broadcast only if it is within the session's broadcast threshold, and shuffled otherwise.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.rows import all_not_null
from stallbook.operators.bitmaps import (
    BLOCK,
    IDS_PER_BLOCK,
    build_bitmap,
    bitmap_join,
    max_broadcast_blocks,
)
from stallbook.session import (
    broadcast_threshold,
    shuffle_partitions,
    max_partition_bytes,
)
from stallbook.storage.scratch import stage, stage_and_measure

SALT = "_salt"

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 3
_HOT_KEYS_PER_TASK = 4
_TIER_FACTOR = 16
_MAX_SALTS_PER_TASK = 8
_BITS_PER_KEY = 16

# Orders are about 20 times larger in a sort than in Parquet, so each input split is sorted by several tasks.
_SORTS_PER_SPLIT = 8
# Spark reports Long.MaxValue for an input of unknown size.
_UNKNOWN_SIZE = 2**63 - 1


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the rows' size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = broadcast_threshold(rows.sparkSession)
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def estimate_sort_partitions(rows: DataFrame) -> int | None:
    """Estimate the partition count for an in-memory sort, or return ``None`` if the session default is enough.

    Uses the size of the largest input table, because Spark estimates a join's size as the product of its inputs.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    max_scan_bytes = max((int(scan.stats().sizeInBytes()) for scan in scans), default=0)
    num_partitions = math.ceil(
        _SORTS_PER_SPLIT * max_scan_bytes / max_partition_bytes(spark)
    )
    return (
        num_partitions
        if num_partitions > shuffle_partitions(spark) and max_scan_bytes < _UNKNOWN_SIZE
        else None
    )


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the input so that each partition fits in memory."""
    num_partitions = estimate_sort_partitions(rows)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions
        else rows.repartition(key)
    )


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize a filtered join side to give Spark its actual size, unless it can already be broadcast.

    Spark assumes that a filter keeps every row, so it would start shuffling the other side before AQE
    detects that a broadcast join was possible.
    """
    return rows if fits_broadcast(rows) else stage(rows)


class IdSet:
    """A single-column set of ids, matched against the column of the same name in other DataFrames.

    Null is never a member. The ids are broadcast directly or as a bitmap, falling back to a shuffle join
    only if neither fits.
    """

    def __init__(self, ids: DataFrame):
        self._ids = ids
        (self._name,) = ids.columns

    @property
    def is_small(self) -> bool:
        """Whether the set can be broadcast, so that membership checks need no shuffle."""
        return fits_broadcast(self._ids) or self._bitmap is not None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return self._filter(rows, "left_semi")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        return self._filter(rows, "left_anti")

    def flag(self, rows: DataFrame, flag: str) -> DataFrame:
        """Add a ``flag`` column marking rows whose id is in the set. The set must not contain duplicates."""
        if self._bitmap is None:
            return rows.join(
                self._ids.withColumn(flag, F.lit(True)), self._name, "left"
            ).fillna({flag: False})
        return (
            bitmap_join(rows, self._bitmap, self._name, "left")
            .withColumn(flag, F.isnotnull(BLOCK))
            .drop(BLOCK)
        )

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        if self._bitmap is None:
            return rows.join(
                materialize_unless_small(self._ids), self._name, how
            ).select(*rows.columns)
        return bitmap_join(rows, self._bitmap, self._name, how)

    @cached_property
    def _bitmap(self) -> DataFrame | None:
        max_blocks = max_broadcast_blocks(self._ids.sparkSession)
        if max_blocks <= 0 or fits_broadcast(self._ids):
            return None
        bitmap, metrics = stage_and_measure(
            build_bitmap(self._ids), blocks=F.count("*")
        )
        return bitmap if metrics["blocks"] <= max_blocks else None


@dataclass(frozen=True)
class HotKeys:
    """Join key values frequent enough to overload a task, with helpers for salting them.

    The choice of hot keys affects only how a join is balanced, never its result.

    Attributes:
        tiers: Maps each salt count to the hashes of the keys that use it.
        tasks: The number of join partitions, or ``None`` for the session default.
    """

    key: tuple[str, ...]
    tiers: Mapping[int, Sequence[int]]
    tasks: int | None = None

    @classmethod
    def find(
        cls, rows: DataFrame, key: Sequence[str], num_partitions: int | None = None
    ) -> HotKeys:
        """Detect the hot values of a single key; see ``KeySample``."""
        return KeySample(rows, [key], num_partitions)[key]

    @property
    def salted_key(self) -> list[str]:
        return [*self.key, SALT]

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return self._salts_of_row() > 1

    def scatter(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add a deterministic salt from the ``by`` columns, so that a retried task partitions rows the same way."""
        return rows.withColumn(SALT, F.pmod(F.hash(*by), self._salts_of_row()))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        return lookup.withColumn(
            SALT, F.explode(F.sequence(F.lit(0), self._salts_of_row() - 1))
        )

    def join(
        self, rows: DataFrame, lookup: DataFrame, how: str, by: Sequence[str]
    ) -> DataFrame:
        """Join ``rows`` to ``lookup`` on the key, salting it if any value is hot."""
        if not self.tiers:
            return self._dealt(rows, self.key).join(lookup, list(self.key), how)
        salted = self._dealt(self.scatter(rows, by), self.salted_key)
        return salted.join(self.replicate(lookup), self.salted_key, how).drop(SALT)

    def _dealt(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        return rows.repartition(self.tasks, *key) if self.tasks else rows

    def _salts_of_row(self) -> Column:
        # Build SQL text so that thousands of hashes take one JVM call instead of one each.
        key_hash = f"xxhash64({', '.join(f'`{name}`' for name in self.key)})"
        cases = (
            f"if({key_hash} in ({','.join(map(str, hashes))}), {n}, null)"
            for n, hashes in self.tiers.items()
        )
        return F.coalesce(*map(F.expr, cases), F.lit(1))


class KeySample:
    """Detects the hot values of several keys in a single sampling pass, run lazily on first access.

    A value is hot if it alone fills a quarter of an average partition, so a key has at most four per partition.
    The salt count grows with frequency, so that a large cluster doesn't replicate every hot lookup row to every
    task. ``num_partitions`` defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Iterable[Sequence[str]],
        num_partitions: int | None = None,
    ):
        self._rows = rows
        self._keys = [tuple(key) for key in keys]
        self._tasks = num_partitions

    def __getitem__(self, key: Sequence[str]) -> HotKeys:
        return HotKeys(
            tuple(key), self._tiers[self._keys.index(tuple(key))], self._tasks
        )

    @cached_property
    def _tiers(self) -> list[Mapping[int, Sequence[int]]]:
        num_partitions = self._tasks or shuffle_partitions(self._rows.sparkSession)
        num_keys = len(self._keys)
        sample = self._rows.select(*sorted(set().union(*self._keys))).sample(
            fraction=_SAMPLE_FRACTION, seed=0
        )
        hashes = sample.select(
            F.posexplode(F.array(*(F.xxhash64(*key) for key in self._keys))).alias(
                "key", "hash"
            )
        )
        counts = hashes.groupingSets([["key", "hash"], []], "key", "hash").count()
        top_counts = counts.orderBy(F.desc("count")).take(
            _HOT_KEYS_PER_TASK * num_partitions * num_keys + 1
        )
        sample_size = max((count for *_, count in top_counts), default=0) / num_keys
        hot_threshold = max(
            sample_size / (_HOT_KEYS_PER_TASK * num_partitions), _MIN_SAMPLE_COUNT
        )
        tiers = [defaultdict(list) for _ in range(num_keys)]
        for key_index, key_hash, count in top_counts:
            if key_index is not None and count >= hot_threshold:
                num_salts = _TIER_FACTOR ** math.ceil(
                    math.log(2 * count / hot_threshold, _TIER_FACTOR)
                )
                tiers[key_index][
                    min(num_salts, _MAX_SALTS_PER_TASK * num_partitions)
                ].append(key_hash)
        return tiers


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    by: Sequence[str],
    keys_like: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, handling skewed join keys in ``rows``.

    A lookup within the session's broadcast threshold is broadcast. Otherwise both sides are shuffled, with
    hot keys salted across many tasks and their lookup rows replicated.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        by: Columns of ``rows`` that distinguish rows with the same key, used to compute the salt.
        keys_like: Alternative source for hot key detection, if ``rows`` is expensive to recompute or is
            joined several times.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    if fits_broadcast(lookup):
        # The hint stops Spark from broadcasting the left side, whose compressed size can look smaller.
        return rows.join(F.broadcast(lookup), list(on), how)
    if not isinstance(keys_like, KeySample):
        keys_like = KeySample(rows if keys_like is None else keys_like, [on])
    return keys_like[on].join(rows, lookup, how, by)


def fan_out_join(
    keys: DataFrame, rows: DataFrame, on: Sequence[str], *, by: Sequence[str]
) -> DataFrame:
    """Perform a skew-aware one-to-many left join from ``keys`` to ``rows``.

    If ``keys`` can be broadcast, a large ``rows`` is prefiltered so that only matching rows are shuffled.
    """
    on = list(on)
    if fits_broadcast(rows):
        return keys.join(rows, on, "left")
    hot_keys = HotKeys.find(rows, on)
    if fits_broadcast(keys):
        rows = rows.join(keys, on, "left_semi")
    if not hot_keys.tiers:
        return keys.join(rows, on, "left")
    # The preserved side of an outer join can't be replicated for salting, so find unmatched keys separately.
    unmatched = keys.join(rows.select(*on).distinct(), on, "left_anti")
    return hot_keys.join(rows, keys, "inner", by).unionByName(
        unmatched, allowMissingColumns=True
    )


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter ``rows`` by ``keys`` ahead of a large join, without shuffling ``rows``.

    Keeps every match and may keep false positives. The key hashes are broadcast as a bitmap. ``keys`` is read twice.
    """
    max_bits = max_broadcast_blocks(rows.sparkSession) * IDS_PER_BLOCK
    if (
        max_bits <= 0
        or fits_broadcast(rows)
        or fits_broadcast(keys)
        or (num_keys := keys.count()) > max_bits
    ):
        return rows
    bit_index = F.pmod(
        F.xxhash64(*on), F.lit(min(max_bits, _BITS_PER_KEY * num_keys + 1))
    )
    bitmap = stage(build_bitmap(keys.select(bit_index)))
    return bitmap_join(
        rows.withColumn("_slot", bit_index), bitmap, "_slot", "left_semi"
    ).drop("_slot")


def deduplicate_wide_rows(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate wide rows with few duplicates, shuffling only candidate duplicates for a full comparison.

    ``keys`` has a subset of the columns, and must contain duplicate values for every row duplicated in ``rows``.
    The hashes of those values are broadcast, as a bitmap if a list would be too large.
    """
    max_bits = max_broadcast_blocks(rows.sparkSession) * IDS_PER_BLOCK
    if max_bits <= 0:
        return rows.distinct()
    # Joining on an expression rather than a column lets Spark push the split below any upstream joins.
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    join_types = ("left_anti", "left_semi")
    dup_hashes = (
        keys.groupBy(F.expr(key_hash).alias("_hash"))
        .count()
        .where("count > 1")
        .select("_hash")
    )
    dup_hashes, metrics = stage_and_measure(dup_hashes, hashes=F.count("*"))
    if fits_broadcast(dup_hashes):
        unique, candidates = (
            rows.join(F.broadcast(dup_hashes), F.expr(f"{key_hash} = _hash"), how)
            for how in join_types
        )
    else:
        num_bits = min(max_bits, _BITS_PER_KEY * metrics["hashes"] + 1)
        bitmap = stage(
            build_bitmap(dup_hashes.select(F.pmod("_hash", F.lit(num_bits))))
        )
        unique, candidates = (
            bitmap_join(rows, bitmap, f"pmod({key_hash}, {num_bits})", how)
            for how in join_types
        )
    return unique.union(candidates.distinct())


def flag_orphans(
    rows: DataFrame,
    parent_keys: DataFrame,
    flag: str,
    *,
    by: Sequence[str],
    keys_from: DataFrame,
) -> DataFrame:
    """Add a ``flag`` column marking rows whose key contains a null or is missing from ``parent_keys``.

    When the parent keys are too large to broadcast, the orphan keys usually still fit. Finding them shuffles
    only distinct keys rather than the full rows.

    Args:
        parent_keys: The key columns only, without duplicates.
        keys_from: A table that is cheap to scan and contains every key in ``rows``.
    """
    on = parent_keys.columns
    if fits_broadcast(parent_keys):
        return rows.join(parent_keys.withColumn(flag, F.lit(False)), on, "left").fillna(
            {flag: True}
        )
    orphan_keys = stage(
        keys_from.select(*on).distinct().join(parent_keys, on, "left_anti")
    )
    flagged = skew_join(
        rows,
        orphan_keys.withColumn(flag, F.lit(True)),
        on,
        "left",
        by=by,
        keys_like=keys_from,
    )
    return flagged.withColumn(flag, F.coalesce(flag, ~all_not_null(on)))


def drop_orphans(
    rows: DataFrame, parent_keys: DataFrame, *, by: Sequence[str], keys_from: DataFrame
) -> DataFrame:
    """Drop rows whose key contains a null or is missing from ``parent_keys``; see ``flag_orphans``."""
    if fits_broadcast(parent_keys):
        return rows.join(parent_keys, parent_keys.columns, "left_semi")
    return (
        flag_orphans(rows, parent_keys, "_dangling", by=by, keys_from=keys_from)
        .where("not _dangling")
        .drop("_dangling")
    )
