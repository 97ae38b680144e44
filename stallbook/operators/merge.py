"""MERGE for plain Parquet, in two steps: plan the changes, then write them as a patch or into their partitions.

A change is a table row in its desired state, with two extra columns: ``action``, and ``previous``, a struct
of the stored values that it replaces (null for an insert). A ``KEEP`` change is a no-op, included so that the
caller can see the outcome for every source row. Writing doesn't need ``previous``, so ``plan_sync`` omits it;
use ``add_previous_values`` to add it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal
from stallbook.functions.rows import all_not_null, differs_from, fingerprint
from stallbook.model import LOAD_TIME, TableSpec
from stallbook.operators.joins import IdSet, fan_out_join
from stallbook.operators.numbering import add_row_numbers, stage_numbered
from stallbook.storage.patches import to_patch
from stallbook.storage.table import Table, collect_partition_names

INSERT, UPDATE, DELETE = ACTIONS = ("insert", "update", "delete")
KEEP = "keep"

# A partition that accumulates this many folders from appends is rewritten to compact its small files.
MAX_FOLDERS_PER_PART = 8


def plan_upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    spec: TableSpec,
    run_time: datetime,
    only_changed: bool,
) -> DataFrame:
    """Plan an upsert of ``source_df`` into ``target_df``, with ``run_time`` as the load time.

    ``source_df`` must have unique keys without nulls. ``target_df`` may have duplicate keys, in which case every
    matching row is updated. With ``only_changed``, rows that already have the source values are left unchanged.
    """
    previous_df = _pack_previous_values(target_df.where(all_not_null(spec.key)), spec)
    joined = fan_out_join(source_df, previous_df, spec.key, by=[spec.id_column])
    should_update = (
        differs_from("previous", spec.attributes) if only_changed else F.lit(True)
    )
    action = (
        F.when(F.isnull("previous"), INSERT).when(should_update, UPDATE).otherwise(KEEP)
    )
    return joined.withColumn(LOAD_TIME, timestamp_literal(run_time)).select(
        *spec.columns, action.alias("action"), "previous"
    )


def plan_sync(
    target_df: DataFrame, source_df: DataFrame, spec: TableSpec, valid: Column
) -> DataFrame:
    """Plan the changes that sync ``target_df`` to the ``valid`` rows of ``source_df``. Both must have unique keys.

    Invalid source rows are included with ``rejected`` set. Unchanged rows are omitted.

    The first key column identifies an owner with few rows, such as a customer with one row per month. The join is
    partitioned by owner, so rows that were computed per owner aren't shuffled again. On the target side, only the
    id, the key and a SHA-256 of the other values are shuffled.
    """
    owner, *rest = spec.key
    # Use >= and <= for the remaining key columns, because Spark would shuffle by every equi-join column.
    condition = " and ".join(
        [
            f"{owner} = _{owner}",
            *(f"{name} >= _{name} and {name} <= _{name}" for name in rest),
        ]
    )
    row_hash = fingerprint(spec.attributes)
    target_hashes = target_df.select(
        spec.id_column,
        *(F.col(name).alias(f"_{name}") for name in spec.key),
        row_hash.alias("_was"),
    )
    joined = target_hashes.join(
        source_df.withColumn("rejected", ~valid), F.expr(condition), "full"
    )
    joined = joined.withColumns(
        {name: F.coalesce(name, f"_{name}") for name in spec.key}
    )
    in_target = F.isnotnull("_was")
    is_valid = F.col("rejected").eqNullSafe(False)
    is_unchanged = in_target & is_valid & (F.col("_was") == row_hash)
    action = (
        F.when(is_valid, F.when(in_target, UPDATE).otherwise(INSERT))
        .when(in_target, DELETE)
        .otherwise(KEEP)
    )
    return joined.where(~is_unchanged).select(
        *spec.columns, action.alias("action"), "rejected"
    )


def add_previous_values(
    updates: DataFrame, target_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Add the ``previous`` column to updates from ``plan_sync``.

    ``updates`` is read twice, to avoid shuffling unaffected target rows.
    """
    previous_df = _pack_previous_values(
        IdSet(updates.select(spec.id_column)).keep(target_df), spec
    ).drop(*spec.key)
    # Updates repeat their owner's text columns, so compressed size is a poor estimate of broadcast size.
    return updates.join(previous_df.hint("merge"), spec.id_column)


@dataclass(frozen=True)
class Merge:
    """Materialized changes to a table, with row counts per action.

    Attributes:
        changes: The planned changes, with ids assigned to the inserts.
        outdated_parts: The partitions that contain an updated or deleted row.
        last_old_id: The inserted rows are exactly those with an id above this one, up to ``last_id``.
    """

    table: Table
    changes: DataFrame
    inserted: int
    updated: int
    deleted: int
    outdated_parts: list[str]
    last_old_id: int
    last_id: int

    @classmethod
    def prepare(
        cls, table: Table, changes: DataFrame, *, consecutive_ids: bool = False
    ) -> Merge:
        """Materialize the changes and assign unused ids to the inserts. The table is unchanged until ``publish``.

        With ``consecutive_ids`` the new ids are gapless and follow key order, so they are deterministic across
        retries. This requires sorting the inserts.
        """
        spec = table.spec
        action = F.col("action")
        last_old_id = table.last_id()
        counts = {name: F.count_if(action == name) for name in ACTIONS}
        stale_partitions = collect_partition_names(spec, action.isin(UPDATE, DELETE))
        # A task that writes to several partitions sorts its rows by partition.
        needs_sort = spec.partition_by is not None
        changes, last_id, stats = stage_numbered(
            changes,
            "_new_id",
            last_old_id,
            needs_sort,
            parts=stale_partitions,
            **counts,
        )
        changes = changes.withColumn(
            spec.id_column, F.coalesce(spec.id_column, "_new_id")
        ).drop("_new_id")
        if not stats[INSERT]:
            last_id = last_old_id
        elif consecutive_ids:
            inserts = add_row_numbers(
                changes.where(action == INSERT), spec.key, spec.id_column, last_old_id
            )
            changes = changes.where(action != INSERT).unionByName(inserts)
            last_id = last_old_id + stats[INSERT]
        return cls(
            table,
            changes,
            stats[INSERT],
            stats[UPDATE],
            stats[DELETE],
            stats["parts"],
            last_old_id,
            last_id,
        )

    @property
    def alters_table(self) -> bool:
        return any(self.counts().values())

    def publish(self) -> Merge:
        """Write a small change set as a patch, or a large one directly into the affected partitions.

        A previously published table is left untouched if there are no changes.
        """
        table = self.table
        action = F.col("action")
        change_count = sum(self.counts().values())
        if not table.has_room_to_patch(change_count):
            self._rewrite_parts()
        elif change_count:
            # Null out deleted rows' attributes: a row may be deleted because its new values don't fit the columns.
            masked_attributes = {
                name: F.expr(f"if(action = '{DELETE}', null, {name})")
                for name in table.spec.attributes
            }
            changed_rows = self.rows(*ACTIONS).withColumns(masked_attributes)
            table.patch(
                to_patch(changed_rows, action != INSERT, action == DELETE), self.last_id
            )
        return self

    def rows(self, *actions: str) -> DataFrame:
        """Return the changes with the given actions."""
        return self.changes.where(F.col("action").isin(*actions))

    def counts(self) -> dict[str, int]:
        return {
            "inserted": self.inserted,
            "updated": self.updated,
            "deleted": self.deleted,
        }

    def _rewrite_parts(self) -> None:
        """Rewrite partitions that have updates or deletes or need compaction, and append inserts to the others."""
        table, spec = self.table, self.table.spec
        fragmented_partitions = [
            name
            for name, folders in table.parts.items()
            if len(folders) >= MAX_FOLDERS_PER_PART
        ]
        partitions_to_rewrite = {*self.outdated_parts, *fragmented_partitions}
        retained_rows = table.read(partitions_to_rewrite)
        if self.outdated_parts:
            retained_rows = IdSet(
                self.rows(UPDATE, DELETE).select(spec.id_column)
            ).drop(retained_rows)
        upserts = self.rows(INSERT, UPDATE).select(*spec.columns)
        table.replace_parts(
            partitions_to_rewrite, retained_rows.unionByName(upserts), self.last_id
        )


def _pack_previous_values(target_df: DataFrame, spec: TableSpec) -> DataFrame:
    value_columns = [
        name for name in spec.columns if name not in (spec.id_column, *spec.key)
    ]
    return target_df.select(
        spec.id_column, *spec.key, F.struct(*value_columns).alias("previous")
    )
