"""Versioned Parquet tables with atomic commits, so a failed job never exposes a partial write.

Every write goes to a new folder under ``data/``. It becomes visible when a numbered manifest under
``versions/`` lists the folders that now make up the table. Untouched partitions are carried over by
reference. Nothing is modified or deleted in place, so a job can read the table it is overwriting.

Small changes are written as merge-on-read patches instead of rewriting their partitions. Patches are compacted
into the partitions once they reach a significant fraction of the table, which bounds write amplification.
"""

import json
import logging
from collections.abc import Collection, Iterable, Mapping
from contextlib import suppress
from copy import copy
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.model import ConstraintError, TableSpec
from stallbook.operators.bitmaps import (
    IDS_PER_BLOCK,
    build_bitmap,
    bitmap_join,
    max_broadcast_blocks,
)
from stallbook.operators.joins import fits_broadcast, repartition_by_key
from stallbook.storage.files import Location
from stallbook.storage.patches import (
    MARKS,
    NUMBER,
    REMOVED,
    REPLACES,
    to_patch,
    compact_patches,
    drop_replaced_rows,
    patch_schema,
)
from stallbook.storage.scratch import COMPRESSION

_log = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_COMPACTED_PREFIX = "packed-up-to-"

# Compaction thresholds: the fraction of a table's rows that patches may hold, and the patch count that triggers a merge.
_MAX_PATCHED_FRACTION = 0.25
MAX_PATCHES = 8


def read_parquet(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read the unversioned file or folder ``<folder>/<table>.parquet`` with the table's declared schema."""
    return spark.read.schema(spec.schema).parquet(f"{folder}/{spec.name}.parquet")


def find_missing_columns(
    spark: SparkSession, folder: str, spec: TableSpec
) -> list[str]:
    """Return the columns that ``read_parquet`` would fill with nulls, based on a single file's footer."""
    file_columns = {
        name.lower()
        for name in spark.read.parquet(f"{folder}/{spec.name}.parquet").columns
    }
    return [name for name in spec.columns if name not in file_columns]


def create_empty_df(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = (
        f"cast(null as {data_type.simpleString()}) as {name}"
        for name, data_type in spec.types.items()
    )
    return _add_column_metadata(
        spark.range(1).selectExpr(*null_exprs).where("false"), spec
    )


def collect_partition_names(spec: TableSpec, condition: Column | bool = True) -> Column:
    """Return an aggregate that collects the distinct partition names of the rows matching ``condition``."""
    return F.collect_set(F.when(F.lit(condition), _partition_expr(spec))).cast(
        "array<string>"
    )


def _add_column_metadata(df: DataFrame, spec: TableSpec) -> DataFrame:
    if not spec.descriptions:
        return df
    column_metadata = {field.name: field.metadata for field in spec.schema}
    return df.select(
        *(
            F.col(name).alias(name, metadata=column_metadata.get(name))
            for name in df.columns
        )
    )


def _partition_expr(spec: TableSpec) -> Column:
    return F.expr(spec.partition_by) if spec.partition_by else F.lit(_DEFAULT_PARTITION)


class _Written(NamedTuple):
    """The result of a write: the folder per partition, the row count, and the lowest id among insert-only rows.

    ``largest_replaced_id`` is the largest id magnitude among the rows flagged ``REPLACES``.
    """

    folders: Mapping[str, str]
    rows: int
    lowest_new_id: int | None
    largest_replaced_id: int

    def named(self, partition: str) -> "_Written":
        return self._replace(folders={partition: self.folders[_DEFAULT_PARTITION]})


class Table:
    """A snapshot of the table ``spec`` in ``folder``, taken when it is opened, plus this instance's own writes.

    Until the first commit, reads return the plain Parquet table of the same name in ``seed_dir``, or no
    rows if there is no ``seed_dir``. A table supports one writer at a time: a commit fails if another writer
    has committed since this instance was opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        seed_dir: str | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._seed_dir = seed_dir
        self._root = f"{folder}/{spec.name}"
        self._versions = Location(spark, f"{self._root}/versions")
        self._state = self._published_state()

    @property
    def version(self) -> int:
        """The current version number, or 0 before the first commit."""
        return self._state.get("version", 0)

    @property
    def parts(self) -> dict[str, list[str]]:
        """The folders of each partition, relative to the table root."""
        return self._state.get("parts", {})

    @property
    def patches(self) -> list[str]:
        """The folders of the patches that have not been compacted yet, relative to the table root."""
        return self._state.get("patches", [])

    @property
    def stored_schema(self) -> StructType:
        """The schema recorded in the manifest. Required columns are not nullable."""
        return StructType.fromJson(self._state["schema"])

    @property
    def stored_primary_key(self) -> str | None:
        return self._state["primary_key"]

    def last_id(self) -> int:
        """Return the high-water mark of assigned ids, including those of deleted rows, or 0 if there are none."""
        recorded_id = self._state.get("last_id")
        if recorded_id is not None:
            return recorded_id
        if not self.version and not self._seed_dir:
            return 0
        return self.read().agg(F.max(self.spec.id_column)).first()[0] or 0

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the base Parquet folders of the table, or of the given partitions, excluding ``patches``."""
        selected_paths = (
            paths
            for name, paths in self.parts.items()
            if partitions is None or name in partitions
        )
        return [f"{self._root}/{path}" for paths in selected_paths for path in paths]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table with patches applied, pruned to ``partitions`` if given. Seed data is always read in full."""
        if not self.version and self._seed_dir:
            return read_parquet(self.spark, self._seed_dir, self.spec)
        spec = self.spec
        selected_partitions = (
            self._patched_parts.union(self.parts)
            if partitions is None
            else set(partitions)
        )
        unpatched_df = self._scan(
            self.folders(selected_partitions - self._patched_parts)
        )
        if not (patched_partitions := selected_partitions & self._patched_parts):
            return unpatched_df
        patches_df = self._scan_patches(self.patches)
        if patched_partitions != self._patched_parts:
            patches_df = patches_df.where(
                _partition_expr(spec).cast("string").isin(*patched_partitions)
            )
        upserts_df = (
            (compact_patches(patches_df, spec) if len(self.patches) > 1 else patches_df)
            .where(~F.col(REMOVED))
            .drop(*MARKS)
        )
        return unpatched_df.union(
            self._not_replaced(self._scan(self.folders(patched_partitions)), patches_df)
        ).union(upserts_df)

    def overwrite(self, df: DataFrame, last_id: int | None = None) -> None:
        """Replace the table's contents with ``df``."""
        self.replace_parts(self._patched_parts.union(self.parts), df, last_id)

    def reset(self) -> None:
        """Truncate the table and reset its id sequence."""
        self.overwrite(create_empty_df(self.spark, self.spec), last_id=0)

    def replace_parts(
        self, partitions: Collection[str], df: DataFrame, last_id: int | None = None
    ) -> None:
        """Replace the rows that ``read(partitions)`` returns with ``df``. Rows for other partitions are appended."""
        if partitions_to_compact := self._patched_parts.difference(partitions):
            df = df.select(*self.spec.columns).union(self.read(partitions_to_compact))
        self._publish_parts(
            partitions_to_compact.union(partitions), self._write(df), last_id
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` atomically. Nothing is committed if any row violates a constraint."""
        id_column = self.spec.id_column
        last_id = id_column and max(
            self.last_id(), df.agg(F.max(id_column)).first()[0] or 0
        )
        self.patch(to_patch(df, replaces=False), last_id)

    def has_room_to_patch(self, row_count: int) -> bool:
        """Return whether ``row_count`` more patched rows stay within the limit, based on the estimated table size."""
        row_limit = min(
            _MAX_PATCHED_FRACTION * sum(self._state.get("rows", {}).values()),
            self.spec.max_patched_rows,
        )
        return (
            bool(self.version)
            and self._state.get("patched_rows", 0) + row_count <= row_limit
        )

    def patch(self, changes_df: DataFrame, last_id: int | None = None) -> None:
        """Apply changes flagged by ``to_patch``, without rewriting other rows until the patch limit is exceeded."""
        if not self.parts and not self.patches:
            unchanged_df = drop_replaced_rows(self.read(), changes_df, self.spec)
            self.overwrite(
                unchanged_df.union(
                    changes_df.where(~F.col(REMOVED)).select(*self.spec.columns)
                ),
                last_id,
            )
            return
        changes_df = changes_df.withColumn(NUMBER, F.lit(self.version)).select(
            *self.spec.columns, *MARKS
        )
        prior_patches = self.patches
        prior_row_count = self._state.get("patched_rows", 0)
        if len(prior_patches) >= MAX_PATCHES:
            changes_df = compact_patches(
                self._scan_patches(prior_patches).union(changes_df), self.spec
            )
            prior_patches = []
            prior_row_count = 0
        if (write_result := self._write(changes_df)).rows:
            patched_partitions = sorted(self._patched_parts.union(write_result.folders))
            patches = [*prior_patches, *set(write_result.folders.values())]
            layout = {
                "patches": patches,
                "patched_parts": patched_partitions,
                "patched_rows": prior_row_count + write_result.rows,
            }
            layout["largest_replaced_id"] = max(
                self._state.get("largest_replaced_id", 0),
                write_result.largest_replaced_id,
            )
            self._publish(self._state | layout, write_result, last_id)
        if not self.has_room_to_patch(0):
            self.compact()

    def compact(self) -> None:
        """Compact the patches into their partitions, so that ``folders`` covers the entire table."""
        if self.patches:
            self.replace_parts(
                self._patched_parts,
                self.read(self._patched_parts),
                self._state["last_id"],
            )

    def put(self, df: DataFrame, partition: str) -> None:
        """Write ``df`` as a named partition of a table without ``partition_by``. Reusing a name overwrites its rows."""
        self._publish_parts([partition], self._write(df).named(partition))

    def add_batch(self, df: DataFrame, batch_name: str, pack_every: int = 100) -> None:
        """Write a micro-batch idempotently with ``put``. Assumes that only the latest batch can be replayed.

        Earlier batches are compacted periodically so that a long-lived table doesn't accumulate small files.
        """
        uncompacted = [
            partition
            for partition in self.parts
            if partition != batch_name and not partition.startswith(_COMPACTED_PREFIX)
        ]
        if len(uncompacted) >= pack_every:
            self._publish_parts(
                uncompacted,
                self._write(self.read(uncompacted).hint("rebalance")).named(
                    _COMPACTED_PREFIX + max(uncompacted)
                ),
            )
        self.put(df, batch_name)

    def before_batch(self, batch_name: str) -> DataFrame:
        """Read all earlier batches, excluding any output from a failed attempt at ``batch_name``."""
        return self.read(self.parts.keys() - {batch_name})

    def superseded(self) -> list[str]:
        """List folders the current version doesn't reference. They can be deleted while no job is using the table."""
        live_paths = {path for paths in self.parts.values() for path in paths}
        live_write_ids = {path.split("/")[1] for path in live_paths}
        unreferenced_paths = []
        for write_id in Location(self.spark, f"{self._root}/data").names():
            if f"data/{write_id}" in self.patches:
                continue
            folders = (
                self._part_folders(f"data/{write_id}").values()
                if write_id in live_write_ids
                else [f"data/{write_id}"]
            )
            unreferenced_paths += [
                f"{self._root}/{path}" for path in folders if path not in live_paths
            ]
        return unreferenced_paths

    @property
    def _patched_parts(self) -> set[str]:
        return set(self._state.get("patched_parts", ()))

    def _not_replaced(self, df: DataFrame, patches_df: DataFrame) -> DataFrame:
        """Like ``drop_replaced_rows``, but use a bitmap when joining on the replaced ids would shuffle every read."""
        id_column = self.spec.id_column
        largest_replaced_id = self._state.get("largest_replaced_id")
        # Double the block count because ids can be negative.
        if (
            id_column
            and largest_replaced_id is not None
            and 2 * (largest_replaced_id // IDS_PER_BLOCK + 1)
            <= max_broadcast_blocks(self.spark)
        ):
            replaced_ids_df = patches_df.where(REPLACES).select(id_column)
            if not fits_broadcast(replaced_ids_df):
                return bitmap_join(
                    df, build_bitmap(replaced_ids_df), id_column, "left_anti"
                )
        return drop_replaced_rows(df, patches_df, self.spec)

    def _scan(self, paths: Collection[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.spec.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.spec)
        )

    def _scan_patches(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(patch_schema(self.spec)).parquet(
            *(f"{self._root}/{path}" for path in folders)
        )

    def _write(self, df: DataFrame) -> _Written:
        """Write rows, or a patch, to a new folder and check the required columns."""
        spec = self.spec
        folder = f"data/{uuid4().hex}"
        is_patch = NUMBER in df.columns
        cast_exprs = [
            f"cast({name} as {data_type.simpleString()})"
            for name, data_type in spec.types.items()
        ]
        df = _add_column_metadata(df.selectExpr(*cast_exprs, *MARKS * is_patch), spec)
        is_partitioned = spec.partition_by and not is_patch
        if is_partitioned:
            df = df.withColumn(_PARTITION_COLUMN, F.expr(spec.partition_by))
            # Rebalance small writes to avoid small files. In a large write, each task already fills its own files.
            df = df.hint("rebalance", _PARTITION_COLUMN) if fits_broadcast(df) else df

        is_data_row, is_new = (
            (f"not {REMOVED}", f"not {REPLACES}") if is_patch else ("true", "true")
        )
        id_magnitude = (
            f"greatest({spec.id_column}, ~{spec.id_column})" if spec.id_column else "0"
        )
        metric_exprs = [
            F.expr("count(*) as _rows"),
            F.expr(
                f"min(if({is_new}, {spec.id_column if spec.checks_ids else 'null'}, null)) as _lowest"
            ),
            F.expr(f"max(if({is_new}, 0, {id_magnitude})) as _largest"),
            *[collect_partition_names(spec).alias("_parts")] * is_patch,
            *(
                F.expr(f"count_if({is_data_row} and {name} is null) as {name}")
                for name in spec.required
            ),
        ]
        df = df.observe(observation := Observation(), *metric_exprs)
        df.write.parquet(
            f"{self._root}/{folder}",
            partitionBy=_PARTITION_COLUMN if is_partitioned else None,
            compression=COMPRESSION,
        )
        metrics = observation.get
        if columns_with_nulls := [name for name in spec.required if metrics[name]]:
            raise ConstraintError(
                f"{spec.name}: null in required columns {columns_with_nulls}"
            )
        folders = (
            dict.fromkeys(metrics["_parts"], folder)
            if is_patch
            else self._part_folders(folder)
        )
        return _Written(
            folders, metrics["_rows"], metrics["_lowest"], metrics["_largest"] or 0
        )

    def _part_folders(self, folder: str) -> dict[str, str]:
        if self.spec.partition_by is None:
            return {_DEFAULT_PARTITION: folder}
        prefix = f"{_PARTITION_COLUMN}="
        names = Location(self.spark, f"{self._root}/{folder}").names()
        return {
            unquote(name.removeprefix(prefix)): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _publish_parts(
        self,
        replaced_partitions: Collection[str],
        write_result: _Written,
        last_id: int | None = None,
    ) -> None:
        partitions = {
            name: paths
            for name, paths in self.parts.items()
            if name not in replaced_partitions
        }
        row_counts = {
            name: count
            for name, count in self._state.get("rows", {}).items()
            if name in partitions
        }
        for name, path in write_result.folders.items():
            partitions[name] = [*partitions.get(name, []), path]
            row_counts[name] = row_counts.get(name, 0) + write_result.rows / len(
                write_result.folders
            )
        self._publish({"parts": partitions, "rows": row_counts}, write_result, last_id)

    def _publish(
        self, layout: Mapping[str, Any], write_result: _Written, last_id: int | None
    ) -> None:
        latest_manifest_path = next(
            self._versions.entries_backwards(".json"), "0/0.json"
        )
        version = int(latest_manifest_path.rpartition("/")[2].partition(".")[0]) + 1
        schema_metadata = {
            "schema": self.spec.schema.jsonValue(),
            "primary_key": self.spec.id_column,
        }
        state = {**layout, **schema_metadata, "version": version, "last_id": last_id}
        if self.spec.checks_ids and write_result.rows:
            self._check_ids(state, write_result)
        if self._published_state() != self._state:
            raise FileExistsError(f"another writer has published {self._root}")
        (self._versions / f"{version // 1000:07d}/{version:010d}.json").write_text(
            json.dumps(state)
        )
        self._state = state
        _log.info(
            "published version %d of %s, with %d rows written",
            version,
            self._root,
            write_result.rows,
        )

    def _check_ids(self, state: Mapping[str, Any], write_result: _Written) -> None:
        """Raise if the commit would introduce a duplicate id.

        New ids are normally higher than existing ones, so predicate pushdown skips the existing files.
        """
        pending_table = copy(self)
        id_column = self.spec.id_column
        pending_table._state = state
        is_new = F.coalesce(
            F.col(id_column) >= write_result.lowest_new_id, F.lit(False)
        )
        ids_df = (
            pending_table.read()
            .where(F.col(id_column) >= write_result.lowest_new_id)
            .select(id_column)
        )
        if pending_table.patches:
            ids_df = ids_df.union(
                self._scan_patches(pending_table.patches[-1:])
                .where(~is_new & ~F.col(REMOVED))
                .select(id_column)
            )
        for duplicate in (
            repartition_by_key(ids_df, id_column)
            .groupBy(id_column)
            .count()
            .where("count > 1")
            .orderBy(id_column)
            .take(1)
        ):
            raise ConstraintError(
                f"{self.spec.name}: {id_column} {duplicate[id_column]} would occur more than once"
            )

    def _published_state(self) -> dict[str, Any]:
        """Load the latest valid manifest, skipping any left incomplete by a writer that crashed mid-commit."""
        for manifest_path in self._versions.entries_backwards(".json"):
            with suppress(json.JSONDecodeError):
                return json.loads((self._versions / manifest_path).read_text())
        return {}
