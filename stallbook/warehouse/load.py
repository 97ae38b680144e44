"""The warehouse load: stage the sources, merge the three dimensions, resolve keys, merge the order fact."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from typing import Any, NoReturn

from pyspark.sql import DataFrame, SparkSession

from stallbook.model import DIMENSIONS, FACT, WAREHOUSE_TABLES, TableSpec
from stallbook.operators.constraints import require_unique
from stallbook.operators.joins import prefilter_by_keys
from stallbook.operators.merge import Merge, plan_upsert
from stallbook.session import map_concurrently, run_concurrently
from stallbook.sources.staging import (
    QUARANTINE,
    filter_accepted_rows,
    rejected,
    require_columns,
    stage_sources,
)
from stallbook.sources.systems import SYSTEMS, SourceSystem, source_rows
from stallbook.storage.scratch import stage, stage_and_measure
from stallbook.storage.table import Table, collect_partition_names, read_parquet
from stallbook.warehouse.keys import deduplicate_by_natural_key, resolve_warehouse_ids
from stallbook.warehouse.runs import get_last_finished_load, record_finished_load
from stallbook.warehouse.star import Star


class Warehouse:
    """The four warehouse tables in ``folder``, open for writing.

    A table that hasn't been written there yet starts as its plain Parquet copy in ``seed_dir``, which is
    never changed, or empty if there is no ``seed_dir``.
    """

    def __init__(self, spark: SparkSession, folder: str, seed_dir: str | None = None):
        self.spark = spark
        self.folder = folder
        self._seed_dir = seed_dir
        self.tables = {
            spec: Table(spark, folder, spec, seed_dir) for spec in WAREHOUSE_TABLES
        }

    def star(self) -> Star:
        """Return a snapshot of the tables that is unaffected by later writes."""
        return Star({spec: table.read() for spec, table in self.tables.items()})

    def finished_until(self) -> datetime | None:
        """Return the time of the last finished load, falling back to the seed's latest load time.

        A mart refresh may already have processed rows up to this time.
        """
        last_load_time = get_last_finished_load(self.spark, self.folder)
        if last_load_time or not self._seed_dir:
            return last_load_time
        seed = Star(
            {
                spec: read_parquet(self.spark, self._seed_dir, spec)
                for spec in WAREHOUSE_TABLES
            }
        )
        return seed.last_load_time()

    def check_keys(self) -> None:
        """Raise ``ConstraintError`` if any table has a duplicate id or natural key."""
        checks = [
            partial(require_unique, table.read(), key, spec.name)
            for spec, table in self.tables.items()
            for key in ([spec.id_column], spec.key)
        ]
        run_concurrently(self.spark, *checks)


@dataclass(frozen=True)
class LoadResult:
    """The source rows, quarantined rows and per-table merges of a load."""

    source_rows: DataFrame
    quarantined: DataFrame
    merges: Mapping[TableSpec, Merge]

    def counts(self) -> dict[str, Any]:
        return {
            "source_rows": self.source_rows.count(),
            "quarantined_rows": self.quarantined.count(),
            **{spec.name: merge.counts() for spec, merge in self.merges.items()},
        }


@dataclass(frozen=True)
class Load:
    """A single warehouse load. Every row it writes gets ``run_time`` as its load time.

    Each table is published atomically, dimensions before the fact, and rows are matched by natural
    key. An interrupted load can therefore be completed by rerunning it, without changing any ids.

    With ``only_changed``, existing rows that already match the source keep their load time, which
    keeps the next mart refresh small. Without it, every row present in the sources gets the new load time.

    A refresh reads only rows loaded after its watermark. A load is therefore rejected, before it changes any table,
    if ``run_time`` precedes the last finished load, or equals it and the load is not a no-op rerun. A ``rehearsal``
    (a trial run on a copy that no mart reads) is exempt.
    """

    warehouse: Warehouse
    run_time: datetime
    only_changed: bool = False
    rehearsal: bool = False

    def __post_init__(self) -> None:
        if self._finished_until and self.run_time < self._finished_until:
            self._refuse()

    def run(
        self, data_dir: str, systems: Sequence[SourceSystem] = SYSTEMS
    ) -> LoadResult:
        """Load the source systems' extracts from ``data_dir``."""
        spark = self.warehouse.spark
        require_columns(spark, data_dir, systems)
        if self._is_repeat:
            source_df = stage(source_rows(spark, data_dir, systems))
            return LoadResult(
                source_df,
                rejected(source_df),
                self.merge_all(dict.fromkeys(WAREHOUSE_TABLES, source_df)),
            )
        source_df = stage_sources(spark, data_dir, self.warehouse.folder, systems)
        merge_task = partial(self.merge_all, dict.fromkeys(WAREHOUSE_TABLES, source_df))
        return LoadResult(
            source_df,
            *run_concurrently(
                spark, lambda: self.quarantine(rejected(source_df)), merge_task
            ),
        )

    def quarantine(self, rejected_df: DataFrame) -> DataFrame:
        """Write rejected source rows to this run's quarantine partition, and return them."""
        table = Table(self.warehouse.spark, self.warehouse.folder, QUARANTINE)
        partition_name = self.run_time.isoformat()
        table.put(rejected_df, partition_name)
        return table.read([partition_name])

    def merge_all(
        self, source_dfs: Mapping[TableSpec, DataFrame]
    ) -> dict[TableSpec, Merge]:
        """Merge into all four tables, each from its own source rows, and record the load as finished.

        The dimensions' source rows must include every key that the fact's source rows reference.
        """
        spark = self.warehouse.spark
        merges = map_concurrently(
            spark,
            DIMENSIONS,
            lambda spec: self._prepare_dimension(source_dfs[spec], spec),
        )
        # Each change set already has the id of every source key, which avoids re-reading the dimensions.
        dimension_changes = {spec: merge.changes for spec, merge in merges.items()}
        resolved_df = resolve_warehouse_ids(
            filter_accepted_rows(source_dfs[FACT]), dimension_changes, all_known=True
        )
        if self._is_repeat:
            return merges | {FACT: self._prepare_orders(resolved_df)}
        publish_tasks = [merge.publish for merge in merges.values()]
        fact_merge, *_ = run_concurrently(
            spark, lambda: self._prepare_orders(resolved_df), *publish_tasks
        )
        merges[FACT] = fact_merge.publish()
        record_finished_load(spark, self.warehouse.folder, self.run_time)
        return merges

    def merge_dimensions(
        self, source_df: DataFrame, specs: Sequence[TableSpec] = DIMENSIONS
    ) -> dict[TableSpec, Merge]:
        """Run only the dimension step of a load: merge source rows into the dimensions in ``specs``."""
        return map_concurrently(
            self.warehouse.spark,
            specs,
            lambda spec: self._prepare_dimension(source_df, spec).publish(),
        )

    def merge_orders(self, resolved_df: DataFrame) -> Merge:
        """Run only the fact step of a load: merge orders with resolved warehouse ids into the fact table."""
        return self._prepare_orders(resolved_df).publish()

    @cached_property
    def _finished_until(self) -> datetime | None:
        return None if self.rehearsal else self.warehouse.finished_until()

    @property
    def _is_repeat(self) -> bool:
        return self.run_time == self._finished_until

    def _refuse(self) -> NoReturn:
        last_load_time = self._finished_until
        raise ValueError(
            f"the last load ran at {last_load_time}, so a refresh could miss rows stamped {self.run_time}"
        )

    def _prepare_dimension(self, source_df: DataFrame, spec: TableSpec) -> Merge:
        """Prepare a dimension merge. Rows rejected for the fact are included if they have this dimension's key."""
        return self._prepare(
            spec,
            self.warehouse.tables[spec].read(),
            deduplicate_by_natural_key(source_df, spec),
        )

    def _prepare_orders(self, resolved_df: DataFrame) -> Merge:
        """Prepare the fact merge, reading only the partitions for the incoming orders' creation months."""
        source_df, metrics = stage_and_measure(
            deduplicate_by_natural_key(resolved_df, FACT),
            months=collect_partition_names(FACT),
        )
        target_df = self.warehouse.tables[FACT].read(metrics["months"])
        return self._prepare(
            FACT, prefilter_by_keys(target_df, source_df, FACT.key), source_df
        )

    def _prepare(
        self, spec: TableSpec, target_df: DataFrame, source_df: DataFrame
    ) -> Merge:
        table = self.warehouse.tables[spec]
        changes_df = plan_upsert(
            target_df,
            source_df,
            spec,
            self.run_time,
            self.only_changed or self._is_repeat,
        )
        merge = Merge.prepare(table, changes_df, consecutive_ids=spec is not FACT)
        if self._is_repeat and merge.alters_table:
            self._refuse()
        return merge
