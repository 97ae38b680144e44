"""Persisted data marts and their build, incremental refresh and backfill jobs."""

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal, period_bounds
from stallbook.functions.rows import columns_differing_from
from stallbook.marts.craftsman import CRAFTSMAN_MART, craftsman_months
from stallbook.marts.customer import (
    MART,
    REJECTS,
    customer_months,
    is_publishable,
    add_rejection_reasons,
)
from stallbook.marts.delta import stage_order_history, get_affected_ids
from stallbook.marts.metrics import ORDER_COLUMNS
from stallbook.model import (
    BIGINT,
    CRAFTSMAN,
    CUSTOMER,
    FACT,
    TIMESTAMP,
    LOAD_TIME,
    TableSpec,
)
from stallbook.operators.joins import IdSet
from stallbook.operators.merge import (
    ACTIONS,
    KEEP,
    UPDATE,
    Merge,
    plan_sync,
    add_previous_values,
)
from stallbook.session import run_concurrently
from stallbook.storage.patches import difference
from stallbook.storage.scratch import create_scratch_folder, scratch_scope, stage
from stallbook.storage.table import Table
from stallbook.warehouse.star import Star

# Watermark of a mart that has never been refreshed.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def get_load_log_spec(mart_spec: TableSpec) -> TableSpec:
    """Return the spec of the log table that records a mart's watermark after each refresh."""
    types = {"id": BIGINT, LOAD_TIME: TIMESTAMP}
    return TableSpec(
        f"load_dates_{mart_spec.name}",
        types,
        required=tuple(types),
        id_column="id",
        checks_ids=True,
    )


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh. ``delta`` holds the changed orders; ``merge`` is ``None`` if there are none."""

    owner: TableSpec
    old_mark: datetime
    new_mark: datetime
    delta: DataFrame
    merge: Merge | None

    def counts(self) -> dict[str, Any]:
        order_count, owner_count = self.delta.agg(
            F.count("*"), F.count_distinct(self.owner.id_column)
        ).first()
        merge_counts = self.merge.counts() if self.merge else {}
        return {
            "old_mark": self.old_mark,
            "new_mark": self.new_mark,
            "delta_orders": order_count,
            (
                "affected_customers" if self.owner is CUSTOMER else "affected_craftsmen"
            ): owner_count,
            **{
                f"rows_{action}": merge_counts.get(action, 0)
                for action in ("inserted", "updated", "deleted")
            },
        }


@dataclass(frozen=True)
class _RefreshScope:
    """Limits a job to specific owners or a range of report periods. Defaults to the whole mart."""

    owners: DataFrame | None = None
    periods: tuple[str, str] | None = None

    def inside(self, df: DataFrame) -> DataFrame:
        if self.owners is not None:
            return IdSet(self.owners).keep(df)
        return (
            df.where(F.col("report_period").between(*self.periods))
            if self.periods
            else df
        )


class Mart(ABC):
    """A mart stored in ``folder``, with one row per ``owner`` and month and its own watermark log.

    Every job recomputes monthly rows from their owners' full order history and syncs the table to the result.
    Row ids are stable across updates, and small changes write only the affected rows, so jobs are idempotent.
    """

    spec: ClassVar[TableSpec]
    owner: ClassVar[TableSpec]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table = Table(spark, folder, self.spec)
        self.log = Table(spark, folder, get_load_log_spec(self.spec))

    @staticmethod
    @abstractmethod
    def months(star: Star, orders: DataFrame | None = None) -> DataFrame:
        """Compute monthly aggregates for all owners, or for those whose full history is given in ``orders``."""

    def read(self) -> DataFrame:
        """Return a snapshot of the mart that is unaffected by later writes."""
        return self.table.read()

    def mark(self) -> datetime:
        """Return the watermark: the load time up to which the mart is current."""
        latest_entry = self.log.read().orderBy(F.desc(LOAD_TIME)).first()
        return latest_entry[LOAD_TIME] if latest_entry else INITIAL_WATERMARK

    def reset(self) -> None:
        """Recreate the tables empty, so that the next refresh is a full rebuild.

        The log is reset first because the watermark must never be ahead of the mart's data.
        """
        self.log.reset()
        self.table.reset()

    def refresh(self, star: Star) -> RefreshResult:
        """Refresh the mart incrementally. The watermark is logged last, so an interrupted run is safe to retry."""
        result = self.write_delta(star)
        if result.new_mark > result.old_mark:
            self._log_mark(result.new_mark)
        return result

    def write_delta(
        self, star: Star, actions: Collection[str] = ACTIONS
    ) -> RefreshResult:
        """Recompute the owners with orders changed since the watermark, without advancing the watermark.

        ``actions`` limits the change types that are applied. A later refresh applies the rest.
        """
        watermark = self.mark()
        owner_ids = (
            None
            if watermark == INITIAL_WATERMARK
            else get_affected_ids(star, watermark, self.owner)
        )
        history, delta, max_load_time = stage_order_history(star, owner_ids, watermark)
        if max_load_time is None:
            return RefreshResult(self.owner, watermark, watermark, delta, None)
        merge = self._sync(
            self.months(star, history), _RefreshScope(owner_ids), actions
        )
        # Hold the watermark before any incomplete load, so that a later refresh picks up its remaining rows.
        capped_watermark = min(max_load_time, star.complete_until or datetime.max)
        return RefreshResult(
            self.owner, watermark, max(watermark, capped_watermark), delta, merge
        )

    def replace(self, owner_ids: DataFrame, monthly_df: DataFrame) -> Merge:
        """Replace all rows for ``owner_ids``, which must be distinct, with ``monthly_df``. Keeps the watermark."""
        return self._sync(monthly_df, _RefreshScope(owner_ids))

    def rebuild(self, star: Star) -> Merge:
        """Recompute the whole mart regardless of load times. Keeps the watermark."""
        return self._sync(self.months(star), _RefreshScope())

    def rebuild_periods(self, star: Star, start: str, end: str) -> Merge:
        """Backfill only the report periods ``start`` to ``end`` (``yyyy-MM``, inclusive). Keeps the watermark."""
        period_orders = star[FACT].where(
            F.col("order_created_date").between(*period_bounds(start, end))
        )
        history = star.shared_orders(
            *ORDER_COLUMNS,
            of=stage(period_orders.select(self.owner.id_column).distinct()),
        )
        scope = _RefreshScope(periods=(start, end))
        return self._sync(scope.inside(self.months(star, history)), scope)

    def drift(self, star: Star) -> DataFrame:
        """Return the monthly rows where the stored mart differs from the warehouse, without modifying the mart.

        ``action`` is what a rebuild would do to the row, and ``stale_columns`` lists what an update would change.
        """
        spec = self.spec
        target_df = self.read()
        action = F.col("action")
        changes = plan_sync(
            target_df, self.months(star), spec, valid=self._is_valid()
        ).where(action != KEEP)
        # Missing and extra rows are reported by key only.
        masked_attributes = {
            name: F.expr(f"if(action = '{UPDATE}', {name}, null)")
            for name in spec.attributes
        }
        changes = stage(changes.withColumns(masked_attributes))
        stale_columns = columns_differing_from("previous", spec.attributes).alias(
            "stale_columns"
        )
        updates = add_previous_values(
            changes.where(action == UPDATE), target_df, spec
        ).select(*spec.key, action, stale_columns)
        return updates.unionByName(
            changes.where(action != UPDATE).select(*spec.key, action),
            allowMissingColumns=True,
        )

    def _is_valid(self) -> Column:
        return F.lit(True)

    def _publish(self, merge: Merge, scope: _RefreshScope) -> None:
        merge.publish()

    def _sync(
        self,
        monthly_df: DataFrame,
        scope: _RefreshScope,
        actions: Collection[str] = ACTIONS,
    ) -> Merge:
        """Replace the rows in ``scope`` with ``monthly_df``."""
        changes = plan_sync(
            scope.inside(self.read()), monthly_df, self.spec, valid=self._is_valid()
        )
        allowed_action = F.when(
            F.col("action").isin(*actions), F.col("action")
        ).otherwise(KEEP)
        merge = Merge.prepare(self.table, changes.withColumn("action", allowed_action))
        self._publish(merge, scope)
        return merge

    def _log_mark(self, watermark: datetime) -> None:
        log_id = self.log.last_id() + 1
        row = self.spark.range(log_id, log_id + 1, numPartitions=1).withColumn(
            LOAD_TIME, timestamp_literal(watermark)
        )
        # The log has one row per refresh, and is kept as a single file.
        self.log.overwrite(self.log.read().unionByName(row).coalesce(1), last_id=log_id)


class CraftsmanMart(Mart):
    """Monthly sales, commission, order statuses, lead time and favourites per craftsman."""

    spec, owner, months = CRAFTSMAN_MART, CRAFTSMAN, staticmethod(craftsman_months)


class CustomerMart(Mart):
    """Monthly aggregates per customer. Rows that violate the mart's constraints are quarantined in ``rejects``."""

    spec, owner, months = MART, CUSTOMER, staticmethod(customer_months)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rejects = Table(spark, folder, REJECTS)

    def reset(self) -> None:
        super().reset()
        self.rejects.reset()

    def _is_valid(self) -> Column:
        return is_publishable()

    def _publish(self, merge: Merge, scope: _RefreshScope) -> None:
        rejected_df = add_rejection_reasons(merge.changes.where("rejected"))
        run_concurrently(
            self.spark, merge.publish, lambda: self._replace_rejects(rejected_df, scope)
        )

    def _replace_rejects(self, rejected_df: DataFrame, scope: _RefreshScope) -> None:
        if scope.owners is None and scope.periods is None:
            self.rejects.overwrite(rejected_df)
        else:
            self.rejects.patch(
                difference(scope.inside(self.rejects.read()), rejected_df)
            )


def build_customer_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build, write and return the customer mart from the whole warehouse. Rejected rows are written separately."""
    return _build_mart(
        CustomerMart(spark, output_dir or create_scratch_folder(spark)), data_dir
    )


def build_craftsman_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the craftsman mart from the whole warehouse, write it, and return it without the ``id`` column."""
    return _build_mart(
        CraftsmanMart(spark, output_dir or create_scratch_folder(spark)), data_dir
    ).drop("id")


def _build_mart(mart: Mart, data_dir: str) -> DataFrame:
    with scratch_scope():
        mart.rebuild(Star.read(mart.spark, data_dir))
    return mart.read()
