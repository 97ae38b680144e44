"""The nightly job, from raw extracts to the customer mart."""

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from stallbook.marts.refresh import CraftsmanMart, CustomerMart
from stallbook.storage.scratch import scratch_scope
from stallbook.warehouse.load import Load, Warehouse
from stallbook.warehouse.star import Star

_log = logging.getLogger(__name__)


def run_nightly(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    *,
    seed_dir: str | None = None,
    only_changed: bool = True,
) -> dict[str, Any]:
    """Load the extracts in ``input_dir`` into the warehouse in ``output_dir``, then refresh its mart.

    The mart is refreshed only after the load succeeds, and its watermark is saved last. After a failure,
    retry with the same arguments. If the directory contains a craftsman mart, it is refreshed too.
    Logs and returns the run's counts and watermarks.

    Args:
        run_time: Load timestamp for every row written. Must be later than the mart's watermark.
        seed_dir: Plain Parquet copy of an existing warehouse, used to seed the first run.
        only_changed: Skip updates to rows that already match the source values; see ``Load``.
    """
    mart = CustomerMart(spark, output_dir)
    if run_time <= (watermark := mart.mark()):
        raise ValueError(
            f"the mart is current up to {watermark} and would never see rows stamped {run_time}"
        )
    with scratch_scope():
        load_counts = (
            Load(Warehouse(spark, output_dir, seed_dir), run_time, only_changed)
            .run(input_dir)
            .counts()
        )
    report = {"run_time": run_time, "load": load_counts}
    if (craftsman_mart := CraftsmanMart(spark, output_dir)).table.version:
        with scratch_scope():
            report["craftsman_refresh"] = craftsman_mart.refresh(
                Star.read(spark, output_dir)
            ).counts()
    with scratch_scope():
        report["refresh"] = mart.refresh(Star.read(spark, output_dir)).counts()
    _log.info("nightly run finished: %s", report)
    return report
