"""Track finished loads with completion markers.

A load publishes four tables separately, all with the same load time. A concurrent reader can see that load time
before all of its rows are published, so it must not treat the load time alone as proof of completion.
"""

from datetime import datetime

from pyspark.sql import SparkSession

from stallbook.storage.files import Location

_MARKER_FOLDER = "finished_loads"
_MARKER_NAME_FORMAT = "%Y-%m-%d/%H%M%S.%f"


def record_finished_load(
    spark: SparkSession, warehouse_dir: str, run_time: datetime
) -> None:
    """Write a marker recording that every row of the load at ``run_time`` has been published."""
    marker = Location(
        spark,
        f"{warehouse_dir}/{_MARKER_FOLDER}/{run_time.strftime(_MARKER_NAME_FORMAT)}",
    )
    if not marker.exists():
        marker.write_text("")


def get_last_finished_load(spark: SparkSession, warehouse_dir: str) -> datetime | None:
    """Return the run time of the latest finished load, or ``None`` if no load has finished."""
    latest_marker = next(
        Location(spark, f"{warehouse_dir}/{_MARKER_FOLDER}").entries_backwards(), None
    )
    return (
        datetime.strptime(latest_marker, _MARKER_NAME_FORMAT) if latest_marker else None
    )
