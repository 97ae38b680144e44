import os
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest

from stallbook.session import build_session, settings
from stallbook.storage.table import Table
from tests.builders import make_edge_case_tables, write_tables

# The tests run thousands of tiny stages, all too short to benefit from the optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Daylight saving and an unusual UTC offset expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to get the query plans used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so tiny shuffles use all partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def published(monkeypatch):
    """Record every published version and the rows written for it, keyed by table name."""
    versions = defaultdict(list)
    original_publish = Table._publish

    def publish_and_record(table, layout, written, last_id):
        original_publish(table, layout, written, last_id)
        versions[table.spec.name].append(
            SimpleNamespace(rows=table.read(), written=written.rows)
        )

    monkeypatch.setattr(Table, "_publish", publish_and_record)
    return versions


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to realistic sample tables with about 27,000 stored orders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
