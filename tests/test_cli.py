"""End-to-end tests for the CLI commands."""

import json
import shlex

import pytest

from stallbook.cli import main, discover_reports
from stallbook.model import SRC1_ORDERS
from tests.builders import (
    make_order,
    make_source_row,
    make_warehouse_tables,
    write_rows,
    write_tables,
)

ZERO_CHANGE_COUNTS = {"inserted": 0, "updated": 0, "deleted": 0}


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line):
        main(shlex.split(command_line))
        return json.loads(capsys.readouterr().out)

    return run_command


def test_nightly_run_followed_by_maintenance_commands(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        {
            **make_warehouse_tables([make_order(1)]),
            SRC1_ORDERS: [make_source_row(5, "2024-03-30")],
        },
    )
    out_dir = tmp_path / "out"
    nightly_result = run(
        f"nightly --input {data_dir} --seed {data_dir} --output {out_dir} --run-time 2024-04-01T02:00"
    )
    assert (
        nightly_result["load"]["f_order"]["inserted"],
        nightly_result["refresh"]["rows_inserted"],
    ) == (1, 2)
    assert (
        run(
            f"rebuild-mart --input {out_dir} --output {out_dir} --periods 2024-01 2024-03"
        )
        == ZERO_CHANGE_COUNTS
    )

    report_result = run(
        f"report rfm-scores --input {out_dir} --output {tmp_path}/rfm --report-date 2024-04-01"
    )
    assert (
        report_result,
        spark.read.parquet(f"{tmp_path}/rfm").first().recency_days,
    ) == ({"rows": 1}, 2)

    assert run(f"reset-mart --output {out_dir}") == {"mark": "1900-01-01 00:00:00"}
    assert run(f"check-mart --input {out_dir} --output {out_dir}") == {
        "insert": 2,
        "update": 0,
        "delete": 0,
    }
    assert (
        run(f"refresh-mart --input {out_dir} --output {out_dir}")["new_mark"]
        == "2024-04-01 02:00:00"
    )
    assert (
        run(f"repair --output {out_dir}")["customer_report_datamart"]
        == ZERO_CHANGE_COUNTS
    )

    assert run(f"craftsman-mart --input {out_dir} --output {out_dir}") == {"rows": 2}
    query = "select count_order from craftsman_report_datamart union all select id from customer_report_datamart"
    assert run(f"sql --input {out_dir} --output {tmp_path}/both '{query}'") == {
        "rows": 4
    }

    assert (
        run(f"refresh-mart --mart craftsman --input {out_dir} --output {out_dir}")[
            "rows_updated"
        ]
        == 0
    )
    assert (
        run(f"repair --output {out_dir}")["craftsman_report_datamart"]
        == ZERO_CHANGE_COUNTS
    )
    assert run(f"compact --output {out_dir}") == {"compacted": []}

    folders = run(f"folders --output {out_dir}")["customer_report_datamart"]
    assert spark.read.parquet(*folders["current"]).count() == 2
    assert folders["superseded"]


def test_stream_stops_after_processing_available_files(run, tmp_path):
    for i in (1, 2):
        write_rows(
            tmp_path / "inbox" / SRC1_ORDERS.name / f"{i}.parquet",
            SRC1_ORDERS,
            [make_source_row(i)],
        )
    assert run(
        f"stream intake --input {tmp_path}/inbox --output {tmp_path}/out --files-per-batch 1"
    ) == {"batches": 2}


@pytest.mark.parametrize(
    "line", ["", "stream", "report", *(f"report {name}" for name in discover_reports())]
)
def test_help(line, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*line.split(), "--help"])
    assert capsys.readouterr().out.startswith("usage: stallbook")
