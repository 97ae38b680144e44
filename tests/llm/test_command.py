"""Tests for the corpus jobs CLI."""

import json

import pytest

from stallbook.llm.__main__ import main


def test_job_writes_output(spark, tmp_path, capsys):
    pages_df = spark.createDataFrame(
        [(1, None, "<p>made up")], "page_id long, url string, html string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    main(["archived-pages", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert json.loads(capsys.readouterr().out) == {"rows": 1}


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "duplicate-groups" in capsys.readouterr().out
