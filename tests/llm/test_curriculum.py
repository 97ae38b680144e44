"""Tests that the curriculum meets per-source word targets and orders documents by each source's schedule."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stallbook.llm import jobs
from stallbook.llm.curriculum import Curriculum, assign_by_source
from stallbook.llm.frames import word_count
from stallbook.session import settings
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df

SCHEMA = "doc_id long, source string, n long"


def compute_reference_targets(sizes):
    """Compute targets from cyclic weights 1, 2, 3, iteratively capping at three epochs and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        if not (
            over_cap := [
                source
                for source, weight in weights.items()
                if scale * weight > 3 * sizes[source]
            ]
        ):
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(rows, get_source):
    sizes, allocated = Counter(), Counter()
    for row in rows:
        assert 0 <= row.taken <= 3 * row.size
        sizes[get_source(row)] += row.size
        allocated[get_source(row)] += row.taken
    targets = compute_reference_targets(sizes)
    assert {(get_source(row), row.source_size) for row in rows} == set(sizes.items())
    assert {get_source(row): row.target for row in rows} == pytest.approx(targets)
    assert dict(allocated) == pytest.approx(targets, abs=0.51)


def test_targets_are_redistributed_and_met_regardless_of_partitioning(
    spark, no_broadcasts, many_tasks
):
    rng = random.Random(11)
    counts = {"hot": 600, "B": 40, "a": 3, "é": 25, "～": 60, "🙂": 9, "": 80, None: 50}
    rows = [
        (rng.randrange(10**12), source, rng.randint(0, 90))
        for source in counts
        for _ in range(counts[source])
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "B", 7),
        (None, "B", 8),
        (1, "blank", 0),
        (2, "blank", None),
        (3, "hot", 10**4),
    ]
    curriculum = Curriculum(jobs.SCHEDULES)
    columns = ["doc_id", "source", "size", "source_size", "target", "taken"]
    allocated_df = curriculum.allocate(
        make_documents_df(spark, rows, SCHEMA), F.col("n")
    ).select(*columns)
    assert allocated_df.count() == len(rows)
    assert_meets_targets(allocated_df.collect(), lambda row: row.source)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = curriculum.allocate(
            make_documents_df(spark, rows[::-1], SCHEMA), F.col("n")
        ).select(*columns)
        assert collect_sorted_rows(rerun_df) == collect_sorted_rows(allocated_df)


def test_positions_follow_schedule_cdf(spark, many_tasks):
    schedules = {"flat": [1], "rising": [0, 2], "falling": [2, 0], "late": [0, 0, 4]}
    cdfs = {
        "flat": lambda time: time,
        "rising": lambda time: time**2,
        "falling": lambda time: 1 - (1 - time) ** 2,
        "late": lambda time: max(2 * time - 1, 0) ** 2,
    }
    counts = {"flat": 500, "rising": 100, "falling": 200, "late": 150, "unnamed": 50}
    docs_df = make_documents_df(
        spark,
        [(doc_id, source, 10) for source in counts for doc_id in range(counts[source])],
        SCHEMA,
    )
    rows = (
        Curriculum(assign_by_source(schedules), whole_documents=True)
        .arrange(docs_df, F.col("n"))
        .collect()
    )
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert {(row.words, row.row, row.size) for row in rows} == {(10, "extra", "extra")}
    assert Counter(row.source for row in rows) == dict.fromkeys(schedules, 250)
    for source in schedules:
        source_rows = [row for row in rows if row.source == source]
        assert [cdfs[source](row.position) for row in source_rows] == pytest.approx(
            [(i + 0.5) / 250 for i in range(250)]
        )
        assert [row.epoch for row in source_rows] == [
            i // counts[source] for i in range(250)
        ]


@pytest.mark.parametrize("rows", [[], [(1, "a", 0)]])
def test_allocates_nothing_when_input_has_no_words(spark, rows):
    curriculum = Curriculum(jobs.SCHEDULES)
    docs_df = make_documents_df(spark, rows, SCHEMA)
    assert collect_sorted_rows(
        curriculum.allocate(docs_df, F.col("n")).select("target", "taken")
    ) == [(0, 0)] * len(rows)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    counts_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", word_count("text")
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in enumerate(texts)
    ]


def test_job_meets_source_targets(spark, sample_dir, sample_documents):
    source_by_doc_id = {doc["doc_id"]: doc["source"] for doc in sample_documents}
    rows = jobs.mixed_documents(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(source_by_doc_id)
    assert_meets_targets(rows, lambda row: source_by_doc_id[row.doc_id])
