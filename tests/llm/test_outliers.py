"""Tests for text statistics, robust covariance estimation and outlier detection. Low-quality text is synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from stallbook.llm import jobs
from stallbook.llm.outliers import detect_outliers
from stallbook.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from stallbook.llm.text_statistics import text_statistics
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose

SCHEMA = "doc_id long, text string, lang string, source string"
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def by_counting(text):
    encoded = (text or "").encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(byte in b"#*$%&|<>" for byte in encoded)
    return (
        len(words),
        len(b"".join(words).decode()),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_counts(spark):
    rng = random.Random(12)
    repetitive_texts = [
        "".join(
            rng.choices(["a", "b", "#é", " ", " ", "\n", "\r"], k=rng.randint(0, 50))
        )
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a a a",
        "a a a a",
        prose(rng, 100_000),
        "same\n" * 100_000,
    ]
    rows = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", text_statistics("text").alias("counts"))
        .collect()
    )
    assert [
        tuple(row.counts[name] for name in COUNT_COLUMNS) for row in sorted(rows)
    ] == list(map(by_counting, texts))


def test_chi_squared_quantiles_match_tabulated_values():
    assert chi_squared_quantile(0.975, 4) == pytest.approx(11.1433, abs=1e-4)
    assert chi_squared_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-4)


def test_mean_and_covariance_are_robust_to_20_percent_outliers(spark, no_broadcasts):
    rng = np.random.default_rng(13)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    samples = []
    for group, mean in enumerate([(0, 0), (50, -20)]):
        # These outliers are within three standard deviations on each axis, so only the correlation reveals them.
        points = [
            *rng.multivariate_normal(mean, covariance, 2000),
            *rng.normal(mean, 0.2, (500, 2)) + (2.5, -2.5),
        ]
        samples += [(group, i, *point.tolist()) for i, point in enumerate(points)]
    samples = spark.createDataFrame(
        samples, "group int, number int, x double, y double"
    )
    estimator = RobustCovariance({"x": 0.01, "y": 0.01}, ["number"])
    estimates_df = estimator.fit(samples)
    for estimate in estimates_df.collect():
        cholesky_factor = np.array([[estimate.l0_0, 0], [estimate.l1_0, estimate.l1_1]])
        assert (estimate.m0, estimate.m1) == pytest.approx(
            [(0, 0), (50, -20)][estimate.group], abs=0.1
        )
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(covariance, abs=0.2)
    outliers_df = estimator.with_distance(samples, estimates_df).where(
        f"distance > {chi_squared_quantile(0.999, 2)}"
    )
    assert outliers_df.where("number >= 2000").count() == 1000
    assert outliers_df.where("number < 2000").count() < 15


def test_detects_outliers_per_language_and_source(spark):
    rng = random.Random(14)

    def make_symbol_heavy_text():
        return prose(rng, 150).replace(" ", "| ")

    cases = {
        "plain": [(prose(rng, 150), "en", "web") for _ in range(60)],
        "marked among plain": [
            (make_symbol_heavy_text(), "en", "web") for _ in range(12)
        ],
        "marked among marked": [
            (make_symbol_heavy_text(), "en", None) for _ in range(40)
        ],
        "plain in small sources": [
            (prose(rng, 150), None, f"site {i}") for i in range(40)
        ],
        "marked in a small source": [(make_symbol_heavy_text(), None, "alone")],
        "identical": [(prose(rng, 50), "de", "mirror")] * 40,
        "only one": [(prose(rng, 50), "fr", "web")],
        "failed": [
            (text, "en", "web")
            for text in (*EDGE_CASE_TEXTS, prose(rng, 49), "once more " * 40)
        ],
    }
    rows = [
        (i or None, *row)
        for i, case_name in enumerate(cases)
        for row in cases[case_name]
    ]
    results = detect_outliers(make_documents_df(spark, rows, SCHEMA)).collect()
    rejected_cases = {"marked among plain", "marked in a small source", "failed"}
    assert Counter(
        (list(cases)[row.doc_id or 0], row.base_failed, row.kept) for row in results
    ) == {
        (case_name, case_name == "failed", case_name not in rejected_cases): len(docs)
        for case_name, docs in cases.items()
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_handles_input_with_no_valid_documents(spark, rows):
    result_df = detect_outliers(make_documents_df(spark, rows, SCHEMA))
    assert collect_sorted_rows(result_df.select("base_failed", "distance", "kept")) == [
        (True, None, False)
    ] * len(rows)


def test_job_matches_reference_counts_and_filters_by_quality(
    spark, sample_dir, sample_documents, sample_quality
):
    rows = sorted(jobs.outlier_verdicts(spark, sample_dir).collect())
    assert [row[1:6] for row in rows] == [
        by_counting(doc["text"]) for doc in sample_documents
    ]
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    scored_rows = [row for row in rows if not row.base_failed]
    bad_keep_rate, good_keep_rate = (
        np.mean(
            [row.kept for row in scored_rows if sample_quality.get(row.doc_id) == label]
        )
        for label in (0, 1)
    )
    assert bad_keep_rate < 0.1 and good_keep_rate > 0.98
