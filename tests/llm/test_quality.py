"""Test the CRF's marginals, gradient and line-level quality classification. The junk text is synthetic."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stallbook.llm import jobs
from stallbook.llm.crf import Chains, LineCrf
from stallbook.llm.line_features import FEATURES, extract_line_features
from stallbook.llm.quality import (
    fit_quality_model,
    filter_by_min_score,
    score_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose

LABELS_SCHEMA = "doc_id long, quality int"
BOUNDS = np.array([0, 1, 6, 9])


def junk(rng, words):
    text = prose(rng, words)
    return rng.choice(
        [text.upper().replace(" ", "!! "), text.replace(" ", "### "), "again " * words]
    )


def make_random_crf(seed):
    rng = np.random.default_rng(seed)
    return LineCrf(rng.normal(size=7), rng.normal(size=(2, 2))), Chains(
        rng.normal(size=(9, 2)), BOUNDS
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    texts = [
        (prose if doc_id % 3 else junk)(rng, rng.randint(10, 300))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    labels += [(1, 1), (2, None), (None, 0), (300, 1), (999, 0)]
    docs_df = make_documents_df(spark, [*enumerate([*texts, None]), (1, texts[1])])
    return fit_quality_model(
        docs_df,
        make_documents_df(spark, labels, LABELS_SCHEMA),
        max_documents=250,
        max_lines=1200,
    )


def test_marginals_and_likelihood_match_brute_force():
    crf, chains = make_random_crf(18)
    emissions = chains.context @ crf.weights
    labels = np.array([1, 0, 0, 1, 1, 0, 1, 1, 0])
    marginals = []
    loss = 0
    for start, end in itertools.pairwise(BOUNDS):
        paths = np.array(list(itertools.product((0, 1), repeat=end - start)))
        potentials = np.exp(
            paths @ emissions[start:end]
            + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(potentials @ paths / potentials.sum())
        loss -= np.log(
            potentials[(paths == labels[start:end]).all(axis=1)].item()
            / potentials.sum()
        )
    assert crf.marginals(chains) == pytest.approx(marginals)
    assert crf.loss(chains, labels)[0] == pytest.approx(loss)


def test_gradient_matches_finite_differences():
    crf, chains = make_random_crf(19)
    labels = np.array([0, 1, 1, 0, 1, 0, 0, 0, 1])
    loss, gradient = crf.loss(chains, labels)
    perturbed = (
        LineCrf(crf.weights + d[:7], crf.transitions + d[7:].reshape(2, 2))
        for d in 1e-7 * np.eye(11)
    )
    assert gradient == pytest.approx(
        [(p.loss(chains, labels)[0] - loss) / 1e-7 for p in perturbed], abs=1e-4
    )


def test_line_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "go go go\ngo go go", "go", "A!.\n"]
    batched = extract_line_features(pa.array(texts))
    unbatched = [
        extract_line_features(pa.array([text], pa.string())).features for text in texts
    ]
    assert np.array_equal(batched.features, np.concatenate(unbatched))
    second_line = dict(zip(FEATURES, unbatched[-3][1], strict=True))
    assert (
        second_line["stutters"],
        second_line["repeated_words"],
        second_line["repeated_line"],
    ) == (0.5, 0.5, 1)


@pytest.mark.parametrize(
    "stem", ["https://a.test/", "пере", "x" * 300], ids=["link", "cyrillic", "long"]
)
def test_repetition_features_compare_all_bytes_of_each_word(stem):
    lines = [
        " ".join(stem + suffix for suffix in suffixes)
        for suffixes in ("abcde", "ababb")
    ]
    columns = [
        FEATURES.index(name)
        for name in ("stutters", "repeated_words", "repeated_pairs")
    ]
    ratios = extract_line_features(pa.array(["\n".join(lines)])).features[:, columns]
    assert ratios == pytest.approx(np.array([[0, 0, 0], [1, 3, 1]]) / 6)


def test_mixed_document_lines_are_classified_and_weighted_by_length(spark, model):
    rng = random.Random(20)
    lines = [
        (generate(rng, 25).replace("\n", " "), generate is prose)
        for generate in [prose] * 6 + [junk] * 3 + [prose] * 4
    ]
    (row,) = score_documents(
        make_documents_df(spark, [(1, "\n".join(line for line, _ in lines))]), model
    ).collect()
    assert [score > 0.5 for score in row.line_scores] == [
        is_prose for _, is_prose in lines
    ]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line.encode()) for line, _ in lines])
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(21)
    clean_text = prose(rng, 80)
    long_text = prose(rng, 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, clean_text),
        (20, clean_text),
        (None, clean_text),
        (21, long_text),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (22, f"{long_text}\n{junk(rng, 90_000)}")]
    )
    scores = [row.score for row in score_documents(docs_df, model).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[:2] == [0, 0]
    filtered_df = filter_by_min_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()][-4:] == [20, 20, None, 21]


def test_empty_training_set_yields_neutral_scores(spark):
    untrained_model = fit_quality_model(
        make_documents_df(spark, []), make_documents_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_documents(make_documents_df(spark, [(1, "a\nb")]), untrained_model)
        .first()
        .score
        == 0.5
    )
    assert score_documents(make_documents_df(spark, []), untrained_model).isEmpty()


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, sample_quality, tmp_path
):
    rows = sorted(jobs.quality_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in sample_quality
    }
    assert (
        np.mean(
            [
                predicted == sample_quality[doc_id]
                for doc_id, predicted in held_out.items()
            ]
        )
        > 0.98
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": quality ^ (doc_id in held_out)}
        for doc_id, quality in sample_quality.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert sorted(jobs.quality_scores(spark, str(tmp_path)).collect()) == rows
