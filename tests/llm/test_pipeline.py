"""Test that each pipeline stage handles its injected defects and preserves clean documents. All data is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stallbook.storage.scratch import stage
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    reference_token_ids,
    prose,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def write_corpus(spark, folder, rows, labels):
    docs_df = make_documents_df(spark, rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def run_stages(spark, docs_df, folder):
    outputs, input_dtypes = [], docs_df.dtypes
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, str(folder)))
        outputs.append(docs_df)
    return outputs


def test_each_stage_handles_injected_defects(spark, tmp_path, many_tasks):
    rng = random.Random(22)
    clean = {doc_id: prose(rng, rng.randint(60, 400)) for doc_id in range(150)}
    passage = prose(rng, 51)
    junk = {
        doc_id: prose(rng, 200).replace(" ", "$$$ ") for doc_id in range(200, 240)
    } | {240: None, 241: ""}
    clean[1] = prose(rng, 20_000)
    duplicates = {300: clean[0], 301: replace_random_words(rng, clean[1], 100)}
    with_passage = {
        400: f"{prose(rng, 90)}<{passage}>",
        401: f"[{passage}]{prose(rng, 90)}",
    }
    texts = clean | junk | duplicates | with_passage
    rows = [
        (doc_id, text, None, ["a", "b", "b", "c", None][doc_id % 5])
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in [*clean, *junk][::2]]
    outputs = run_stages(
        spark, write_corpus(spark, tmp_path, [*rows, rows[5]], labels), tmp_path
    )
    filtered, deduplicated, trimmed, mixed, segments = (
        output.collect() for output in outputs
    )

    assert sorted(row[:2] for row in filtered) == sorted(
        [*(clean | duplicates | with_passage).items(), rows[5][:2]]
    )
    assert sorted(row[:2] for row in deduplicated) == sorted(
        (clean | with_passage).items()
    )
    expected = clean | {
        doc_id: text.replace(passage, "") for doc_id, text in with_passage.items()
    }
    assert sorted(row[:2] for row in trimmed) == sorted(expected.items())
    assert all(
        row.n_chars == len(row.text) and row.position == row.row == "extra"
        for row in trimmed
    )

    sample_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) < set(trimmed) and 1 < max(sample_counts.values()) <= 3
    lengths = dict(
        zip(
            expected,
            map(len, reference_token_ids("word_bpe_49k.json", expected.values(), 1)),
            strict=True,
        )
    )
    packed_tokens = sum(
        (Counter({seg.doc_id: seg.length}) for seg in segments), Counter()
    )
    assert packed_tokens == {
        doc_id: count * lengths[doc_id] for doc_id, count in sample_counts.items()
    }

    # The third source's weight rises over training while the first's falls, so their shares should shift accordingly.
    source_order = [
        seg.doc_id % 5
        for seg in sorted(segments, key=lambda seg: seg.sequence_id)
        if not seg.start
    ]
    early = Counter(source_order[: len(source_order) // 2])
    late = Counter(source_order[len(source_order) // 2 :])
    assert early[0] > late[0] and early[3] < late[3]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_each_stage_handles_empty_and_edge_case_input(spark, tmp_path, texts):
    rows = [(i or None, text, None, None) for i, text in enumerate(texts)]
    docs_df = write_corpus(spark, tmp_path, rows * 2, [])
    counts = [
        transform(spark, docs_df, str(tmp_path)).count()
        for _, transform in corpus_pipeline.STAGES
    ]
    assert counts == ([12, 8, 16, 10, 16] if texts else [0] * 5)


def test_deduplication_keeps_smallest_id_at_similarity_threshold(spark, tmp_path):
    words = [f"word{i}" for i in range(104)]
    # These have 100, 80 and 63 shingles, so only the first two reach a Jaccard similarity of 0.8.
    full, similar, distinct = (" ".join(words[:count]) for count in (104, 84, 67))
    docs_df = make_documents_df(
        spark,
        [
            (None, full),
            (7, full),
            (4, similar),
            (9, distinct),
            (1, None),
            (1, None),
            (2, None),
        ],
    )
    deduplicated_df = corpus_pipeline.keep_one_per_group(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (1, None),
        (2, None),
        (4, similar),
        (9, distinct),
    ]


def test_removes_all_occurrences_of_repeated_passage_and_recomputes_n_chars(
    spark, tmp_path
):
    rng = random.Random(23)
    width = corpus_pipeline.MIN_REPEAT_BYTES
    duplicate, passage, short = (
        rng.randbytes(width).hex()[:length] for length in (width, width, width - 1)
    )
    rows = [
        (1, duplicate),
        (1, duplicate),
        (2, f"é{passage}-{passage}."),
        (3, short),
        (3, short),
        (4, None),
        (None, ""),
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )
    trimmed_df = corpus_pipeline.cut_repeated_passages(
        spark, docs_df, str(tmp_path)
    ).select("doc_id", "text", "n_chars")
    assert collect_sorted_rows(trimmed_df) == [
        (None, "", 0),
        (2, "é-.", 3),
        *[(3, short, width - 1)] * 2,
        (4, None, None),
    ]


def test_full_pipeline_drops_low_quality_documents_and_packs_efficiently(
    spark, sample_dir, sample_quality
):
    segments = corpus_pipeline.run(spark, sample_dir).collect()
    assert {sample_quality.get(seg.doc_id) for seg in segments} == {None, 1}
    assert sum(seg.length for seg in segments) > 0.98 * 2048 * len(
        {seg.sequence_id for seg in segments}
    )
