"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. All but the last preserve
the input columns, including extra ones, and return an empty result for empty input. Each result is materialized as
Parquet, so losing an executor only requires rerunning its own tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.curriculum import Curriculum
from stallbook.llm.frames import materialize, unwrap_rows, word_count, wrap_rows
from stallbook.llm.jaccard_join import drop_near_duplicates
from stallbook.llm.jobs import (
    SCHEDULES,
    load_packing_vocabulary,
    train_line_classifier,
    read_table,
)
from stallbook.llm.packing import pack_documents
from stallbook.llm.parity_sketch import JaccardSimilarity
from stallbook.llm.quality import filter_by_min_score
from stallbook.llm.repeats import remove_repeats
from stallbook.storage.scratch import discard

# Low enough to catch passages of over 50 words, even short words, but high enough to skip a line of boilerplate.
MIN_REPEAT_BYTES = 200


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier scores below 0.5, including those with null or empty text.

    The score depends only on the full, untruncated text, so duplicate rows get the same result and nulls in other
    columns are ignored. A score of exactly 0.5 is kept. If no document is labelled, all non-empty texts score 0.5.
    """
    return filter_by_min_score(docs, train_line_classifier(docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group (nulls last).

    Texts are compared without truncation, and the 80% similarity threshold is inclusive. Null, empty and blank texts
    never match other documents. Rows with the same id and text are deduplicated to one.
    """
    return drop_near_duplicates(docs, JaccardSimilarity(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, and drop documents left with no words as a result.

    Every occurrence is removed, even within one text or across duplicate rows. Null and empty texts and those shorter
    than ``MIN_REPEAT_BYTES`` are unchanged. ``n_chars`` is recomputed, and is null for a null text.
    """
    return remove_repeats(docs, MIN_REPEAT_BYTES).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def order_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time the source mix samples a document, in training order. Ties go to the smaller id.

    Null, empty and blank texts are never sampled, and long texts are never split. A null source is treated as a
    separate source. Duplicate rows and rows with null ids are treated as ordinary documents.
    """
    wrapped_docs = wrap_rows(docs, doc_id="doc_id", source="source")
    return unwrap_rows(
        Curriculum(SCHEDULES, whole_documents=True).arrange(
            wrapped_docs, word_count("row.text")
        )
    )


def pack_in_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, assigning sequence ids in storage order.

    A null or empty text yields only the end token, and a long text spans as many sequences as needed. Duplicate rows
    are each packed, and null ids are preserved. Other columns are ignored.
    """
    file_name = F.input_file_name()
    storage_order = [
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    return pack_documents(docs, load_packing_vocabulary(), order=storage_order)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", order_by_curriculum),
    ("packing", pack_in_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed output."""
    docs = read_table(spark, sf_dir, "documents")
    stale_outputs = []
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
        discard(*stale_outputs)
        stale_outputs = [docs]
    return docs
