"""A quality classifier that scores each line in the context of its neighbours and aggregates the scores per document.

Labels are given per document, and each line inherits its document's label. From those sequences alone, the CRF would
learn that quality never changes within a text, so it is trained on concatenated passages from different documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stallbook.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    rechunk_batches,
    concat_ranges,
)
from stallbook.llm.crf import Chains, LineCrf
from stallbook.llm.frames import map_batches, select_aliased, materialize
from stallbook.llm.line_features import FEATURES, extract_line_features
from stallbook.storage.scratch import scratch_scope

_QUALITY_SCORE_TYPE = pa.struct(
    {"score": pa.float64(), "line_scores": pa.list_(pa.float32())}
)
_EXAMPLE_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "quality": pa.int32(),
        "lines": pa.int64(),
        "features": pa.binary(),
    }
)

_FEATURE_BATCH_BYTES = 1 << 18
_SCORE_BATCH_BYTES = 1 << 22

_PASSAGE_LINES = 8
_PASSAGES_PER_CHAIN = 4


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 5_000,
    max_lines: int = 200_000,
    seed: int = 0,
) -> LineCrf:
    """Train a model on the ``text`` of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Training uses at most ``max_documents`` whole documents, sampled by a hash of the id, with at most ``max_lines``
    lines in total. Only their line features are collected, so driver memory is bounded.

    Rows with a null id, label or text, or an empty text, are skipped. Conflicting labels resolve to 0 (low quality).
    With no training data, the model scores every line 0.5. Other columns are ignored.
    """
    labels = select_aliased(
        labels, doc_id="doc_id", quality=F.col("quality").cast("int")
    ).where("quality in (0, 1)")
    doc_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        doc_labels.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .orderBy("draw")
        .limit(max_documents)
    )
    with scratch_scope():
        texts = (
            docs.select("doc_id", "text")
            .join(F.broadcast(materialize(sampled_labels)), "doc_id")
            .where("text != ''")
        )
        examples = map_batches(
            texts.select("draw", "quality", "text"),
            _featurize_examples,
            _EXAMPLE_SCHEMA,
        )
        examples = materialize(examples.where(F.col("lines") <= max_lines))
        line_counts = examples.groupBy("draw").agg(F.sum("lines").alias("lines"))
        within_budget = line_counts.withColumn(
            "lines", F.sum("lines").over(Window.orderBy("draw"))
        )
        within_budget = within_budget.where(F.col("lines") <= max_lines).select("draw")
        sample = examples.join(F.broadcast(within_budget), "draw").toArrow()
    return LineCrf.fit(
        *_build_training_chains(
            sample.sort_by([("draw", "ascending"), ("features", "ascending")]), seed
        )
    )


def predict_quality(text: Column | str, model: LineCrf) -> Column:
    """Return a struct of ``line_scores`` (per-line probability of high quality) and ``score`` (length-weighted mean).

    The result depends on the whole text and on no other column or row. A null or empty text scores 0.
    """
    return F.arrow_udf(
        lambda texts: _score_texts(texts, model), from_arrow_type(_QUALITY_SCORE_TYPE)
    )(text)


def score_documents(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Return ``doc_id`` and the ``predict_quality`` fields for each row's ``text``, including duplicates and null ids.

    A null or empty text scores 0, and long texts are not truncated. Empty input yields empty output. Other columns
    are ignored.
    """
    return select_aliased(
        docs, doc_id="doc_id", verdict=predict_quality("text", model)
    ).select("doc_id", "verdict.*")


def filter_by_min_score(
    docs: DataFrame, model: LineCrf, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose ``score_documents`` score is at least ``min_score``, with all columns unchanged."""
    return docs.where(predict_quality("text", model).score >= min_score)


def _featurize_examples(batches: Batches) -> Batches:
    for batch in rechunk_batches(batches, "text", _FEATURE_BATCH_BYTES):
        lines = extract_line_features(batch["text"])
        features = to_binary_array(lines.features.ravel(), lines.bounds * len(FEATURES))
        yield pa.record_batch(
            [batch["draw"], batch["quality"], np.diff(lines.bounds), features],
            schema=_EXAMPLE_SCHEMA,
        )


def _build_training_chains(sample: pa.Table, seed: int) -> tuple[Chains, np.ndarray]:
    """Split documents into passages, shuffle and concatenate them into chains, and return the chains and labels."""
    features = (
        to_ragged_bytes(sample["features"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, len(FEATURES))
    )
    line_counts = sample["lines"].to_numpy()
    passage_counts = -(-line_counts // _PASSAGE_LINES)
    starts = np.repeat(
        lengths_to_offsets(line_counts)[:-1], passage_counts
    ) + _PASSAGE_LINES * concat_ranges(np.zeros_like(passage_counts), passage_counts)
    order = np.random.default_rng(seed).permutation(len(starts))
    lengths = np.diff(starts, append=len(features))[order]
    line_indices = concat_ranges(starts[order], lengths)
    bounds = np.append(
        lengths_to_offsets(lengths)[:-1:_PASSAGES_PER_CHAIN], len(line_indices)
    )
    return (
        Chains(features[line_indices], bounds),
        np.repeat(sample["quality"].to_numpy(), line_counts)[line_indices],
    )


def _score_texts(texts: pa.Array, model: LineCrf) -> pa.Array:
    predictions = [pa.array([], _QUALITY_SCORE_TYPE)]
    for batch in rechunk_batches(
        [pa.record_batch({"text": texts})], "text", _SCORE_BATCH_BYTES
    ):
        feature_chunks = [
            extract_line_features(chunk["text"])
            for chunk in rechunk_batches([batch], "text", _FEATURE_BATCH_BYTES)
        ]
        bounds = lengths_to_offsets(
            np.concatenate([np.diff(lines.bounds) for lines in feature_chunks])
        )
        lengths = np.concatenate([lines.lengths for lines in feature_chunks])
        line_scores = model.marginals(
            Chains(np.concatenate([lines.features for lines in feature_chunks]), bounds)
        )
        doc_scores = np.add.reduceat(line_scores * lengths, bounds[:-1]) / np.maximum(
            np.add.reduceat(lengths, bounds[:-1]), 1
        )
        columns = [
            np.minimum(doc_scores, 1),
            pa.ListArray.from_arrays(bounds, line_scores.astype(np.float32)),
        ]
        predictions.append(
            pa.StructArray.from_arrays(columns, fields=list(_QUALITY_SCORE_TYPE))
        )
    return pa.concat_arrays(predictions)
