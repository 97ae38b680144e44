"""Exact substring deduplication: remove every repeated string of a given length using a sharded suffix array.

A window is the first ``width`` bytes of a suffix. Only suffixes with equal windows need to be compared, so the
suffix array is split into shards that colocate them, and no step requires a global sort:

1. A window's anchor (minimizer) is the smallest hash among its substrings of half its length. Equal windows share an
   anchor, as do most adjacent windows. A run of windows with the same anchor forms a segment, stored as one row.
2. A segment whose anchor occurs only once can't contain a repeat and is filtered out. Identical segments are shuffled
   once and sorted at most twice, so a passage found in a third of all documents costs no more than any other.
3. Segments are partitioned by anchor. Each shard's suffix array is built with the difference-cover algorithm, and a
   window is repeated if it equals that of an adjacent suffix. Only these exact matches are removed.
4. If one anchor's segments exceed the shard size, they are split up by recomputing anchors on longer substrings.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.batches import (
    Batches,
    lengths_to_offsets,
    to_ragged_bytes,
    rechunk_batches,
    concat_ranges,
    find_run_starts,
    slice_by_size,
)
from stallbook.llm.difference_cover import (
    shares_prefix_with_neighbour,
    build_suffix_array,
)
from stallbook.llm.frames import (
    ROW_KEY,
    WORD_PATTERN,
    with_hash_join_hint,
    bind_once,
    map_batches,
    select_aliased,
    row_key,
    materialize,
    materialize_with_metrics,
    unwrap_rows,
    wrap_rows,
)
from stallbook.operators.joins import skew_join
from stallbook.storage.scratch import discard

# Identical segments are deduplicated into a single variant.
_VARIANT_KEY = ["anchor", "fingerprint"]
_SEGMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        [*ROW_KEY, "copies", "offset", "length", *_VARIANT_KEY, "sightings"], pa.int64()
    )
)
_SPAN_SCHEMA = pa.schema(dict.fromkeys([*_VARIANT_KEY, "start", "end"], pa.int64()))

# Batch sizes in bytes of text, chosen so that the working arrays fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 24_000

_SHARD_BYTES = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15
_NARROWING_FACTOR = 4


def find_repeats(
    docs: DataFrame, width: int = 400, *, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Mark every byte of ``text`` covered by a ``width``-byte string that also occurs elsewhere in ``docs``.

    Texts are encoded as UTF-8. Occurrences may be in the same document and may overlap, and all of them are marked.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal marked runs as ``spans`` of byte offsets ``start`` and
    ``end``, and the remaining bytes as ``kept_bytes``.

    Null texts are treated as empty, texts under ``width`` bytes have no repeats, and long texts are not truncated.
    Duplicate rows count as repeats. Every row is returned, including those with a null or duplicate id. Empty input
    yields empty output. Other columns are ignored.
    """
    data = _to_utf8_bytes("row.text")
    spans = F.col("spans")
    return select_aliased(
        _with_spans(docs.select("doc_id", "text"), width, shard_bytes),
        doc_id="row.doc_id",
        n_bytes=F.length(data).cast("bigint"),
        n_removed=F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda total, span: total + span.end - span.start,
        ),
        spans=spans,
        kept_bytes=bind_once(data, lambda data: _remove_spans(data, spans)).cast(
            "binary"
        ),
    )


def remove_repeats(
    docs: DataFrame, width: int = 400, *, shard_bytes: int = _SHARD_BYTES
) -> DataFrame:
    """Remove the spans marked by ``find_repeats`` from ``text``, including any partially marked character.

    Documents left with no words after removal are dropped. Texts without repeats, including null and empty ones, and
    all other columns are unchanged.
    """
    has_repeats = F.size("spans") > 0
    remaining_text = bind_once(
        _to_utf8_bytes("row.text"),
        lambda data: _remove_spans(
            data, _align_to_char_boundaries(data, F.col("spans"))
        ),
    )
    annotated = _with_spans(docs, width, shard_bytes).withColumn(
        "rest", F.when(has_repeats, remaining_text)
    )
    return unwrap_rows(
        annotated.where(~has_repeats | F.col("rest").rlike(WORD_PATTERN)),
        text=F.coalesce("rest", "row.text"),
    )


def _to_utf8_bytes(column_name: str) -> Column:
    return F.coalesce(column_name, F.lit("")).cast("binary")


def _with_spans(docs: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    key = row_key("doc_id", "text")
    texts = select_aliased(
        docs, **key, copies=F.lit(1).cast("bigint"), data=_to_utf8_bytes("text")
    ).where(F.length("data") >= width)
    raw_spans = _find_repeated_spans(texts, width, max(width // 2, 1), shard_bytes)
    spans = materialize(_merge_spans_per_document(raw_spans))
    discard(raw_spans)
    annotated = wrap_rows(docs, **key).join(with_hash_join_hint(spans), ROW_KEY, "left")
    return annotated.withColumn("spans", F.coalesce("spans", F.array()))


def _find_repeated_spans(
    texts: DataFrame, width: int, choices: int, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans covering repeated windows. An anchor is the minimum of ``choices`` hashes."""
    segments = materialize(
        map_batches(
            texts,
            partial(_split_into_segments, width=width, choices=choices),
            _SEGMENT_SCHEMA,
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings")
    )
    repeated_anchors = materialize(
        anchor_counts.where("sightings > 1").select("anchor")
    )
    candidates = materialize(
        skew_join(
            segments.drop("sightings"),
            repeated_anchors,
            ["anchor"],
            "left_semi",
            by=["id", "offset"],
        )
    )
    discard(segments, repeated_anchors)

    first_occurrence = F.min(F.struct(*ROW_KEY, "offset", "length")).alias("place")
    variants = candidates.groupBy(*_VARIANT_KEY).agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    variants = materialize(variants.select(*_VARIANT_KEY, "copies", "place.*"))
    needs_split = (F.sum("length") > shard_bytes) & F.lit(choices > 1)
    skewed_anchors = (
        variants.groupBy("anchor").agg(needs_split.alias("crowded")).where("crowded")
    )
    skewed_anchors, metrics = materialize_with_metrics(
        skewed_anchors, anchors=F.count("*")
    )
    variants_with_data = materialize(
        _with_segment_bytes(
            skew_join(variants, skewed_anchors, ["anchor"], "left", by=["fingerprint"]),
            texts,
        )
    )

    shards = (
        variants_with_data.where("crowded is null")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    variant_spans = materialize(
        map_batches(shards, partial(_search_shards, width=width), _SPAN_SCHEMA)
    )
    if metrics["anchors"]:
        skewed_variants = (
            variants_with_data.where("crowded")
            .select(*_VARIANT_KEY, "copies", "data")
            .toDF(*texts.columns)
        )
        variant_spans = variant_spans.union(
            _find_repeated_spans(
                skewed_variants,
                width,
                max(choices // _NARROWING_FACTOR, 1),
                shard_bytes,
            )
        )
    segment_spans = skew_join(
        candidates, variant_spans, _VARIANT_KEY, by=["id", "offset"]
    )
    spans = materialize(
        segment_spans.selectExpr(
            *ROW_KEY, "`offset` + start as start", "`offset` + end as end"
        )
    )
    discard(candidates, variants, skewed_anchors, variants_with_data)
    return spans


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each segment's bytes as ``data``. Segments are grouped by text first, so each text is joined only once."""
    segment_struct = F.struct(*segments.drop(*ROW_KEY).columns)
    segments_by_text = segments.groupBy(*ROW_KEY).agg(
        F.collect_list(segment_struct).alias("wishes")
    )
    joined = (
        texts.drop("copies")
        .join(with_hash_join_hint(segments_by_text), ROW_KEY)
        .dropDuplicates(ROW_KEY)
    )

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "wishes",
            lambda segment: segment.withField(
                "data", F.substr(data, segment.offset + 1, segment.length)
            ),
        )

    return joined.select(F.inline(bind_once(F.col("data"), extract_segments))).drop(
        "offset", "length"
    )


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per document."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens_run", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    with_run_ids = with_run_starts.withColumn(
        "run", F.count_if("opens_run").over(doc_window)
    )
    runs = with_run_ids.groupBy(*ROW_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted spans. The result is typed as a string but may not be valid UTF-8."""
    starts = F.array_prepend(spans.end, F.lit(0).cast("bigint"))
    ends = F.array_append(spans.start, F.length(data).cast("bigint"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, "")


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Expand each span to the nearest UTF-8 character boundaries."""

    def find_char_boundary(offset: Column, step: int) -> Column:
        positions = F.sequence(offset, offset + 3 * step)
        return F.get(
            F.filter(
                positions,
                lambda pos: ~F.substr(data, pos + 1, F.lit(1)).between(
                    b"\x80", b"\xbf"
                ),
            ),
            0,
        )

    def expand_span(span: Column) -> Column:
        start = find_char_boundary(span.start, -1)
        end = find_char_boundary(span.end, 1)
        return F.struct(
            F.coalesce(start, span.start).alias("start"),
            F.coalesce(end, span.end).alias("end"),
        )

    return F.transform(spans, expand_span)


def _split_into_segments(batches: Batches, width: int, choices: int) -> Batches:
    find_anchor_runs = _AnchorFinder(width, choices)
    for batch in rechunk_batches(batches, "data"):
        data, bounds = to_ragged_bytes(batch["data"])
        run_starts, anchors = find_anchor_runs(data)

        # Split runs at text starts and where windows would overrun a text. Also cap the long runs from periodic text.
        past_last_window = bounds[1:] - width + 1
        split_points = np.unique(
            np.concatenate([run_starts, bounds[:-1], past_last_window])
        )
        segment_counts = -(-np.diff(split_points) // width)
        starts = np.repeat(split_points[:-1], segment_counts) + width * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        ends = np.append(starts[1:], split_points[-1]) + width - 1
        text_indices = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts < past_last_window[text_indices]
        starts, ends, text_indices = (
            starts[in_bounds],
            ends[in_bounds],
            text_indices[in_bounds],
        )

        segments = list(
            map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
        )
        fingerprints = np.fromiter(
            map(xxhash.xxh3_64_intdigest, segments), np.uint64
        ).view(np.int64)
        maybe_periodic = np.fromiter(
            (_may_have_internal_repeat(segment, width) for segment in segments), bool
        )
        ids, hashes, copies = (
            batch[name].to_numpy()[text_indices] for name in (*ROW_KEY, "copies")
        )
        location_columns = [
            ids,
            hashes,
            copies,
            starts - bounds[text_indices],
            ends - starts,
        ]
        anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
        yield pa.record_batch(
            [*location_columns, anchors, fingerprints, copies + maybe_periodic],
            schema=_SEGMENT_SCHEMA,
        )


def _may_have_internal_repeat(segment: bytes, width: int) -> bool:
    """Check whether the bytes shared by all of a segment's windows recur in it, as they must if two windows match."""
    shared_bytes = segment[-width:width]
    return segment.find(shared_bytes) != segment.rfind(shared_bytes)


class _AnchorFinder:
    """Finds the anchor of every window with a polynomial rolling hash and a sliding minimum."""

    def __init__(self, width: int, choices: int):
        self._width, self._choices = width, choices
        max_length = _HASH_BATCH_SIZE + width + 1
        self._powers = (
            np.full(max_length, _HASH_BASE, np.uint64).cumprod().view(np.int64)
        )
        self._inverse_powers = (
            np.full(max_length, pow(_HASH_BASE, -1, 2**64), np.uint64)
            .cumprod()
            .view(np.int64)
        )

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor of each run of windows that share an anchor."""
        starts, anchors = [], []
        for batch_start in range(0, len(data) - self._width + 1, _HASH_BATCH_SIZE):
            overlap = min(batch_start, 1)
            minima = self._anchors(
                data[
                    batch_start
                    - overlap : batch_start
                    + _HASH_BATCH_SIZE
                    + self._width
                    - 1
                ]
            )
            run_starts = find_run_starts(minima)[overlap:]
            starts.append(batch_start - overlap + run_starts)
            anchors.append(minima[run_starts])
        return np.concatenate(starts), np.concatenate(anchors)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        ngram_size = self._width - self._choices + 1
        prefix_sums = lengths_to_offsets(data * self._inverse_powers[: len(data)])
        minima = (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]) * self._powers[
            ngram_size : len(data) + 1
        ]
        covered = 1
        while covered < self._choices:
            step = min(covered, self._choices - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima


def _search_shards(batches: Batches, width: int) -> Batches:
    """Search rows sorted by anchor. Shards hold whole anchor groups, so each batch's last group is carried over."""
    pending: list[pa.RecordBatch] = []
    for batch in rechunk_batches(batches, "data"):
        rows = pa.concat_batches([*pending, batch])
        group_starts = find_run_starts(rows["anchor"].to_numpy())
        shards = slice_by_size(
            np.diff(to_ragged_bytes(rows["data"])[1][group_starts]), _SORT_BATCH_SIZE
        )
        if span_batches := [
            _search_shard(rows[group_starts[start] : group_starts[end]], width)
            for start, end in shards
        ]:
            yield pa.concat_batches(span_batches)
        pending = [rows[group_starts[-1] :]]
    yield from (_search_shard(rows, width) for rows in pending)


def _search_shard(variants: pa.RecordBatch, width: int) -> pa.RecordBatch:
    duplicates = variants["data"].filter(variants["copies"].to_numpy() > 1)
    data, bounds = to_ragged_bytes(pa.concat_arrays([variants["data"], duplicates]))
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(bounds[:-1], np.diff(bounds) - width + 1)] = True
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[is_window_start[suffixes]]
    repeat_offsets = np.sort(
        suffixes[
            shares_prefix_with_neighbour(data, suffixes, width)
            & (suffixes < bounds[len(variants)])
        ]
    )

    # Merge consecutive windows of the same segment into one span.
    segment_indices = np.searchsorted(bounds, repeat_offsets, "right") - 1
    run_starts = find_run_starts(
        repeat_offsets - np.arange(len(repeat_offsets)) + segment_indices
    )
    starts = repeat_offsets[run_starts] - bounds[segment_indices[run_starts]]
    ends = starts + np.diff(run_starts, append=len(repeat_offsets)) + width - 1
    return pa.record_batch(
        [
            *variants.select(_VARIANT_KEY).take(segment_indices[run_starts]).columns,
            starts,
            ends,
        ],
        schema=_SPAN_SCHEMA,
    )
