"""Numeric features for lines of text. They capture structure rather than vocabulary, so they are language-agnostic."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_ragged_bytes,
    find_run_starts,
)

# Character classes whose per-line byte fractions are features. All other bytes count as lowercase letters.
_CHAR_CLASSES = {
    "blank": b" \t\n\v\f\r",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "pause": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+=@^~",
    "separator": b"|/\\<>[]{}_",
}
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES.values())
            if byte in members
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)

FEATURES = (
    *_CHAR_CLASSES,
    "length",
    "word_length",
    "short_words",
    "stutters",
    "repeated_words",
    "repeated_pairs",
    "ends_sentence",
    "repeated_line",
)


class LineFeatures(NamedTuple):
    """Per-line features for a batch of texts, concatenated in input order.

    Attributes:
        features: One row of ``FEATURES`` per line.
        lengths: Length of each line in bytes, excluding the newline.
        bounds: Index of each text's first line, followed by the total line count. A null or empty text has one line.
    """

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split each text on newlines and compute features for every line. Requires at least one text."""
    data, text_bounds = to_ragged_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )
    line_ends = np.flatnonzero(data == ord("\n"))
    line_bounds = np.append(0, line_ends + 1)
    line_sizes = np.diff(line_bounds)
    bounds = np.searchsorted(line_bounds, text_bounds)
    line_to_text = np.repeat(np.arange(len(texts)), np.diff(bounds))

    char_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_TO_CHAR_CLASS), np.uint8
    )
    n_classes = len(_CHAR_CLASSES) + 1
    bin_indices = (
        np.repeat(np.arange(len(line_sizes)) * n_classes, line_sizes) + char_classes
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(line_sizes) * n_classes
    ).reshape(-1, n_classes)[:, :-1]

    word_starts, word_ends = (
        np.flatnonzero(np.diff(char_classes == 0, prepend=True)).reshape(-1, 2).T
    )
    n_words = np.diff(np.searchsorted(word_starts, line_bounds))
    word_to_line = np.repeat(np.arange(len(line_sizes)), n_words)
    word_codes = _factorize(
        to_binary_array(
            data[char_classes != 0], lengths_to_offsets(word_ends - word_starts)
        )
    )
    previous_codes = np.where(
        word_to_line == np.roll(word_to_line, 1), np.roll(word_codes, 1), 0
    )
    previous_codes[:1] = 0
    bigram_codes = _factorize(pa.array(previous_codes << 32 | word_codes))

    def compute_word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line[mask], minlength=len(line_sizes)) / (
            n_words + 1
        )

    line_codes = _factorize(to_binary_array(data, line_bounds))
    is_repeated = np.ones(len(line_sizes), bool)
    is_repeated[
        np.unique(line_to_text * len(line_sizes) + line_codes, return_index=True)[1]
    ] = False
    features = [
        np.sqrt(class_counts / line_sizes[:, None]),
        np.log(line_sizes) / 5,
        np.log1p((line_sizes - class_counts[:, 0]) / np.maximum(n_words, 1)) / 2,
        compute_word_fraction(word_ends - word_starts <= 3),
        compute_word_fraction(word_codes == previous_codes),
        _count_repeats_per_line(word_codes, word_to_line, n_words) / (n_words + 1),
        _count_repeats_per_line(bigram_codes, word_to_line, n_words) / (n_words + 1),
        data[line_ends - 1] == ord("."),
        is_repeated,
    ]
    return LineFeatures(
        np.column_stack(features).astype(np.float32), line_sizes - 1, bounds
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integers from 1 to 2**31. Only byte-identical values share a code."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64) + 1


def _count_repeats_per_line(
    codes: np.ndarray, word_to_line: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    keys = np.sort(word_to_line << 32 | codes)
    return n_words - np.bincount(
        word_to_line[find_run_starts(keys)], minlength=len(n_words)
    )
