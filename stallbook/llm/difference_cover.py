"""Suffix array construction using the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_KEY_BITS = 63
_COMPARE_BATCH_SIZE = 4096


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``symbols`` must be positive."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    text = np.zeros(length + 3, np.int64)
    text[:length] = symbols

    # Sort the triples at positions 1 and 2 mod 3. An empty sentinel triple separates the two halves of the sample.
    sample = np.concatenate(
        [np.arange(1, length + (length % 3 == 1), 3), np.arange(2, length, 3)]
    )
    order, triples = _sort_with_indices(
        _pack_sort_keys(
            _pack_sort_keys(text[sample], text[sample + 1]), text[sample + 2]
        )
    )

    # Rank the triples. Break any ties by recursively sorting the suffixes of the rank sequence.
    ranks = np.ones(len(sample), np.int64)
    ranks[order[1:]] = 1 + np.cumsum(triples[1:] != triples[:-1])
    if ranks[order[-1]] < len(sample):
        order = build_suffix_array(ranks)
    sorted_sample = sample[order]
    return _merge_unsampled_suffixes(
        text, length, sorted_sample[sorted_sample < length]
    )


def shares_prefix_with_neighbour(
    data: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the sorted suffixes that share their first ``width`` bytes with an adjacent suffix."""
    prefixes = sliding_window_view(data, width)
    same_as_next = np.zeros(len(starts) + 1, bool)
    for batch_start in range(0, len(starts) - 1, _COMPARE_BATCH_SIZE):
        batch = prefixes[starts[batch_start : batch_start + _COMPARE_BATCH_SIZE + 1]]
        same_as_next[batch_start + 1 : batch_start + len(batch)] = (
            batch[:-1] == batch[1:]
        ).all(axis=1)
    return same_as_next[:-1] | same_as_next[1:]


def _merge_unsampled_suffixes(
    text: np.ndarray, length: int, sorted_sample: np.ndarray
) -> np.ndarray:
    """Sort the suffixes starting at multiples of three and merge them into ``sorted_sample``.

    Comparing an unsampled suffix with a sampled one takes at most two symbols, after which both have known ranks.
    """
    rank = np.zeros(length + 3, np.int64)
    rank[sorted_sample] = np.arange(1, len(sorted_sample) + 1)
    one_symbol_keys = _pack_sort_keys(text[:-1], rank[1:])
    two_symbol_keys = _pack_sort_keys(text[:-2], one_symbol_keys[1:])
    unsampled = 3 * _sort_with_indices(one_symbol_keys[:length:3])[0]
    is_mod1 = sorted_sample % 3 == 1
    positions = np.arange(len(unsampled))
    positions += np.searchsorted(
        one_symbol_keys[sorted_sample[is_mod1]], one_symbol_keys[unsampled]
    )
    positions += np.searchsorted(
        two_symbol_keys[sorted_sample[~is_mod1]], two_symbol_keys[unsampled]
    )
    merged = np.full(length, -1)
    merged[positions] = unsampled
    merged[merged < 0] = sorted_sample
    return merged


def _pack_sort_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack each pair into one order-preserving integer key, falling back to ranks if the values would overflow."""
    if _max_bit_length(major) + _max_bit_length(minor) > _KEY_BITS:
        major, minor = (
            np.unique(values, return_inverse=True)[1] for values in (major, minor)
        )
    return major << _max_bit_length(minor) | minor


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and sorted keys. Packing indices into the keys is several times faster than argsort."""
    index_bits = len(keys).bit_length()
    if _max_bit_length(keys) + index_bits > _KEY_BITS:
        order = np.argsort(keys)
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max()).bit_length()
