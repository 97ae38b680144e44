"""Vectorized encoding and decoding of token ids with canonical, length-limited Huffman codes.

Code lengths are computed with package-merge (Larmore and Hirschberg, 1990) and fully determine the canonical code.
Decoding uses a lookup table. It is sequential within a block, so it is vectorized across blocks.
"""

from functools import cached_property

import numpy as np

from stallbook.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

# A code must fit in the 32-bit window starting at its first byte.
MAX_CODE_BITS = 25

_LENGTH_BITS = 5


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits``. Ids with a zero count get length 0 (no code)."""
    used_ids = np.flatnonzero(counts)
    if len(used_ids) > 1 << max_bits or max_bits > MAX_CODE_BITS:
        raise ValueError(
            f"codes of at most {max_bits} bits can't be used for {len(used_ids)} ids"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    packages, levels = counts[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([counts[used_ids], packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(used_ids))
        packages = merged[order[:-1:2]] + merged[order[1::2]]

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def blocks_per_document(doc_lengths: np.ndarray, block_ids: int) -> np.ndarray:
    return -(-doc_lengths // block_ids)


def block_starts(doc_lengths: np.ndarray, block_ids: int) -> np.ndarray:
    """Return each block's token offset in the concatenated documents. Every document starts a new block."""
    n_blocks = blocks_per_document(doc_lengths, block_ids)
    return np.repeat(
        lengths_to_offsets(doc_lengths)[:-1], n_blocks
    ) + block_ids * concat_ranges(np.zeros_like(n_blocks), n_blocks)


class HuffmanCode:
    """A canonical Huffman code built from code lengths. Codes are assigned by ascending length, then token id."""

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = lengths
        self.block_ids = block_ids
        self._longest = int(lengths.max())
        self._ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        self._table_rows = 1 << (self._longest - lengths[self._ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each token id, left-aligned in a uint64."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._table_rows)[:-1].astype(
            np.uint64
        ) << (64 - self._longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping lookahead bits to a packed token id and code length."""
        return np.repeat(
            (self._ids << _LENGTH_BITS | self.lengths[self._ids]).astype(np.uint32),
            self._table_rows,
        )

    def encode(
        self, ids: np.ndarray, doc_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty documents of ``doc_lengths`` tokens each, starting every document on a byte boundary.

        Returns the encoded bytes, the documents' byte boundaries, and each block's bit offset within its document.
        """
        ids = ids.astype(np.intp)
        bounds = lengths_to_offsets(doc_lengths)
        unpadded_offsets = lengths_to_offsets(self.lengths[ids])
        byte_bounds = lengths_to_offsets(-(-np.diff(unpadded_offsets[bounds]) // 8))
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_bounds[:-1] - unpadded_offsets[bounds[:-1]], doc_lengths
        )

        # Combine codes that start in the same 32-bit word, then carry the overflow bits into the next word.
        run_starts = find_run_starts(bit_offsets >> 5)
        packed = np.bitwise_or.reduceat(
            self._codes[ids] >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        word_indices = bit_offsets[run_starts] >> 5
        words = np.zeros(byte_bounds[-1] // 4 + 2, np.uint64)
        words[word_indices] = packed >> 32
        words[word_indices + 1] |= packed & 0xFFFFFFFF

        doc_bit_offsets = np.repeat(
            8 * byte_bounds[:-1], blocks_per_document(doc_lengths, self.block_ids)
        )
        return (
            words.astype(">u4").view(np.uint8),
            byte_bounds,
            bit_offsets[block_starts(doc_lengths, self.block_ids)] - doc_bit_offsets,
        )

    def decode(
        self, data: bytes, block_offsets: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode any subset of the blocks in ``data`` into token ids. ``block_offsets`` are in bits."""
        lookahead = np.ndarray(len(data), ">u4", data + bytes(3), strides=1).astype(
            np.uint32
        )
        longest_first = np.argsort(-block_sizes, kind="stable")
        bounds = lengths_to_offsets(block_sizes)
        bit_offsets = block_offsets[longest_first]
        output_offsets = bounds[longest_first]
        ids = np.empty(bounds[-1], "<u4")
        for step, n_active in enumerate(
            len(block_sizes) - np.bincount(block_sizes).cumsum()[:-1]
        ):
            bit_offsets = bit_offsets[:n_active]
            entries = self._table[
                (lookahead[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32))
                >> (32 - self._longest)
            ]
            ids[output_offsets[:n_active] + step] = entries >> _LENGTH_BITS
            bit_offsets = bit_offsets + (entries & ((1 << _LENGTH_BITS) - 1))
        return ids
