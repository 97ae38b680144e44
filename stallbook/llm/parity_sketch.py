"""Parity sketches of shingle sets: each shingle flips one bit, selected by its hash.

Shingles common to two sets flip the same bits in both, so the Hamming distance between two sketches is at most the
size of the sets' symmetric difference, which a Jaccard threshold bounds. By the pigeonhole principle, if sketches are
split into more blocks than that bound, similar sets must match exactly on at least one block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

# Odd multipliers that mix a value across all 64 bits.
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Extra blocks beyond the pigeonhole bound let a set skip its empty blocks and those with very common signatures.
_EXTRA_BLOCKS = 24
_EXTRA_BLOCK_RATIO = 0.25


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treats two texts as similar if the Jaccard index of their ``shingle_words``-gram sets is at least ``percent``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    yields a single shingle containing all of them. Shingles are represented by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def shingles(self, text: bytes | None) -> np.ndarray:
        """Return the distinct shingle hashes of a text in ascending order."""
        words = (text or b"").lower().split()
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        shingle_size = min(self.shingle_words, len(words))
        hashes = words[: len(words) - shingle_size + 1]
        for offset in range(1, shingle_size):
            hashes = (hashes ^ hashes >> 32) * _MIX_MULTIPLIER + words[
                offset : offset + len(hashes)
            ]
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard index of two non-empty shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def max_difference(
        self, size: int | np.ndarray, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets of the given sizes."""
        return (100 - self.percent) * (size + other_size) // (100 + self.percent)

    def bands(self, size: int) -> range:
        """Return the bands to search. Bands group set sizes by bit length; a pair matches in the smaller set's band."""
        return (
            range((-(-size * self.percent // 100)).bit_length(), size.bit_length() + 1)
            if size
            else range(0)
        )

    def blocks(self, shingles: np.ndarray, band: int) -> tuple[int, np.ndarray]:
        """Return the prefix length needed to find every similar set in a band, and the set's block signatures.

        Under any global ordering of signatures, similar sets share at least one of their first ``prefix_length``.
        This sketch has one bit per hash value, so unrelated blocks never match by chance. A block is a range of
        these bits, and its signature is the XOR of the set bit positions and the block index.
        """
        size, band_max = len(shingles), (1 << band) - 1
        prefix_length = (
            self.max_difference(
                size, band_max if size > band_max else size * 100 // self.percent
            )
            + 1
        )
        num_blocks = (
            int(
                (1 + _EXTRA_BLOCK_RATIO)
                * self.max_difference(band_max, band_max * 100 // self.percent)
            )
            + _EXTRA_BLOCKS
        )
        block_indices = np.arange(num_blocks, dtype=np.uint64)
        parities = np.zeros(num_blocks, np.uint64)
        np.bitwise_xor.at(
            parities,
            (shingles >> 32) * num_blocks >> 32,
            shingles * _GOLDEN_RATIO_MULTIPLIER,
        )
        is_empty = parities == 0
        num_missing = prefix_length - (num_blocks - np.count_nonzero(is_empty))
        is_selected = (
            ~is_empty | (is_empty.cumsum() <= num_missing)
            if num_missing > 0
            else ~is_empty
        )
        return prefix_length, (
            parities ^ (block_indices << 8 | band) * _MIX_MULTIPLIER
        )[is_selected].view(np.int64)

    def groups(
        self, shingle_sets: list[np.ndarray], initial_labels: np.ndarray
    ) -> np.ndarray:
        """Label sets by connected component. Sets that share a label in ``initial_labels`` are already connected.

        Fixed-width sketches prune most pairs. The remaining candidates are verified in order of Hamming distance,
        skipping any that are already in the same component.
        """
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        labels = initial_labels.copy()
        num_words = int(sizes.max()) // 8 + 1
        sketches = np.stack(
            [build_folded_sketch(shingles, num_words) for shingles in shingle_sets]
        )
        for current in range(1, len(shingle_sets)):
            unconnected = np.flatnonzero(labels[:current] != labels[current])
            distances = np.bitwise_count(sketches[unconnected] ^ sketches[current]).sum(
                axis=1, dtype=np.int64
            )
            is_candidate = distances <= self.max_difference(
                sizes[unconnected], sizes[current]
            )
            candidates = unconnected[is_candidate][np.argsort(distances[is_candidate])]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self.holds(shingle_sets[current], shingle_sets[candidate]):
                    min_label, max_label = sorted((labels[current], labels[candidate]))
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return labels


def build_folded_sketch(shingles: np.ndarray, num_words: int) -> np.ndarray:
    """Build a parity sketch of ``64 * num_words`` bits. Fewer bits loosen the bound, but it remains valid."""
    flip_counts = np.bincount(
        (shingles % np.uint64(64 * num_words)).view(np.int64), minlength=64 * num_words
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).view(np.uint64)
