"""Shingle sets, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two
sets cancel in the XOR of their sketches, so all bits are available for counting the few that differ.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pitwall.llm.batches import (
    flatten_to_bytes,
    lengths_to_offsets,
    ranges,
    is_run_start,
)
from pitwall.llm.words import Words, mix64, rolling_hashes

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

# Upper bound on the probability that a pair exactly at the threshold shares no band. The sketch filter has
# a similar false negative rate, because it accepts estimates up to six standard errors below the threshold.
_FALSE_NEGATIVE_RATE = 1e-6
_STANDARD_ERRORS = 6
_MATRIX_CELLS = 4 * 1024 * 1024


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold with three increasingly strict checks: LSH bands, odd sketches and exact comparison."""

    similarity: float

    def __post_init__(self) -> None:
        if not 0.1 <= self.similarity <= 1:
            raise ValueError("the similarity must be between 0.1 and 1")

    def band_samples(self) -> int:
        """Return the largest band size that meets the target false negative rate at the threshold."""
        return max(
            size
            for size in range(1, 33)
            if (1 - self.similarity**size) ** (NUM_PERMUTATIONS // size)
            <= _FALSE_NEGATIVE_RATE
        )

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        size = self.band_samples()
        return (
            signatures[:, : NUM_PERMUTATIONS // size * size]
            .reshape(len(signatures), -1, size)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketches_agree(
        self, sketches: list[np.ndarray], probes: np.ndarray
    ) -> np.ndarray:
        """Compare the sketches indexed by `probes` with all sketches and return a mask of possibly similar pairs."""
        hamming_distances = sum(
            np.bitwise_count(word[probes, None] ^ word).astype(np.int16)
            for word in np.stack(sketches).T
        )
        std_error = math.sqrt(
            self.similarity * (1 - self.similarity) / NUM_PERMUTATIONS
        )
        is_candidate = (
            estimate_similarity(np.arange(SKETCH_BITS + 1))
            >= self.similarity - _STANDARD_ERRORS * std_error
        )
        return is_candidate[hamming_distances]

    def sets_agree(self, sets: list[np.ndarray], probes: np.ndarray) -> np.ndarray:
        """Check whether each set indexed by `probes` meets the threshold with each set, in exact integer arithmetic."""
        intersections = _intersection_sizes(sets, probes)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        ratio = Fraction(self.similarity).limit_denominator(10**6)
        return (
            intersections * ratio.denominator
            >= (sizes[probes, None] + sizes - intersections) * ratio.numerator
        )


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, and the per-text offsets.

    Words are split on ASCII whitespace, with A-Z lowercased. Fewer than `shingle_size` words form one shingle.
    """
    words = Words.of(*flatten_to_bytes(texts), bytes.lower)
    # Zero-pad each text so that no shingle crosses into the next one.
    padded = np.zeros(len(words.hashes) + len(texts) * shingle_size, np.uint64)
    padded[np.arange(len(words.hashes)) + words.owners * shingle_size] = words.hashes
    word_counts = np.bincount(words.owners, minlength=len(texts))
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    hashes = rolling_hashes(padded, shingle_size)[
        ranges(lengths_to_offsets(word_counts + shingle_size)[:-1], shingle_counts)
    ]

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = is_run_start(hashes)
    is_distinct[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_minhash_samples(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return `NUM_PERMUTATIONS` samples per set, each a hash of the permutation index and the set's minimum under it."""
    multipliers = (
        mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
    ).astype(np.uint32)
    values = shingles.astype(np.uint32) | np.uint32(1)
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    min_hashes = np.zeros((len(is_nonempty), NUM_PERMUTATIONS), np.uint64)
    min_hashes[is_nonempty] = np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return mix64(
        min_hashes + (np.arange(NUM_PERMUTATIONS, dtype=np.uint64) << np.uint64(32))
    )


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build each set's parity bitmap as a row of 64-bit words."""
    parities = np.zeros((len(signatures), SKETCH_BITS), np.uint8)
    row_indices = np.arange(len(signatures))
    for bit_indices in (signatures % np.uint64(SKETCH_BITS)).astype(np.intp).T:
        parities[row_indices, bit_indices] ^= 1
    return np.packbits(parities, axis=1).view(np.int64)


def estimate_similarity(hamming_distances: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of two sets from the Hamming distance between their sketches."""
    parity_bias = np.maximum(1 - 2 * hamming_distances / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(parity_bias), 0)


def _intersection_sizes(sets: list[np.ndarray], probes: np.ndarray) -> np.ndarray:
    """Count the shingles each probe shares with every other set by multiplying incidence matrices."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    columns = np.cumsum(is_first[is_shared]) - 1
    set_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order[is_shared]]

    intersections = np.zeros((len(probes), len(sets)), np.int64)
    num_columns = columns.max(initial=-1) + 1
    chunk_size = _MATRIX_CELLS // len(sets)
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersections += (incidence[probes] @ incidence.T).astype(np.int32)
    return intersections
