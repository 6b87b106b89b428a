"""Split a batch of texts into words, represented by byte offsets and 64-bit hashes."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash

from pitwall.llm.batches import binary_column


@dataclass(frozen=True)
class Words:
    """The source text index, byte range and hash of each word, delimited by ASCII whitespace."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, normalize: Callable[[bytes], bytes]
    ) -> "Words":
        """Extract words from the texts delimited by `offsets`. Each distinct word is normalized and hashed once."""
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_mid_word = np.zeros(len(data) + 1, bool)
        is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        is_mid_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1

        words_and_gaps = binary_column(
            data, np.append(np.column_stack([starts, ends]), len(data))
        )
        encoded_words = words_and_gaps.take(
            np.arange(len(starts)) * 2
        ).dictionary_encode()
        normalized_words = map(
            normalize, encoded_words.dictionary.to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, normalized_words), np.uint64)
        text_indices = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
        )
        return cls(text_indices, starts, ends, hashes[encoded_words.indices.to_numpy()])


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `window_size` hashes."""
    combined = np.zeros(max(len(hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        combined = mix64(combined + hashes[offset : offset + len(combined)])
    return combined


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
