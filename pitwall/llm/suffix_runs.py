"""A compact suffix representation that reduces shuffle size.

Only the first `width` bytes of a suffix matter, but shuffling them for every suffix would multiply the
corpus size by `width`. Instead, each suffix gets a leading *key*: the 16-byte substring with the smallest
hash within its width (a minimizer; Roberts et al., 2004). Equal suffixes have equal keys. About 18
consecutive suffixes also share a key and are shuffled as one *run* that stores their bytes once. No
suffix is dropped.
"""

from dataclasses import dataclass, replace

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from pitwall.llm.batches import (
    lengths_to_offsets,
    ranges,
    is_run_start,
    sliding_window_argmin,
)
from pitwall.llm.multikey_sort import DIGIT_BYTES, view_as_digits

KEY_BYTES = 16
MAX_WIDTH = 256

# `start` is an offset into the document, and `key` is an offset from `start`. A `settled` run is a known
# duplicate of text in an earlier document, so it is shuffled without its bytes.
_RUN = np.dtype(
    [
        ("doc", "<i8"),
        ("start", "<i4"),
        ("suffixes", "u1"),
        ("key", "u1"),
        ("settled", "?"),
    ]
)
_STRIDE = 1 << 15
_HASH_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


@dataclass(frozen=True)
class Runs:
    """Runs of suffixes, with metadata in `fields` and byte offsets into `data` in `places`."""

    fields: np.ndarray
    places: np.ndarray
    data: np.ndarray
    width: int

    @classmethod
    def of_texts(
        cls, doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, width: int
    ) -> "Runs":
        """Build runs covering every suffix of at least `width` bytes in the texts delimited by `offsets`."""
        boundaries = np.sort(np.concatenate([offsets, offsets - width + 1]))
        run_chunks = [np.empty((3, 0), np.int64)]
        for start in range(0, len(data) - width + 1, _STRIDE):
            key_offsets = _minimizer_positions(
                data[start : start + _STRIDE + width - 1], width
            )
            is_new_run = is_run_start(key_offsets)
            is_new_run[
                boundaries[
                    slice(
                        *np.searchsorted(boundaries, [start, start + len(key_offsets)])
                    )
                ]
                - start
            ] = True
            run_starts = np.flatnonzero(is_new_run)
            run_chunks.append(
                np.stack(
                    [
                        start + run_starts,
                        np.diff(run_starts, append=len(key_offsets)),
                        key_offsets[run_starts] - run_starts,
                    ]
                )
            )
        positions, suffix_counts, key_offsets = np.concatenate(run_chunks, axis=1)

        row_indices = np.searchsorted(offsets, positions, "right") - 1
        fields = np.zeros(len(positions), _RUN)
        fields["doc"], fields["start"] = (
            doc_ids[row_indices],
            positions - offsets[row_indices],
        )
        fields["suffixes"], fields["key"] = suffix_counts, key_offsets
        return cls(fields, positions, np.pad(data, (0, 2 * width)), width)[
            positions + width <= offsets[row_indices + 1]
        ]

    @classmethod
    def unpack(cls, blocks: list[tuple[bytes, bytes]], width: int) -> "Runs":
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [
            np.frombuffer(decompress(fields), np.uint8).reshape(_RUN.itemsize, -1)
            for fields, _ in blocks
        ]
        fields = np.concatenate(planes, axis=1).T.ravel().view(_RUN)
        data = np.frombuffer(
            b"".join([*(decompress(text) for _, text in blocks), bytes(2 * width)]),
            np.uint8,
        )
        return cls(
            fields,
            lengths_to_offsets(_run_byte_lengths(fields, width))[:-1],
            data,
            width,
        )

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize the runs to two compressed buffers: the fields as byte planes, and the text bytes."""
        max_length = 2 * self.width - KEY_BYTES
        text = self._read(self.places, max_length)[
            np.arange(max_length, dtype=np.int16) < self.lengths()[:, None]
        ]
        planes = self.fields.view(np.uint8).reshape(-1, _RUN.itemsize).T
        return zstandard.compress(planes.tobytes()), zstandard.compress(text.tobytes())

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, index: np.ndarray | slice) -> "Runs":
        # View the records as opaque bytes so NumPy copies them whole instead of field by field.
        fields = self.fields.view(f"V{_RUN.itemsize}")[index].view(_RUN)
        return replace(self, fields=fields, places=self.places[index])

    def lengths(self) -> np.ndarray:
        return _run_byte_lengths(self.fields, self.width)

    def settled(self) -> "Runs":
        fields = self.fields.copy()
        fields["settled"] = True
        return replace(self, fields=fields)

    def singles(self) -> "Runs":
        """Explode the runs into one run per suffix."""
        counts = self.fields["suffixes"].astype(np.int64)
        suffix_offsets = ranges(0, counts)
        runs = self[np.repeat(np.arange(len(self)), counts)]
        runs.fields["start"] += suffix_offsets
        runs.fields["key"] -= suffix_offsets.astype(np.uint8)
        runs.fields["suffixes"] = 1
        return replace(runs, places=runs.places + suffix_offsets)

    def keys(self) -> np.ndarray:
        return _to_byte_strings(self._read(self.places + self.fields["key"], KEY_BYTES))

    def sort_keys(self) -> np.ndarray:
        """Return the global sort key of each run's first suffix: minimizer, then suffix bytes, then document ID."""
        sortable_ids = (
            (self.fields["doc"] ^ np.iinfo(np.int64).min)
            .astype(">i8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        key = self._read(self.places + self.fields["key"], KEY_BYTES)
        return _to_byte_strings(
            np.hstack([key, self._read(self.places, self.width), sortable_ids])
        )

    def _read(self, positions: np.ndarray, length: int) -> np.ndarray:
        return sliding_window_view(self.data, length)[positions]


def _run_byte_lengths(fields: np.ndarray, width: int) -> np.ndarray:
    return np.where(
        fields["settled"], 0, fields["suffixes"].astype(np.int16) + (width - 1)
    )


def _to_byte_strings(rows: np.ndarray) -> np.ndarray:
    return rows.ravel().view(f"S{rows.shape[1]}")


def _minimizer_positions(data: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum-hash key in each sliding window of `width` bytes."""
    digits = view_as_digits(data).astype(np.uint64)
    hashes = digits[:-DIGIT_BYTES] * _HASH_FACTORS[0]
    hashes = (
        hashes ^ (hashes >> np.uint64(32)) ^ digits[DIGIT_BYTES:]
    ) * _HASH_FACTORS[1]
    return sliding_window_argmin(hashes, width - KEY_BYTES + 1)
