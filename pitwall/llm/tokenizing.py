"""Tokenize Arrow columns, passing each distinct word through the tokenizer only once.

A byte-level BPE never merges across pre-tokenizer boundaries. A text can therefore be split at any of
those boundaries, and its token ids are the concatenation of the ids of its pieces.
"""

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pitwall.llm.batches import binary_column, flatten_to_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 8192
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.large_binary()})


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Byte-level BPE encoder for Spark tasks. The `tokenizers` file only needs to exist on the driver.

    If `specials_as_text` is set, special tokens in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str | None = None,
        specials_as_text: bool = False,
    ):
        tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
            encoding="utf-8"
        )
        special_tokens = _special_tokens(json.loads(tokenizer_json))
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_type = np.dtype("<u2" if tokenizer.get_vocab_size() <= 2**16 else "<u4")
        self.special_ids = {
            token: tokenizer.token_to_id(token) for token in special_tokens
        }
        self._specials_as_text = specials_as_text
        # Workers reuse broadcast values, so the word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, _WordCache()))

        # C2, E1, E2 and E3 are the UTF-8 lead bytes of non-ASCII whitespace characters.
        ambiguous_bytes = {
            0xC2,
            0xE1,
            0xE2,
            0xE3,
            *(token.encode()[0] for token in special_tokens),
        }
        punctuation = set(string.punctuation) - {"'", *"".join(special_tokens)}
        self._is_solid = _byte_class(
            lambda byte: byte > 0x20 and byte not in ambiguous_bytes
        )
        self._is_space = _byte_class(lambda byte: chr(byte) in string.whitespace)
        self._is_alphanumeric = _byte_class(lambda byte: bytes([byte]).isalnum())
        self._is_mark = _byte_class(lambda byte: chr(byte) in punctuation)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        data, offsets = flatten_to_bytes(texts)
        split_offsets = self._cuts(data, offsets)
        words = pc.dictionary_encode(binary_column(data, split_offsets))
        ids, word_offsets = flatten_to_bytes(
            self._word_ids(words.dictionary).take(words.indices)
        )
        text_offsets = (
            word_offsets[np.searchsorted(split_offsets, offsets)]
            // self.id_type.itemsize
        )
        return np.insert(
            ids.view(self.id_type), text_offsets[1:], end_id
        ), text_offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and of guaranteed pre-tokenizer splits.

        Splits occur before the last whitespace character preceding a word, after that character unless it
        is a space (which attaches to the word), and between a word and a punctuation mark.
        """
        left, right = data[:-1], data[1:]
        is_last_space = self._is_space.take(left) & self._is_solid.take(right)
        is_word_end = self._is_alphanumeric.take(left) & self._is_mark.take(right)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_last_space
        is_boundary[1:-1] |= (is_last_space & (left != ord(" "))) | is_word_end
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, tokenizing only cache misses."""
        tokenizer, cache = self._shared.value
        indices = pc.index_in(words, cache.table["word"]).fill_null(-1).to_numpy()
        misses = words.filter(indices < 0)
        new_entries = pa.table(
            [misses, pa.array(self._tokenized(tokenizer, misses), pa.large_binary())],
            schema=_WORD_CACHE_SCHEMA,
        )
        indices = np.where(
            indices < 0, len(cache.table) + np.cumsum(indices < 0) - 1, indices
        )
        ids = (
            pa.concat_tables([cache.table, new_entries])["ids"]
            .take(indices)
            .combine_chunks()
        )
        cache.add(new_entries)
        return ids

    def _tokenized(self, tokenizer: Tokenizer, words: pa.Array) -> Iterator[bytes]:
        tokenizer.encode_special_tokens = self._specials_as_text
        # Disable tokenizer parallelism by default because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                word.decode(errors="replace")
                for word in words[start : start + _WORDS_PER_CALL].to_numpy(False)
            ]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, self.id_type).tobytes()


class _WordCache:
    """Bounded cache of token ids by word, stored as an Arrow table to use far less memory than a dict."""

    def __init__(self) -> None:
        self.table = _WORD_CACHE_SCHEMA.empty_table()

    def add(self, new_entries: pa.Table) -> None:
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        retained = (
            self.table[: _MAX_CACHED_WORDS // 2]
            if len(self.table) > _MAX_CACHED_WORDS
            else self.table
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(new_entries["word"]), _MAX_CACHED_WORD_BYTES
        )
        self.table = pa.concat_tables(
            [retained, new_entries.filter(is_cacheable)]
        ).combine_chunks()


def _special_tokens(config: dict) -> list[str]:
    """Validate that the tokenizer supports word-by-word encoding and return its added tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_standard = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    matches_whitespace = any(
        token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
        for token in added_tokens
    )
    if not is_standard or config["normalizer"] or matches_whitespace:
        raise ValueError(
            "only a byte-level BPE with the standard split pattern and no normaliser is supported"
        )
    return [token["content"] for token in added_tokens]


def _byte_class(predicate: Callable[[int], bool]) -> np.ndarray:
    return np.array([predicate(byte) for byte in range(256)])
