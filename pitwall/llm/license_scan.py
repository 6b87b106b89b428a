"""License notice detection using conditional compression.

The words around each keyword, such as "license" or "rights", form a candidate block. A block that contains a
notice compresses better with that notice's template as a raw zstandard dictionary, so templates are ranked by
bytes saved. The best candidates are then aligned with the block word by word. A match is accepted only if the
edit distance is small and none of the edits would change the license.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, LongType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from pitwall.llm.corpus import map_texts, select_texts
from pitwall.llm.license_templates import TEMPLATES

LICENSE_KEYWORD_PATTERN = r"licen[cs]e|copyright|rights|permission|redistribut|public\s+domain|creative\s+commons"
MAX_DIFFERENCE = 0.2

_NOTICES_SCHEMA = """array<struct<
    license: string, start: long, end: long, saved_bytes: long, missing: array<string>, added: array<string>
>>"""
_WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W0-9_]+")
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "noderivs": "noderivatives",
}
_NEGATIONS = {"not", "never"}
# Words that distinguish related licenses, in addition to the words in the license identifiers.
_QUALIFIERS = {
    "lesser",
    "affero",
    "library",
    "noncommercial",
    "sharealike",
    "noderivatives",
    "neither",
    "endorse",
}

# These settings leave literals uncompressed. On inputs this small, Huffman table overhead would outweigh the savings.
_COMPRESSION_PARAMS = dict(
    strategy=zstandard.STRATEGY_FAST,
    target_length=1,
    min_match=4,
    hash_log=12,
    window_log=17,
)
# The compressor does not index the last bytes of a dictionary.
_DICTIONARY_PADDING = bytes(8)
# Only align a template if it saves at least this fraction of the bytes it saves on its own text.
_MIN_COMPRESSION_GAIN = 0.2
# Maximum ratio of notice length to template length, allowing for comment markers and indentation.
_STRETCH = 2
# Context size in characters, enough to cover the two words next to a position.
_MARGIN = 24


def find_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    keyword_pattern: str = LICENSE_KEYWORD_PATTERN,
    max_difference: float = MAX_DIFFERENCE,
) -> DataFrame:
    """Return each row's `doc_id` and the license `notices` found in its text, ordered by position.

    Each notice has a `license` (a key of `templates`), a `start` and exclusive `end` in code points,
    `saved_bytes`, the `missing` template words and the words `added` in the text. Up to a `max_difference`
    fraction of a template's words may differ, ignoring case and punctuation. If notices overlap, the one with
    more matching words is kept. Every template must contain a match for `keyword_pattern`.

    Rows are scanned independently, so duplicate rows and null ids each get their own result. A null or empty
    text has no notices.
    """
    template_texts = [
        (name, " ".join(text.split()))
        for name, variants in templates.items()
        for text in variants
    ]
    for _, template_text in template_texts:
        if not re.search(keyword_pattern, template_text, re.IGNORECASE):
            raise ValueError(f"no cue occurs in the template {template_text!r}")
    schema = (
        StructType()
        .add("doc_id", LongType())
        .add("notices", DataType.fromDDL(_NOTICES_SCHEMA))
    )
    notices_type = to_arrow_type(schema["notices"].dataType)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(template_texts, keyword_pattern, max_difference)
        for batch in batches:
            has_keyword = pc.match_substring_regex(
                batch["text"], keyword_pattern, ignore_case=True
            ).to_pylist()
            notices = [
                (
                    scanner.notices(text.as_py().decode(errors="replace"))
                    if should_scan
                    else []
                )
                for text, should_scan in zip(
                    batch["text"].cast(pa.large_binary()), has_keyword
                )
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "notices": pa.array(notices, notices_type)}
            )

    return map_texts(select_texts(documents), scan_batches, schema)


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _CANONICAL_SPELLINGS.get(word, word)


def _tokenize(text: str) -> list[str]:
    return [_normalize_word(word) for word in _WORD_PATTERN.findall(text)]


def _build_compressor(words: Sequence[str] = ()) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        _encode_words(words) + _DICTIONARY_PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _encode_words(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


class _Template:
    def __init__(self, name: str, text: str, qualifiers: set[str]):
        self.license, self.words = name, _tokenize(text)
        self.compressor = _build_compressor(self.words)
        self.own_saving = len(
            _build_compressor().compress(_encode_words(self.words))
        ) - self.size_of(self.words)
        # License version numbers must match exactly, but clause numbering may differ.
        self.decisive = qualifiers | (set(_tokenize(name)) & set(self.words))

    def size_of(self, words: Sequence[str]) -> int:
        return len(self.compressor.compress(_encode_words(words)))


@dataclass(frozen=True)
class _TemplateBucket:
    """Templates of similar length. Blocks are sized per bucket, as a short notice is hard to detect in a long block."""

    templates: list[_Template]
    longest: int
    reach: int

    def blocks(self, keyword_spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
        """Yield merged spans within `reach` of a keyword, split with overlap so every notice fits in one block."""
        merged_spans: list[list[int]] = []
        for start, end in keyword_spans:
            if merged_spans and start - self.reach <= merged_spans[-1][1]:
                merged_spans[-1][1] = end + self.reach
            else:
                merged_spans.append([max(start - self.reach, 0), end + self.reach])
        for start, end in merged_spans:
            for block_start in range(
                start, max(end - self.longest, start + 1), self.longest
            ):
                yield block_start, min(block_start + 2 * self.longest, end)


class _Scanner:
    def __init__(
        self,
        template_texts: Sequence[tuple[str, str]],
        keyword_pattern: str,
        max_difference: float,
    ):
        self._cues = re.compile(keyword_pattern, re.IGNORECASE)
        self._max_difference = max_difference
        self._plain = _build_compressor()
        identifier_words = {
            word
            for name, _ in template_texts
            for word in _tokenize(name)
            if word.isalpha()
        }
        qualifiers = _NEGATIONS | _QUALIFIERS | identifier_words
        length_buckets = defaultdict(list)
        for name, text in template_texts:
            length_buckets[len(text).bit_length() // 2].append((name, text))
        self._scales = [
            _TemplateBucket(
                [_Template(name, text, qualifiers) for name, text in bucket],
                longest=_STRETCH * max(len(text) for _, text in bucket),
                reach=_STRETCH
                * max(
                    len(part) for _, text in bucket for part in self._cues.split(text)
                )
                + _MARGIN,
            )
            for bucket in length_buckets.values()
        ]

    def notices(self, text: str) -> list[dict]:
        keyword_spans = [match.span() for match in self._cues.finditer(text)]
        scored_notices = [
            scored_notice
            for bucket in self._scales
            for block in bucket.blocks(keyword_spans)
            for scored_notice in self._confirmed(bucket.templates, text, *block)
        ]
        covered, accepted = bytearray(len(text)), []
        for _, notice in sorted(scored_notices, key=lambda item: -item[0]):
            span = slice(notice["start"], notice["end"])
            if not any(covered[span]):
                covered[span] = b"\1" * len(covered[span])
                accepted.append(notice)
        return sorted(accepted, key=lambda notice: notice["start"])

    def _confirmed(
        self, templates: list[_Template], text: str, start: int, end: int
    ) -> Iterator[tuple[int, dict]]:
        """Yield (word match score, notice) for each verified notice in a block, by descending bytes saved."""
        context_matches = _WORD_PATTERN.finditer(
            text, max(start - _MARGIN, 0), end + _MARGIN
        )
        matches = [
            match
            for match in context_matches
            if start < match.end() and match.start() < end
        ]
        words = [_normalize_word(match[0]) for match in matches]
        baseline_size = len(self._plain.compress(_encode_words(words)))
        savings = {
            template: baseline_size - template.size_of(words) for template in templates
        }
        candidates = [
            template
            for template, saved in savings.items()
            if saved >= _MIN_COMPRESSION_GAIN * template.own_saving
        ]
        for template in sorted(candidates, key=savings.get, reverse=True):
            for start_idx, end_idx, missing, added in _find_fuzzy_matches(
                template.words, words, self._max_difference
            ):
                span = {
                    "start": matches[start_idx].start(),
                    "end": matches[end_idx - 1].end(),
                }
                preceding_words = _tokenize(
                    text[max(span["start"] - _MARGIN, 0) : span["start"]]
                )[-2:]
                if template.decisive.isdisjoint(
                    missing + added
                ) and _NEGATIONS.isdisjoint(preceding_words):
                    details = {
                        "saved_bytes": savings[template],
                        "missing": missing,
                        "added": added,
                    }
                    yield len(template.words) - len(missing + added), {
                        "license": template.license,
                        **span,
                        **details,
                    }


def _find_fuzzy_matches(
    pattern: list[str], words: list[str], max_difference: float
) -> Iterator[tuple[int, int, list, list]]:
    """Yield (start, end, missing, added) for each fuzzy match of `pattern` in `words`, lowest edit distance first."""
    max_edits = int(max_difference * len(pattern))
    vocabulary = set(words)
    if sum(word not in vocabulary for word in pattern) > max_edits:
        return
    mismatch = np.array(pattern, object)[:, None] != np.array(words, object)
    insert_costs = np.arange(len(words) + 1)
    while True:
        edits = np.zeros((len(pattern) + 1, len(words) + 1), np.int64)
        for row, row_mismatch in enumerate(mismatch):
            base_costs = np.append(
                row + 1, np.minimum(edits[row, :-1] + row_mismatch, edits[row, 1:] + 1)
            )
            edits[row + 1] = (
                np.minimum.accumulate(base_costs - insert_costs) + insert_costs
            )
        end = int(edits[-1].argmin())
        if edits[-1, end] > max_edits:
            return

        row = len(pattern)
        column = end
        missing = []
        added = []
        while row:
            aligned = (
                column > 0
                and edits[row, column]
                == edits[row - 1, column - 1] + mismatch[row - 1, column - 1]
            )
            consumes_pattern = (
                aligned or edits[row, column] == edits[row - 1, column] + 1
            )
            consumes_word = aligned or not consumes_pattern
            row = row - int(consumes_pattern)
            column = column - int(consumes_word)
            if not aligned or mismatch[row, column]:
                missing[:0] = pattern[row : row + int(consumes_pattern)]
                added[:0] = words[column : column + int(consumes_word)]
        yield column, end, missing, added
        mismatch[:, column:end] = True
