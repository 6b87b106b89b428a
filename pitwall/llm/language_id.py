"""Language identification with a byte-level bidirectional GRU.

Texts are split into fixed-length segments and scored in batches. The network outputs language
probabilities for every byte, which are averaged over the whole text to score the document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import flatten_to_bytes, ranges
from pitwall.llm.corpus import limit_arrow_batch_size, text_or_empty
from pitwall.llm.gru import PADDING_ID, ByteGru, train
from pitwall.operators.picks import top_n_per_key

UNDETERMINED = "und"
MIN_SCORE = 0.5
EXAMPLES_PER_LANGUAGE = 1000
EXAMPLE_BYTES = 512
MAX_LANGUAGES = 500

_SEGMENT_BYTES = 64
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 64
_LEARNING_RATE = 0.06
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "byte_share": pa.float64()}
)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGru

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its mean probability, and the fraction of bytes assigned to it."""
        data, offsets = flatten_to_bytes(texts)
        lengths = np.diff(offsets)
        segment_counts = -(-lengths // _SEGMENT_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), segment_counts)
        starts = offsets[text_indices] + ranges(0, segment_counts) * _SEGMENT_BYTES

        prob_sums, votes = np.zeros((2, len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            input_ids = _segments(
                data, starts[batch_slice], offsets[text_indices[batch_slice] + 1]
            )
            probs = self.network.probabilities(input_ids)
            valid_mask = (input_ids != PADDING_ID)[:, None, :]
            is_top_language = (probs == probs.max(axis=1, keepdims=True)) & valid_mask
            np.add.at(
                prob_sums, text_indices[batch_slice], (probs * valid_mask).sum(axis=0).T
            )
            np.add.at(
                votes,
                text_indices[batch_slice],
                is_top_language.sum(axis=0, dtype=np.uint8).T,
            )

        labels = prob_sums.argmax(axis=1)
        lang_codes = np.where(
            lengths > 0, np.array(self.languages, object)[labels], UNDETERMINED
        )
        means = (
            np.minimum(
                sums[np.arange(len(texts)), labels] / np.maximum(lengths, 1), 1.0
            )
            for sums in (prob_sums, votes)
        )
        return pa.StructArray.from_arrays(
            [pa.array(lang_codes, pa.string()), *means], fields=list(_PREDICTION_TYPE)
        )


def fit_language_model(
    labelled_df: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    hidden_size: int = 8,
    steps: int = 400,
) -> LanguageModel | None:
    """Train a model on the `text` and `lang` columns, or return None if no row has both a letter and a label.

    The training sample is capped at `examples_per_language` distinct excerpts of up to `EXAMPLE_BYTES` for each
    of at most `MAX_LANGUAGES` languages. Sampling is by text hash, so row order and duplicate rows do not affect
    the model. Increase `hidden_size` and `steps` for many or closely related languages.
    """
    sample = (
        _sample_training_examples(labelled_df, examples_per_language)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    if not len(sample):
        return None
    languages, first_indices, counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    data, offsets = flatten_to_bytes(sample["excerpt"].combine_chunks())
    rng = np.random.default_rng(0)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
            example_indices = first_indices[labels] + rng.integers(counts[labels])
            starts = offsets[example_indices]
            ends = offsets[example_indices + 1]
            segment_starts = rng.integers(
                starts, np.maximum(ends - _SEGMENT_BYTES // 4, starts + 1)
            )
            yield _segments(data, segment_starts, ends), labels

    network = ByteGru.untrained(hidden_size, len(languages), rng)
    train(
        network,
        generate_batches(),
        np.linspace(_LEARNING_RATE, 0, steps, endpoint=False).tolist(),
    )
    return LanguageModel(languages.tolist(), network)


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, `score` (0 to 1) and the `byte_share` assigned to that language.

    Predictions use only the text. Null texts and texts without letters get `und` with score 0, as do all texts if
    `model` is None. Duplicate rows and null ids each get their own result. Ties are broken by language name.
    """
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel | None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text contains a letter and has a language score of at least `min_score`.

    All columns are preserved. If `model` is None, only the letter check applies.
    """
    limit_arrow_batch_size(documents.sparkSession)
    with_letters_df = documents.filter(_has_letter())
    return (
        with_letters_df
        if model is None
        else with_letters_df.filter(_predict_language(model)["score"] >= min_score)
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(model: LanguageModel | None) -> Column:
    schema = "struct<lang_pred: string, score: double, byte_share: double>"
    if model is None:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.lit(0.0)).cast(schema)

    @F.arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict(F.when(_has_letter(), text_or_empty()).otherwise(""))


def _sample_training_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to `max_examples` excerpts per `lang` at hash-derived offsets, with their rank in `place`."""
    hashed_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter()).select(
        F.col("lang").cast("string").alias("lang"),
        text_or_empty().cast("binary").alias("bytes"),
        F.xxhash64(text_or_empty()).alias("draw"),
    )
    counts = (
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    # Downsample to about twice the target size first, so no task receives all the texts of a large language.
    fractions = F.create_map(
        *(
            F.lit(item)
            for lang, count in counts
            for item in (lang, 2 * max_examples / count)
        )
    )
    start = (
        F.pmod(
            F.col("draw"), F.greatest(F.length("bytes") - EXAMPLE_BYTES + 1, F.lit(1))
        ).cast("int")
        + 1
    )
    excerpts_df = (
        hashed_df.filter(
            F.col("draw") / 2.0**64 + 0.5
            <= fractions.cast("map<string,double>")[F.col("lang")]
        )
        .select(
            "lang", "draw", F.substring("bytes", start, EXAMPLE_BYTES).alias("excerpt")
        )
        .distinct()
    )
    return top_n_per_key(excerpts_df, ["lang"], ["draw", "excerpt"], max_examples)


def _segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Build the network input: one column of byte ids per segment, padded past the end of its text."""
    positions = starts + np.arange(_SEGMENT_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING_ID)
    )
