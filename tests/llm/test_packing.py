import random
import zlib
from collections import defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitwall.llm.corpus import load_documents
from pitwall.llm.packing import pack_pieces, pack_documents, assemble_sequences
from pitwall.llm.queries import packed_pieces
from pitwall.llm.tokenizing import Encoder, default_tokenizer_file
from tests.llm.corpora import (
    deduplicate_by_id,
    make_corpus,
    edge_case_rows,
    random_text,
    sorted_rows,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x1c\x00\x7f\x85  　.,'<|>é日😀1sa",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark)


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts), 0)
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
        encode_with_eos(tokenizer, text) for text in texts
    ]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(
            spark, str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json"))
        )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [row for row in edge_case_rows() if row != (None, None)] + [
        (100 + n, random_text(n, 3 * n)) for n in range(80)
    ]
    pieces_df = pack_documents(
        make_corpus(spark, rows), capacity=128, pool_bytes=100_000
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: encode_with_eos(tokenizer, text)
        for doc_id, text in deduplicate_by_id(rows)
    }
    assert max(map(len, sequences.values())) == 128
    assert sum(map(len, sequences.values())) > 0.99 * 128 * len(sequences)


def test_packing_is_independent_of_partitioning(spark):
    documents_df = make_corpus(
        spark, [(n, random_text(n, 50)) for n in range(40)] + [(None, "a"), (None, "b")]
    )
    assert sorted_rows(pack_documents(documents_df)) == sorted_rows(
        pack_documents(documents_df.repartition(7))
    )


def test_piece_checksums_match_token_ids_in_sample_data(spark, data_root, tokenizer):
    data_dir = str(data_root / "sf0.001")
    tokens_by_doc = {
        row.doc_id: encode_with_eos(tokenizer, row.text)
        for row in load_documents(spark, data_dir).collect()
    }
    lengths_by_sequence = defaultdict(list)
    for piece in packed_pieces(spark, data_dir).orderBy("offset").collect():
        piece_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(tokens_by_doc[piece.doc_id]),
        )
        assert (
            piece.offset
            == sum(lengths_by_sequence[piece.sequence_id])
            <= 1024 - piece.length
        )
        lengths_by_sequence[piece.sequence_id].append(piece.length)
    assert sum(map(sum, lengths_by_sequence.values())) == sum(
        map(len, tokens_by_doc.values())
    )


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_corpus(spark, [])).count() == 0


def test_assigns_piece_by_lowest_cost_rather_than_free_capacity():
    def assign_sequences(weight):
        return [
            sequence_id
            for *_, sequence_id, _ in pack_pieces([60, 35, 30, 10], 100, weight)
        ]

    assert assign_sequences(0.0) == [0, 1, 1, 0]
    assert assign_sequences(1.0) == [0, 1, 1, 1]


def test_balancing_minimizes_sequence_count_and_splits_only_at_capacity():
    rng = random.Random(0)
    lengths = [min(1024, 1 + int(rng.expovariate(1 / 300))) for _ in range(3000)]
    sequence_lengths = defaultdict(int)
    for piece_index, start, length, sequence_id, offset in pack_pieces(
        lengths, 1024, 1 / 4608
    ):
        assert offset == sequence_lengths[sequence_id] <= 1024 - length
        assert start + length == lengths[piece_index] or offset + length == 1024
        sequence_lengths[sequence_id] += length
    assert (len(sequence_lengths), sum(sequence_lengths.values())) == (
        ceil(sum(lengths) / 1024),
        sum(lengths),
    )
