"""Tests for sampled SentencePiece segmentation, using synthetic texts."""

import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from feiralake.llm import queries
from feiralake.llm.piece_lattice import Vocabulary
from feiralake.llm.pieces import decode_pieces, encode_pieces
from feiralake.llm.tables import PIECE_MODEL, tokenizer_file
from tests.comparing import assert_rows_equal, executed_plan
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, make_documents_df, table


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary.load(model_file)


def sample(vocabulary, texts, alpha=0.5):
    seeds = np.arange(len(texts), dtype=np.uint64)
    return vocabulary.sample(pa.array(texts, pa.string()), seeds, alpha)


def enumerate_segmentations(piece_to_id, data):
    if not data:
        yield ()
    for end in range(1, len(data) + 1):
        if data[:end] in piece_to_id:
            yield from (
                (piece_to_id[data[:end]], *rest)
                for rest in enumerate_segmentations(piece_to_id, data[end:])
            )


@pytest.mark.parametrize(
    "text, alpha", [("unrelated", 0.2), ("été à", 0.0), ("the the", 0.1)]
)
def test_sampled_segmentations_follow_expected_distribution(vocabulary, text, alpha):
    piece_to_id = {
        vocabulary.spellings[piece_id]: piece_id for piece_id in vocabulary.text_ids
    }
    segmentations = list(enumerate_segmentations(piece_to_id, f" {text}".encode()))
    weights = np.exp(
        [alpha * vocabulary.log_probs[list(pieces)].sum() for pieces in segmentations]
    )
    observed = Counter(
        map(tuple, sample(vocabulary, [text] * 40_000, alpha).to_pylist())
    )
    expected = observed.total() * weights / weights.sum()
    assert set(observed) <= set(segmentations) and len(observed) > 5
    for pieces, count in zip(segmentations, expected):
        assert abs(observed[pieces] - count) < 5 * count**0.5 + 3


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁a\n<s>"), max_size=5))
def test_arbitrary_text_round_trips(vocabulary, texts):
    assert (
        vocabulary.decode(sample(vocabulary, texts)).cast(pa.string()).to_pylist()
        == texts
    )


def test_sentencepiece_library_decodes_sampled_ids(vocabulary, model_file):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "  two  spaces ",
        "<s> is plain text",
        TextGenerator().text(200),
    ]
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert [
        processor.decode(ids) for ids in sample(vocabulary, texts).to_pylist()
    ] == texts


def build_unigram_model(scores):
    """Serialize synthetic pieces and scores as a unigram model in SentencePiece's protobuf format."""
    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        ("<unk>", 0, unknown_type),
        *((f"<0x{value:02X}>", 0, byte_type) for value in range(256)),
    ]
    pieces += [(piece, score, normal_type) for piece, score in scores.items()]

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )
        for piece, score, piece_type in pieces
    )
    byte_fallback_spec = encode_field(2, b"\x98\x02\x01")
    return b"".join(entries) + byte_fallback_spec


def test_unigram_sampling_uses_model_scores(tmp_path):
    scores = {
        "▁": -3.25,
        "a": -2.5,
        "b": -2.75,
        "ab": -1.5,
        "▁a": -1.25,
        "bab": -5.5,
        "▁ab": -4.5,
    }
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(build_unigram_model(scores))
    unigram = Vocabulary.load(str(model_file))
    texts = ["abab ab", "bab a", "aéb"]
    assert unigram.log_probs[unigram.text_ids].tolist() == list(scores.values())
    viterbi_ids = sentencepiece.SentencePieceProcessor(
        model_file=str(model_file)
    ).encode(texts)
    assert sample(unigram, texts, alpha=200).to_pylist() == viterbi_ids


def test_sampling_is_deterministic_per_key_and_seed(spark, model_file):
    generator = TextGenerator()
    text = generator.text(60)
    rows = [(key, text) for key in (1, 2, None)]

    def collect_samples(docs, seed=0):
        encoded = encode_pieces(docs, model_file, seed=seed).collect()
        return {
            (row.doc_id, tuple(row.piece_ids)) for row in encoded if row.text == text
        }

    baseline = collect_samples(table(spark, rows))
    assert len({ids for _, ids in baseline}) == 3
    assert (
        collect_samples(
            table(spark, [(7, generator.text(99)), *rows, *rows]).repartition(3)
        )
        == baseline
    )
    assert not collect_samples(table(spark, rows), seed=1) & baseline


def test_edge_case_and_long_texts_round_trip(spark, model_file):
    texts = [*EDGE_CASE_TEXTS, "▁ marks", "a" * 20_000, TextGenerator().text(200_000)]
    docs = table(spark, [(None, text, "stale") for text in texts], "piece_ids string")
    decoded = decode_pieces(encode_pieces(docs, model_file).drop("text"), model_file)
    assert_rows_equal(decoded.select("text"), [(text,) for text in texts])
    assert_rows_equal(
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model_file), model_file
        ),
        [],
    )


def test_decode_handles_control_ids_invalid_ids_and_incomplete_utf8(
    spark, vocabulary, model_file
):
    word_id = vocabulary.spellings.index(b" the")
    lead_byte_id = int(vocabulary.byte_ids[0xC3])
    rows = [([1, word_id, None, -5, 10**6, 2],), ([lead_byte_id],), ([],), (None,)]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "piece_ids array<int>"), model_file
    )
    assert_rows_equal(decoded.select("text"), [("the",), ("\ufffd",), ("",), (None,)])


def test_sample_corpus_is_encoded_once_and_losslessly(spark, marketplace):
    encoded = queries.sampled_pieces(spark, marketplace)
    assert executed_plan(encoded).count("in_slices(") == 1
    assert_rows_equal(encoded.select("lossless").distinct(), [(True,)])
