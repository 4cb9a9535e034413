import random
import struct

import pytest
import sentencepiece
from tokenizers.models import Unigram

from menagerie.llm.corpus import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from menagerie.llm.queries import unigram_token_counts
from menagerie.llm.token_counts import (
    SPACE_MARKER,
    ViterbiCounter,
    count_tokens,
    unigram_scores,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
)

# SentencePiece protobuf fields that select a unigram model with byte fallback and preserve all whitespace.
UNIGRAM_SETTINGS = b"\x12\x05\x18\x01\x98\x02\x01" + b"\x1a\x02\x20\x00"
ORDINARY, UNKNOWN, BYTE = 1, 2, 6


def unigram_model_file(scores):
    def serialize_piece(piece, score, piece_type):
        fields = (
            bytes([0x0A, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    reserved = [
        serialize_piece("<unk>", 0, UNKNOWN),
        *(serialize_piece(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)),
    ]
    return b"".join(
        [
            *reserved,
            *(
                serialize_piece(piece, score, ORDINARY)
                for piece, score in scores.items()
            ),
            UNIGRAM_SETTINGS,
        ]
    )


@pytest.fixture(scope="module")
def model():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def library_count(model):
    unigram = sentencepiece.SentencePieceProcessor(
        model_proto=unigram_model_file(unigram_scores(model))
    )
    return lambda text: len(unigram.encode(text or ""))


@pytest.mark.parametrize("seed", range(20))
def test_ties_and_unknown_characters_match_tokenizers_library(seed):
    rng = random.Random(seed)
    pieces = {
        "".join(
            rng.choices(f"ab{SPACE_MARKER}" if seed % 2 else "abc", k=rng.randint(1, 4))
        )
        for _ in range(25)
    }
    # Scores roughly proportional to piece length produce many tied segmentations.
    scores = {
        piece: -float(len(piece) + rng.randint(0, 1))
        for piece in sorted({*pieces, SPACE_MARKER})
    }
    counter = ViterbiCounter(scores, byte_fallback=False)
    unigram = Unigram([("<unk>", 0.0), *scores.items()], 0, False)
    for text in (
        "".join(rng.choices(f"aaabbbc{SPACE_MARKER}é", k=rng.randint(0, 30)))
        for _ in range(300)
    ):
        assert counter.count(text) == len(unigram.tokenize(text))


def test_unigram_model_scores_are_preserved():
    scores = {
        SPACE_MARKER: -1.5,
        "a": -2.25,
        "b": -2.0,
        "ab": -4.5,
        f"{SPACE_MARKER}b": -3.0,
    }
    model = sentencepiece.SentencePieceProcessor(model_proto=unigram_model_file(scores))
    assert unigram_scores(model) == scores
    assert (
        ViterbiCounter.of_model(model).count(model.normalize("ab bé"))
        == len(model.encode("ab bé"))
        == 6
    )


def test_count_tokens_handles_edge_case_texts_with_null_and_duplicate_ids(
    spark, library_count
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)]),
        (99, "twice"),
        (99, "twice"),
    ]
    result = (
        count_tokens(
            create_documents_df(spark, rows),
            resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, result)) == [
        (doc_id, library_count(text)) for doc_id, text in rows
    ]


def test_count_tokens_handles_empty_input(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []),
            resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
        ).collect()
        == []
    )


def test_sample_corpus_counts_match_sentencepiece(
    spark, medium_sample, model, library_count
):
    rows = read_sample_rows(spark, medium_sample, "documents", "doc_id", "text")
    counts = collect_by_id(unigram_token_counts(spark, medium_sample), "n_tokens")
    assert counts == {doc_id: library_count(text) for doc_id, text in rows}
    assert sum(counts.values()) == pytest.approx(
        sum(len(model.encode(text)) for _, text in rows), rel=0.05
    )
