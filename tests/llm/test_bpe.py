import random
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col

from menagerie.llm.bpe import (
    SPLIT_PATTERN,
    PrefixEncoder,
    decode,
    encode_documents,
    find_last_merges,
    read_ranks,
)
from menagerie.llm.corpus import BYTE_BPE_RANKS_FILE, resolve_tokenizer_path
from menagerie.llm.queries import bpe_round_trip
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = (
    *"aaeeinst  \n\t!.-=_0019é漢🦉",
    "'s",
    "'ll",
    "ing",
    "the",
    " ",
    "\x1c",
    "\x85",
    "    ",
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))


@pytest.fixture(scope="module")
def encoder(ranks):
    return PrefixEncoder(ranks, find_last_merges(ranks))


def build_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def random_text(rng, max_fragments=40):
    fragments = rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments))
    return "".join(fragment * rng.choice((1, 1, 1, 2, 7)) for fragment in fragments)


@pytest.mark.parametrize("name", [BYTE_BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_on_random_texts(name):
    ranks = read_ranks(resolve_tokenizer_path(name))
    rng = random.Random(0)
    encoder = PrefixEncoder(ranks, find_last_merges(ranks))
    reference_encode = build_tiktoken_encoder(ranks)
    texts = [random_text(rng) for _ in range(3000)]
    assert encoder.encode(pa.array(["sliced off", *texts])[1:]).to_pylist() == list(
        map(reference_encode, texts)
    )
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[], []]


def test_pretokenization_matches_tiktoken_across_unicode_characters(ranks, encoder):
    reference_encode = build_tiktoken_encoder(ranks)
    characters = (
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [f"{character}'s {character}1  {character}" for character in characters]
    encoded = encoder.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, encoded) if ids != reference_encode(text)
    ] == []


def test_last_token_table_encodes_every_prefix_and_extends_incrementally(
    ranks, encoder
):
    piece = ("unbelievably" + "a" * 41 + "=" * 150 + "thethe").encode()
    encode_unsplit = build_tiktoken_encoder(ranks, "(?s).+")
    last_tokens = encoder.last_tokens(piece)
    for end in range(len(piece) + 1):
        assert encoder.ids_from(last_tokens[:end]) == encode_unsplit(
            piece[:end].decode()
        )
        assert encoder.last_tokens(piece, known=last_tokens[:end]) == last_tokens


def test_incremental_encoding_after_edit_matches_full_encoding(ranks, encoder):
    rng = random.Random(1)
    reference_encode = build_tiktoken_encoder(ranks)
    for _ in range(2000):
        old_text = random_text(rng)
        start, end = sorted(rng.choices(range(len(old_text) + 1), k=2))
        new_text = old_text[:start] + random_text(rng, 3) + old_text[end:]
        assert encoder.encode_edited(
            new_text, np.array(reference_encode(old_text), np.int32)
        ).tolist() == reference_encode(new_text)


def test_edge_case_and_long_texts_round_trip(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 50_000), "<|endoftext|>"]
    reference_encode = build_tiktoken_encoder(ranks)
    encoded_df = encode_documents(create_documents_df(spark, enumerate(texts)), ranks)
    assert collect_by_id(
        encoded_df.withColumn("decoded", decode("token_ids", ranks)),
        "token_ids",
        "decoded",
    ) == {
        n: (reference_encode(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    }


def test_incremental_encoding_handles_null_and_duplicate_doc_ids(spark, ranks):
    reference_encode = build_tiktoken_encoder(ranks)
    rows = [
        (None, "It was walking", reference_encode("It was walk")),
        (1, "new", None),
        (1, "new", None),
        (2, None, [5]),
    ]
    docs_df = spark.createDataFrame(
        rows, "doc_id bigint, text string, token_ids array<int>"
    )
    result = (
        encode_documents(docs_df, ranks, earlier_ids="token_ids")
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.token_ids) for row in result] == [
        (row[0], reference_encode(row[1] or "")) for row in rows
    ]


def test_invalid_token_ids_decode_to_null(spark, ranks):
    token_ids_df = spark.createDataFrame(
        enumerate([None, [0, None], [-1], [len(ranks)], [], [0]]),
        "n int, ids array<int>",
    )
    decoded = collect_by_id(
        token_ids_df.withColumn("text", decode(col("ids"), ranks)), "text"
    )
    assert decoded == {0: None, 1: None, 2: None, 3: None, 4: b"", 5: b"!"}


def test_rejects_invalid_merge_ranks():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="ranks before"):
        find_last_merges({**single_bytes, b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="every byte"):
        find_last_merges({b"a": 0})


def test_empty_input_returns_no_rows(spark, ranks):
    assert encode_documents(create_documents_df(spark, []), ranks).collect() == []


def test_sample_corpus_matches_reference(spark, ranks, medium_sample):
    def compute_digests(text, encode=build_tiktoken_encoder(ranks)):
        ids = encode(text)
        return (
            len(ids),
            plain.sha256(struct.pack(f"<{len(ids)}I", *ids)),
            plain.sha256(text),
        )

    assert collect_by_id(
        bpe_round_trip(spark, medium_sample), "n_tokens", "ids_sha256", "decoded_sha256"
    ) == {
        doc_id: compute_digests(text)
        for doc_id, text in read_sample_rows(
            spark, medium_sample, "documents", "doc_id", "text"
        )
    }
