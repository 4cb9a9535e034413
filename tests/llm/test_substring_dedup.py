import random

import numpy as np
import pytest

from menagerie.llm.fm_index import BitVector, FMIndex, WaveletTree
from menagerie.llm.queries import repeated_passages
from menagerie.llm.substring_dedup import remove_repeated_passages
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_words_replaced,
)


def to_dense_ranks(symbols):
    return np.unique(symbols, return_inverse=True)[1]


@pytest.mark.parametrize("size", [1, 63, 64, 65, 1000])
def test_bit_vector_rank_counts_and_select_locates_set_bits(size):
    bits = np.random.default_rng(size).random(size) < 0.3
    vector = BitVector(bits)
    assert vector.rank(np.arange(size + 1)).tolist() == [0, *np.cumsum(bits)]
    assert (
        vector.select(np.arange(bits.sum())).tolist() == np.flatnonzero(bits).tolist()
    )


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    sequence = to_dense_ranks(rng.zipf(1.5, 20_000))
    tree = WaveletTree(sequence)
    symbols = rng.choice(sequence, 300)
    positions = rng.integers(0, len(sequence) + 1, 300)
    assert tree.rank(symbols, positions).tolist() == [
        (sequence[:end] == s).sum() for s, end in zip(symbols, positions)
    ]

    probabilities = np.bincount(sequence) / len(sequence)
    bits_with_rank_directory = 8 * tree.bits.nbytes / len(sequence)
    assert bits_with_rank_directory < 1.5 * (1 - probabilities @ np.log2(probabilities))


@pytest.mark.parametrize("min_count", [1, 2])
@pytest.mark.parametrize("seed", range(5))
def test_fm_index_matching_statistics_match_brute_force(seed, min_count):
    rng, depth = np.random.default_rng(seed), 6
    indexed_sequences, queries = (
        [rng.integers(0, 3, rng.integers(1, 40)).tolist() for _ in range(9)]
        for _ in "ab"
    )
    index = FMIndex(
        np.concatenate(indexed_sequences),
        np.array([len(sequence) for sequence in indexed_sequences]),
        depth,
    )

    def find_longest_match_length(suffix):
        counts = (
            sum(
                plain.word_ngrams(sequence, n).count(tuple(suffix[:n]))
                for sequence in indexed_sequences
            )
            for n in range(1, depth + 1)
        )
        return sum(count >= min_count for count in counts)

    lengths, _ = index.matching_statistics(
        np.concatenate(queries), [len(query) for query in queries], min_count
    )
    assert lengths.tolist() == [
        find_longest_match_length(query[start:])
        for query in queries
        for start in range(len(query))
    ]


@pytest.mark.parametrize("crowded_above", [3, 128])
def test_dedup_matches_reference_on_duplicates_shared_passages_and_edge_cases(
    spark, crowded_above
):
    passage = generate_text("shared", 60)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n)} {passage}\n{generate_text(-n, 25)}"
            for n in range(1, 12)
        ),
        *(" ".join(passage.split()[3 : 3 + length]) for length in (19, 20, 21)),
        long_text,
        with_words_replaced(long_text, range(0, 30_000, 37)),
        *[generate_text("copied", 300)] * 5,
        f"{generate_text('twice', 30)} between {generate_text('twice', 30)}",
    ]
    ids = random.Random(1).sample(
        [-(2**63), 2**63 - 1, *range(-9, len(texts) - 11)], len(texts)
    )
    rows = list(zip(ids, texts))
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), crowded_above=crowded_above
    )
    assert collect_by_id(
        result_df, "n_words", "n_removed", "text"
    ) == plain.remove_repeated_spans(rows, 20)


@pytest.mark.parametrize("window", [1, 7])
def test_dedup_matches_reference_on_small_vocabulary(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 60)))) for n in range(40)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, crowded_above=60
    )
    assert collect_by_id(
        result_df, "n_words", "n_removed", "text"
    ) == plain.remove_repeated_spans(rows, window)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x a b c y a b c"),
        (2, "x"),
    ]
    result = (
        remove_repeated_passages(create_documents_df(spark, rows), window=3)
        .orderBy("doc_id", "n_words")
        .collect()
    )
    assert [
        (row.doc_id, row.text, [tuple(span) for span in row.removed]) for row in result
    ] == [
        (None, "a b c", []),
        (1, "a b c", []),
        (1, "a b c", []),
        (2, "x", []),
        (2, "x y", [(1, 4), (5, 8)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, medium_sample):
    expected = plain.remove_repeated_spans(
        read_sample_rows(spark, medium_sample, "documents", "doc_id", "text"), 20
    )
    assert collect_by_id(
        repeated_passages(spark, medium_sample), "n_words", "n_removed", "kept_sha256"
    ) == {
        doc_id: (n_words, n_removed, plain.sha256(text))
        for doc_id, (n_words, n_removed, text) in expected.items()
    }
