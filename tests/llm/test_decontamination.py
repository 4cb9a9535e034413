import random
import re

import numpy as np
import pytest

from menagerie.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from menagerie.llm.queries import benchmark_leaks
from menagerie.llm.simhash import MAX_WINDOW, HammingIndex, WindowFingerprints
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_sample_rows,
    table,
    with_words_replaced,
)


def items(spark, rows):
    return table(spark, rows, "item_id bigint, text string")


def collect_leaks(spark, doc_rows, benchmark_rows, config=LeakSearchConfig()):
    leaks_df = find_leaks(
        create_documents_df(spark, doc_rows), items(spark, benchmark_rows), config
    )
    return {row[:2]: row[2:] for row in leaks_df.collect()}


@pytest.mark.parametrize("width", [1, 9, MAX_WINDOW])
def test_simhash_is_bitwise_majority_of_word_hashes(width):
    hashes = np.random.default_rng(0).integers(0, 2**64, 2000, np.uint64)
    starts = np.arange(0, 2000 - width, 97)

    def compute_simhash(window):
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(int(word_hash) >> bit & 1 for word_hash in window) > width
        )

    assert WindowFingerprints(hashes).at(starts, width).tolist() == [
        compute_simhash(hashes[s : s + width]) for s in starts
    ]


@pytest.mark.parametrize("radius", [0, 4, 8])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 12, replace=False))
        for n in range(3000)
    ]
    queries = rng.choice(fingerprints, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).near(queries))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("block_words", [50_000, 700])
def test_finds_benchmark_items_across_lengths_and_offsets(spark, block_words):
    lengths = [*range(5, 45), 90, 400]
    cases = [(length, offset) for length in lengths for offset in range(12)]
    rows = [
        (
            n,
            f"{generate_text(f'before {n}', offset)} {generate_text(length, length)} {generate_text(f'after {n}', offset % 3)}",
        )
        for n, (length, offset) in enumerate(cases)
    ]
    benchmark_df = items(
        spark, [(length, generate_text(length, length)) for length in lengths]
    )
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        benchmark_df,
        LeakSearchConfig(block_words=block_words),
    )
    assert collect_by_id(
        leaks_df, "item_id", "similarity", "start_word", "end_word"
    ) == {
        n: (length, 1.0, offset, offset + length)
        for n, (length, offset) in enumerate(cases)
    }


def test_drops_reformatted_and_lightly_edited_items_but_keeps_fragments_and_reordered_text(
    spark,
):
    item = generate_text("item", 54)
    words = item.split()
    contaminated_texts = [
        item.upper().replace(" ", ",\n"),
        f"{generate_text(1, 30_000)}.{item}",
        with_words_replaced(item, [20]),
        " ".join([*words[:30], "inserted", *words[30:]]),
        " ".join(words[10:]),
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[11:]),
        " ".join(reversed(words)),
        with_words_replaced(item, range(0, 54, 9)),
    ]
    docs_df = create_documents_df(spark, enumerate([*contaminated_texts, *clean_texts]))
    decontaminated_df = drop_contaminated(
        docs_df, items(spark, [(7, item), (8, None), (9, "one"), (10, "")])
    )
    assert decontaminated_df.columns == docs_df.columns
    assert collect_by_id(decontaminated_df, "text") == dict(
        enumerate(clean_texts, len(contaminated_texts))
    )


@pytest.mark.parametrize("replaced", [0, 2, 5])
def test_leaks_with_inserted_phrase_match_brute_force_at_any_offset(spark, replaced):
    # The benchmark items and their edits are synthetic test data.
    benchmark_rows = [
        (length, generate_text(length, length)) for length in (15, 24, 36, 47, 59)
    ]
    texts = [
        " ".join(
            [
                generate_text("before", offset),
                *words[:position],
                "the correct answer is this",
                *words[position + replaced :],
            ]
        )
        for words in (text.split() for _, text in benchmark_rows)
        for position in range(len(words))
        for offset in range(12)
    ]
    doc_rows = list(enumerate(texts))
    expected = plain.leaks(doc_rows, benchmark_rows)
    assert 0 < len(expected) < len(doc_rows)
    assert collect_leaks(spark, doc_rows, benchmark_rows) == expected


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(radius=0, block_words=150)]
)
def test_leaks_from_fragmented_items_match_brute_force(spark, search):
    # Synthetic test data: benchmark items are split into fragments and interleaved with other words.
    rng = random.Random(0)
    texts = [generate_text(length, length) for length in (5, 6, 12, 30, 80)]
    texts += [
        f"{generate_text('prompt', 25)} {generate_text(f'question {n}', 6)}"
        for n in range(4)
    ]
    texts += ["echo " * 20, f"{generate_text('refrain', 7)} " * 4]

    def build_fragmented_text(words):
        split_index = rng.randrange(len(words))
        fragments = [
            words[:split_index],
            words[max(split_index - rng.randrange(5), 0) :],
            words[rng.randrange(len(words)) :],
        ]
        rng.shuffle(fragments)
        return " ".join(
            f"{' '.join(fragment)} {generate_text(rng.random(), rng.randrange(len(words)))}"
            for fragment in fragments
        )

    doc_rows = [
        (n, build_fragmented_text(rng.choice(texts).split())) for n in range(1000)
    ]
    benchmark_rows = list(enumerate(texts))
    assert collect_leaks(spark, doc_rows, benchmark_rows, search) == plain.leaks(
        doc_rows, benchmark_rows
    )


def test_prompt_shared_by_all_items_is_downweighted(spark):
    prompt = generate_text("prompt", 50)
    benchmark_df = items(
        spark, [(n, f"{prompt} {generate_text(n, 8)}") for n in range(30)]
    )
    leaks_df = find_leaks(
        create_documents_df(
            spark, [(0, prompt), (1, f"{prompt} {generate_text(4, 8)}")]
        ),
        benchmark_df,
    )
    assert collect_by_id(leaks_df, "item_id") == {1: 4}


def test_handles_null_and_duplicate_ids(spark):
    item = generate_text("item", 20)
    leaks_df = find_leaks(
        create_documents_df(spark, [(None, item), (1, item), (1, item)]),
        items(spark, [(None, item)] * 2),
    )
    assert [row[:2] for row in leaks_df.orderBy("doc_id").collect()] == [
        (None, None),
        (1, None),
        (1, None),
    ]


def test_empty_input_returns_no_rows(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        find_leaks(create_documents_df(spark, []), items(spark, rows)).collect() == []
    )
    assert (
        find_leaks(create_documents_df(spark, rows), items(spark, [])).collect() == []
    )


def test_sample_corpus_matches_reference(spark, medium_sample):
    def read_shingle_sets(table_name, id_column):
        rows = read_sample_rows(spark, medium_sample, table_name, id_column, "text")
        return {
            row_id: set(plain.word_ngrams(re.findall(r"\w+", text.lower()), 5))
            for row_id, text in rows
        }

    benchmark_shingle_sets = read_shingle_sets("benchmark", "item_id").values()
    expected = {
        doc_id: sum(
            len(doc_shingles & item_shingles) >= 0.8 * len(item_shingles)
            for item_shingles in benchmark_shingle_sets
        )
        for doc_id, doc_shingles in read_shingle_sets("documents", "doc_id").items()
    }
    assert any(expected.values())
    assert collect_by_id(benchmark_leaks(spark, medium_sample), "n_items") == expected
