import random

import pytest

from menagerie.llm.personal_data import ENTITY_KINDS, find_personal_data, sanitise
from menagerie.llm.queries import personal_data_spans
from tests.llm import plain
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    uses_python_udf,
    read_sample_rows,
)

# All addresses and numbers are synthetic test data; the card number is a well-known test value.
CARD_NUMBER = "4111 1111 1111 1111"
EDGE_CASE_PII_TEXTS = (
    "a@b.c_d@e.f and x@y and first.last+tag@mail.example.org.",
    "🦉 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 00000000000255.0.0.1 99999999999999999999.1.1.1.1",
    f"{CARD_NUMBER}, 4111-1111-1111-1112, 1 {CARD_NUMBER}, 4111  1111 1111 1111",
    "+1 (555) 010-0199. +12345678 +1234567890123456 ++49.30.123.45.67 +4222222222222@example.org",
    "7" * 3000 + " " + "1 " * 3000,
)


def collect_entity_spans(result_df):
    spans_by_id = collect_by_id(result_df, "spans")
    return {
        doc_id: [span[:3] for span in spans if span.kind in ENTITY_KINDS]
        for doc_id, spans in spans_by_id.items()
    }


def test_entity_spans_match_reference(spark):
    rng = random.Random(0)
    fragments = [*"0123456789....  --+@@ab(_é", "255", "1.2", "+1", CARD_NUMBER, "a.b"]
    random_texts = ("".join(rng.choices(fragments, k=80)) for _ in range(600))
    rows = list(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_PII_TEXTS, *random_texts]))
    assert collect_entity_spans(
        find_personal_data(create_documents_df(spark, rows))
    ) == {n: plain.find_entity_spans(t) for n, t in rows}


def test_masking_handles_long_character_runs_and_many_entities(spark):
    rows = [
        (0, "a" * 500_000 + " @ " + "1" * 500_000 + ". a@b" + ".c" * 50_000),
        (1, "é 10.0.0.1," * 20_000),
    ]
    masked_texts = collect_by_id(sanitise(create_documents_df(spark, rows)), "text")
    assert masked_texts == {
        0: rows[0][1].partition("a@b")[0] + "[EMAIL]",
        1: "é [IP]," * 20_000,
    }


def test_quasi_identifiers_are_removed_or_generalised(spark):
    rows = [
        (n, f"Write to Zorba of Quuxton at z@example.org, said zorba on day {n}.")
        for n in range(3)
    ]
    rows += [(3, "Quuxton is a town."), (4, "Write to Solo at s@example.org")]
    rows += [
        (n, f"Write to us at noon of day {n % 3}, we said on it.")
        for n in range(5, 200)
    ]
    masked_texts = collect_by_id(sanitise(create_documents_df(spark, rows)), "text")
    assert masked_texts == {
        **dict(rows),
        **{n: f"Write to  of [NAME] at [EMAIL], said  on day {n}." for n in range(3)},
        4: "Write to Solo at [EMAIL]",
    }


@pytest.mark.parametrize(
    "entity, neighbour, space",
    [("z@example.org", "n{}x{}@example.org", " "), ("10.0.0.1", "999.{}.{}.1", " \n ")],
)
def test_context_window_spans_ten_words_per_side_across_other_matches(
    spark, entity, neighbour, space
):
    # The names are synthetic test data. Only the middle entity recurs, so only it can be inferred from its context.
    def build_text(n):
        neighbours = [neighbour.format(n, i) for i in range(18)]
        return space.join(
            ["Early", "Jane", *neighbours[:9], entity, *neighbours[9:], "Roe", "Late"]
        )

    rows = [(n, build_text(n) if n < 2 else "nothing to see") for n in range(50)]
    words = collect_by_id(sanitise(create_documents_df(spark, rows)), "text")[0].split()
    assert {"Early", "Jane", "Roe", "Late"}.intersection(words) == {"Early", "Late"}


def test_long_comma_separated_list_is_not_treated_as_one_word(spark):
    # The name and addresses are synthetic test data.
    def build_text(n):
        return f"Jane n{n}@example.org,z@example.org," + ",".join(
            f"n{n}x{i}@example.org" for i in range(5000)
        )

    rows = [(n, build_text(n) if n < 2 else "nothing to see") for n in range(50)]
    assert collect_by_id(sanitise(create_documents_df(spark, rows)), "text")[
        0
    ] == " " + ",".join(["[EMAIL]"] * 5002)


def test_masking_preserves_rows_and_schema_and_merges_overlapping_spans(spark):
    rows = [
        (None, "🦉 1.2.3.4 🦉"),
        (1, "a +4222222222222@example.org b"),
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "CAST(-1 AS bigint) AS n_chars"
    )
    masked_df = sanitise(docs_df, length_column="n_chars")
    assert masked_df.dtypes == docs_df.dtypes
    assert [
        (*row[:2], row.n_chars) for row in masked_df.orderBy("doc_id", "text").collect()
    ] == [
        (None, "🦉 [IP] 🦉", 8),
        (1, "a [EMAIL] b", 11),
        (1, "clean", -1),
        (2, None, -1),
        (2, None, -1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, medium_sample):
    def summarise_spans(text):
        spans = plain.find_entity_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in ENTITY_KINDS)
        return (
            *counts,
            plain.sha256(
                ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
            ),
        )

    result_df = personal_data_spans(spark, medium_sample)
    assert collect_by_id(
        result_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
    ) == {
        doc_id: summarise_spans(text)
        for doc_id, text in read_sample_rows(
            spark, medium_sample, "documents", "doc_id", "text"
        )
    }
    assert result_df.filter(
        "(spans = '') != (n_email + n_ip + n_card + n_phone = 0)"
    ).isEmpty() and not uses_python_udf(result_df)
