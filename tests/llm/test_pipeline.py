import pytest

from corpus_pipeline import STAGES, run
from menagerie.llm.bpe import decode, read_ranks
from menagerie.llm.corpus import BYTE_BPE_RANKS_FILE, resolve_tokenizer_path
from menagerie.sources.workspace import materialize
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    table,
    with_insults,
    with_words_replaced,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_TEXTS = {n: generate_text(n, 200) for n in range(60)}
# Synthetic test data: toxic and low-quality text, duplicates, a leaked benchmark item and an email address.
TOXIC_TEXTS = {n: with_insults(generate_text(n, 200)) for n in range(100, 120)}
INJECTED_TEXTS = {
    **TOXIC_TEXTS,
    **{n: generate_text(n, 200).upper().replace(" ", "!! ") for n in range(60, 75)},
    80: CLEAN_TEXTS[1],
    81: with_words_replaced(CLEAN_TEXTS[2], [50, 150]),
    82: f"{generate_text(82, 100)} {BENCHMARK_ITEM} {generate_text(-82, 100)}",
    83: f"{generate_text(83, 200)} someone@example.org",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (n, int(n in CLEAN_TEXTS or n in TOXIC_TEXTS), int(n in TOXIC_TEXTS))
        for n in (*range(0, 75, 2), *range(100, 120, 2))
    ]
    tables = {
        "documents": (
            [
                (n, text, "en", "here", len(text))
                for n, text in (CLEAN_TEXTS | INJECTED_TEXTS).items()
            ],
            DOCUMENTS_SCHEMA,
        ),
        "labels": (labels, "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(0, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, data_dir):
    decoded_text = decode(
        "token_ids", read_ranks(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    ).cast("string")
    assert collect_by_id(
        run(spark, data_dir).withColumn("text", decoded_text), "text"
    ) == CLEAN_TEXTS | {83: f"{generate_text(83, 200)} [EMAIL]"}


@pytest.mark.parametrize(
    "texts", [(), (*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS)], ids=["no rows", "odd rows"]
)
def test_cleaning_stages_preserve_schema(spark, data_dir, texts):
    rows = [
        (1000 + n % 12 if n % 5 else None, text, None, None, None)
        for n, text in enumerate(texts)
    ]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    *cleaning_stages, (_, encode) = STAGES
    for _, stage in cleaning_stages:
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.exceptAll(docs_df).isEmpty() and result_df.isEmpty() == (
            not rows
        )
    assert encode(spark, docs_df, data_dir).count() == len(rows)
