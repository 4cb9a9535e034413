"""Synthetic texts and small DataFrames for the tests."""

import random

from menagerie.llm.corpus import read_corpus_table

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "no break and wide\u0085spaces are\x1cno separators",
    "nul\x00inside, an emoji 🦉, é and 漢字, İstanbul, ǅ",
    "\r\nline\r\nline\r\n\n\nline\nline\n",
    "echo " * 70,
    "x" * 30_000,
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "words",
        "lines",
        "host",
        "kept",
        "row",
        "spans",
        "text_hash",
        "start",
        "end",
        "home",
        "anchor",
        "node",
        "root",
    ),
    *(
        "pivot",
        "digest",
        "payload",
        "position",
        "tokens",
        "rank",
        "slice",
        "key",
        "log_weight",
        "n_tokens",
        "a.b c",
    ),
    "_other_doc_id",
)


def generate_text(seed, n_words):
    """Generate words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "an be co du el fi go ha in jo ka lu me no or pa qui re so tu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def with_words_replaced(text, positions, replacement="changed"):
    return " ".join(
        replacement if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def with_insults(text):
    """Replace every 25th word with a made-up insult."""
    rng = random.Random(text)
    insults = ("grumbox", "snarfle", "dorkwit,", "Blargh!")
    return " ".join(
        word if index % 25 else rng.choice(insults)
        for index, word in enumerate(text.split(" "))
    )


def table(spark, rows, schema):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions in operators."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 3), schema)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def create_documents_df(spark, rows):
    return table(spark, rows, "doc_id bigint, text string")


def create_ids_df(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def read_sample_rows(spark, data_dir, table_name, *columns):
    return [
        tuple(row)
        for row in read_corpus_table(spark, data_dir, table_name)
        .select(*columns)
        .collect()
    ]


def collect_by_id(df, *columns):
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    values_by_id = {
        row[0]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("EvalPython", "InPandas", "InArrow"))
