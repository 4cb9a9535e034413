"""Input table helpers and the word definition shared by the text operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tokenizer vocabulary files used by the queries and the pipeline.
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {filename}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, filename)


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (null as empty) to avoid name collisions with an operator's own columns."""
    return docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop rejected documents using a null-safe anti join on ``doc_id``, preserving all columns."""
    rejected_ids = rejected.select(col("doc_id").alias("rejected_id"))
    return docs.join(
        rejected_ids,
        docs["doc_id"].eqNullSafe(rejected_ids["rejected_id"]),
        "left_anti",
    )
