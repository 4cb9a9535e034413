"""Pipeline from raw documents to token ids: quality filtering, deduplication, decontamination, PII masking, encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the labels and the
benchmark. All stages except the last preserve their input columns, including extra ones, and empty input always
produces empty output. The three filters operate on ``doc_id``: rows with the same id, or with a null id, are kept or
dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from menagerie.llm import (
    bpe,
    decontamination,
    importance,
    near_duplicates,
    personal_data,
)
from menagerie.llm.corpus import (
    BYTE_BPE_RANKS_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from menagerie.sources.workspace import materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample documents toward those labelled high quality. Toxic, null and empty texts are dropped."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    high_quality_ids = importance.select_high_quality_ids(labels)
    toxic_ids = importance.select_toxic_ids(labels)
    return importance.filter_by_resampling(
        docs, high_quality_ids, unwanted_ids=toxic_ids
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster at 80% five-word shingle similarity. Rows with no words or no id are kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that reveal it. Update ``n_chars``, if present, for modified texts."""
    return personal_data.sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and byte-level BPE ``token_ids`` for each row. Null text yields no tokens."""
    return bpe.encode_documents(
        docs, bpe.read_ranks(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE))
    )


STAGES = [
    ("quality_classifier", select_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
