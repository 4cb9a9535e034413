"""Jobs that run each operator on a full table in a data directory. Most reduce text and token ids to hashes."""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from menagerie.llm import (
    archive,
    bpe,
    chat,
    decontamination,
    host_quality,
    importance,
    near_duplicates,
    personal_data,
    substring_dedup,
    token_counts,
    warc,
)
from menagerie.llm.corpus import (
    BYTE_BPE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from menagerie.operators.balance import ROWS_PER_TASK
from menagerie.operators.sets import join_lookup
from menagerie.sources.workspace import get_scratch_folder


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word windows from each document and hash the remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=20
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and mark documents as kept if they pass the rules and their host is not flagged."""
    evaluated = host_quality.evaluate_quality_by_host(
        read_corpus_table(spark, data_dir, "documents")
    )
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = (col("too_short") | col("repetitive")).alias("base_failed")
    return evaluated.select(
        "doc_id", *metrics, base_failed, "kept", "host", "host_failure_rate"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, listing each match as ``item:start word:end word``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    span_fields = ("item_id", "start_word", "end_word")
    per_document = leaks.groupBy("doc_id").agg(
        F.max("similarity").alias("similarity"),
        sort_array(collect_set(struct(*span_fields))).alias("places"),
    )
    report = join_lookup(
        docs.select("doc_id"), per_document, ["doc_id"], "left"
    ).select(
        "doc_id",
        isnotnull("places").alias("contaminated"),
        array_size("places").cast("bigint").alias("n_items"),
        "similarity",
        _format_structs(col("places"), *span_fields).alias("items"),
    )
    return report.fillna({"n_items": 0, "similarity": 0.0, "items": ""})


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash both the token ids and the decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(BYTE_BPE_RANKS_FILE, tokenizer_dir))
    return bpe.encode_documents(
        read_corpus_table(spark, data_dir, "documents"), ranks
    ).select(
        "doc_id",
        "n_tokens",
        arrow_udf(_digest_ids, "string")("token_ids").alias("ids_sha256"),
        sha2(bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each conversation into training windows, each with its text and loss mask."""
    return chat.format_windows(read_corpus_table(spark, data_dir, "conversations"))


def conversation_digests(
    turns: DataFrame, turns_per_part: int = ROWS_PER_TASK
) -> DataFrame:
    """Format turns as windows, parse them back, and hash each conversation's turns and loss text.

    A conversation is hashed in the task that formatted it. Partial SHA-256 digests cannot be merged, so multi-part
    conversations, and only those, have their text shuffled again and collected into a single row.
    """

    def concat_ordered(text_col: str, order_col: str) -> Column:
        return array_join(
            sort_array(collect_list(struct(order_col, text_col)))[text_col], ""
        )

    def hash_if(condition: Column, text: Column) -> Column:
        return when(condition, sha2(text, 256)).otherwise(text)

    windows = chat.parse_windows(
        chat.format_windows(turns, turns_per_part=turns_per_part)
    )
    lines = transform(
        "new_turns",
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    is_single_part = col("n_parts") == 1
    parts = windows.withColumn("turns", array_join(lines, "")).groupBy(
        *chat.PART_COLUMNS
    )
    parts = parts.agg(
        F.sum(size("new_turns")).alias("n_turns"),
        hash_if(is_single_part, concat_ordered("turns", "first_new_turn")).alias(
            "turns"
        ),
        F.sum(length("loss_text")).alias("loss_chars"),
        hash_if(is_single_part, concat_ordered("loss_text", "first_new_turn")).alias(
            "loss"
        ),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
    )
    conversations = parts.groupBy("conv_id", "n_parts").agg(
        F.sum("n_turns").alias("n_turns"),
        hash_if(~is_single_part, concat_ordered("turns", "part")).alias("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        hash_if(~is_single_part, concat_ordered("loss", "part")).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sum("n_windows").alias("n_windows"),
    )
    return conversations.drop("n_parts")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages as WARC records to a content-addressed archive, then read them back and return their metadata."""
    path = (get_scratch_folder(spark) / f"archive-{uuid.uuid4().hex}").path
    archive.write_archive(
        warc.pages_to_records(read_corpus_table(spark, data_dir, "pages")), path
    )
    return archive.read_archive(spark, path).select(
        warc.header_field("Page-ID").cast("bigint").alias("page_id"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        col("digest").alias("payload_digest"),
        warc.header_field("WARC-Type").alias("record_type"),
        warc.header_field("Refers-To-Page-ID").cast("bigint").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% similarity on five-word shingles, and keep the first of each group."""
    config = near_duplicates.NearDuplicateSearch(shingle_words=5, min_percent=85)
    return near_duplicates.group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), config
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents, weighted by their similarity to those labelled high-quality and non-toxic."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return importance.resample(
        docs,
        importance.select_high_quality_ids(labels),
        unwanted_ids=importance.select_toxic_ids(labels),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII entities by kind, and list their spans along with those of disclosing terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.ENTITY_KINDS
        ),
        sha2(
            _format_structs(
                filter_spans(*personal_data.ENTITY_KINDS), "kind", "start", "end"
            ),
            256,
        ).alias("base_sha256"),
        _format_structs(col("spans"), "kind", "start", "end").alias("spans"),
    )


_JOBS = (
    repeated_passages,
    host_quality_verdicts,
    benchmark_leaks,
    bpe_round_trip,
    chat_windows,
    archived_pages,
    near_duplicate_groups,
    unigram_token_counts,
    quality_resampling,
    personal_data_spans,
)
JOBS = {job.__name__: job for job in _JOBS}


def _digest_ids(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 of each list of token ids, encoded as little-endian unsigned 32-bit integers."""
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between structs."""
    return array_join(
        transform(
            structs, lambda item: concat_ws(":", *(item[name] for name in fields))
        ),
        ",",
    )
