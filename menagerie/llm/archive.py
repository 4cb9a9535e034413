"""A content-addressed archive of WARC records.

``payloads`` stores deduplicated bodies keyed by SHA-256 digest. ``heads`` stores each record's exact header bytes
and the digest of its body. Both are Parquet tables, so headers can be queried without scanning payloads, and
joining on the digest reconstructs the original records.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_substr,
    sha2,
    when,
)

from menagerie.llm.warc import header_field
from menagerie.operators.sets import join_lookup
from menagerie.sources.folders import Folder
from menagerie.sources.workspace import materialize

_HEADS_SCHEMA = "head binary, digest string"
_PAYLOADS_SCHEMA = "digest string, payload binary"
_EMPTY_PAYLOAD_DIGEST = hashlib.sha256().hexdigest()

# Small row groups keep reader and writer memory usage low, even with large payloads.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 << 20)}


def write_archive(records: DataFrame, path: str) -> None:
    """Atomically write ``(head, body)`` records to a new archive.

    Bodies with the same digest are compared byte for byte during deduplication, and a hash collision raises
    ``ValueError``. A null head or body is stored as empty bytes. Duplicate records each keep their own header row.
    Extra columns are ignored, and empty input produces an empty archive.
    """
    spark = records.sparkSession
    records = records.select(
        coalesce("head", lit(b"")), coalesce("body", lit(b""))
    ).toDF("head", "payload")
    records = records.withColumn("digest", sha2("payload", 256))
    parent, _, name = Folder(spark, path).qualified().rpartition("/")
    with Folder(spark, parent).draft() as temp_dir:
        headers = _write_and_reload(
            records.select("head", "digest"), temp_dir / "heads", _HEADS_SCHEMA
        )
        duplicate_digests = materialize(_find_duplicate_digests(headers))
        # Unique payloads are written directly. The rest are deduplicated map-side before any shuffle.
        unique, duplicates = (
            join_lookup(
                records.select("digest", "payload"), duplicate_digests, ["digest"], how
            )
            for how in ("anti", "semi")
        )
        payloads = _write_and_reload(
            unique.unionByName(duplicates.distinct()),
            temp_dir / "payloads",
            _PAYLOADS_SCHEMA,
        )
        if collision := _find_duplicate_digests(payloads).first():
            raise ValueError(f"different payloads have the digest {collision.digest}")
        temp_dir.publish(name)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's original ``head`` and ``body``, along with its resolved ``payload`` and payload ``digest``.

    A ``revisit`` record with no body resolves to the payload referenced by its SHA-256 payload digest, or to null if
    that payload is not in the archive. Checksums are verified on read, and a corrupt or missing body fails the job.
    """
    headers = spark.read.schema(_HEADS_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")

    def raise_payload_error(reason: str):
        return raise_error(
            concat(lit("the archive's payload "), "digest", lit(f" is {reason}"))
        )

    digest_matches = sha2("payload", 256) == col("digest")
    payloads = payloads.withColumn(
        "payload",
        when(digest_matches, col("payload")).otherwise(raise_payload_error("damaged")),
    )

    has_body = col("digest") != _EMPTY_PAYLOAD_DIGEST
    revisit_digest = regexp_substr(
        header_field("WARC-Payload-Digest"), lit("(?<=^sha256:)[0-9a-f]{64}")
    )
    join_key = when(
        ~has_body & (header_field("WARC-Type") == "revisit"), revisit_digest
    ).otherwise(col("digest"))
    headers = headers.select(
        "head", has_body.alias("has_body"), join_key.alias("digest")
    )

    payload = coalesce("payload", when(col("has_body"), raise_payload_error("lost")))
    body = when(col("has_body"), payload).otherwise(lit(b""))
    joined = join_lookup(headers, payloads, ["digest"], "left")
    return joined.select("head", body.alias("body"), payload.alias("payload"), "digest")


def _write_and_reload(df: DataFrame, folder: Folder, schema: str) -> DataFrame:
    df.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
    return df.sparkSession.read.schema(schema).parquet(folder.path)


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return df.groupBy("digest").count().filter(col("count") > 1).select("digest")
