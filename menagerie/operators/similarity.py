"""Find near-duplicate sets with MinHash LSH, avoiding an all-pairs comparison."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from menagerie.operators.balance import materialize_by
from menagerie.operators.pairs import pairs_within
from menagerie.operators.ranking import first_per_group
from menagerie.operators.sets import join_lookup, semi_join, union_by_name
from menagerie.sources.workspace import materialize

# Buckets with up to this many sets are self-joined directly. Larger buckets are split first.
HOT_BUCKET_THRESHOLD = 64

# Sampling one in this many sets is enough to detect buckets too large for one task. Does not affect results.
_SCOUTING_STEP = 100


def find_similar_sets(
    df: DataFrame,
    owner_col: str,
    element_col: str,
    threshold: Fraction,
    min_size: int = 1,
    bands: int = 32,
    hashes_per_band: int = 8,
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``df`` must be unique by owner and element. The result has ``a < b``, with the exact ``shared`` count and
    ``similarity``. Owners of identical sets are always paired. Such sets are deduplicated to one representative for
    the search, so they do not inflate buckets and are verified only once. MinHash finds other pairs with probability
    ``1 - (1 - similarity ** hashes_per_band) ** bands``, which is 99.7% at 0.8 with the defaults. Sets are never
    collected into a single row, so they can be of any size.
    """
    df = materialize_by(
        df.select(col(owner_col).alias("owner"), col(element_col).alias("element")),
        "owner",
    )
    summaries = materialize(_summarise_sets(df).filter(col("size") >= min_size))
    unique_sets = first_per_group(summaries, ["set_id"], ["owner"]).withColumnRenamed(
        "owner", "deputy"
    )
    unique_sets = materialize(
        unique_sets.withColumn("number", monotonically_increasing_id())
    )
    set_owners = materialize(
        summaries.select("set_id", "owner")
        .join(unique_sets, "set_id")
        .select("deputy", "size", "owner")
    )

    buckets = materialize(_find_shared_buckets(unique_sets, df, bands, hashes_per_band))
    similar_pairs = _verify_candidates(
        materialize(_candidates(buckets, df, threshold)), df, threshold
    )
    for side in ("a", "b"):
        similar_pairs = similar_pairs.join(
            set_owners.select("deputy", "owner").toDF(f"deputy_{side}", side),
            f"deputy_{side}",
        )
    similar_pairs = similar_pairs.select(
        least("a", "b").alias("a"),
        greatest("a", "b").alias("b"),
        "shared",
        "similarity",
    )

    identical_pairs = pairs_within(
        set_owners.select(struct("deputy", "size").alias("set"), "owner"),
        "set",
        "owner",
    )
    return similar_pairs.union(identical_pairs.select("a", "b", "set.size", lit(1.0)))


def _summarise_sets(df: DataFrame) -> DataFrame:
    """Compute each owner's set ``size``, order-independent 128-bit ``set_id`` and ``sketch`` (one bit per element)."""
    grouped = df.withColumn("hashed", xxhash64("element")).groupBy("owner")
    return grouped.agg(
        count("*").alias("size"),
        struct(bit_xor("hashed"), bit_xor(xxhash64(lit(1), "element"))).alias("set_id"),
        bit_or(expr("shiftleft(1L, int(hashed & 63))")).alias("sketch"),
    )


def _assign_lsh_buckets(
    unique_sets: DataFrame, elements: DataFrame, bands: int, hashes_per_band: int
) -> DataFrame:
    """Return one row per set and band, with the set's ``number`` and its LSH ``bucket``."""

    def hash_band(band: int) -> Column:
        seeds = range(band * hashes_per_band, (band + 1) * hashes_per_band)
        return expr(
            f"xxhash64({', '.join(f'min(hash({seed}, hashed))' for seed in seeds)})"
        )

    # The join colocates each set's rows, so MinHash signatures, which are far larger than most sets, are not shuffled.
    sets = elements.join(
        unique_sets.select(col("deputy").alias("owner"), "number").hint("merge"),
        "owner",
    )
    sets = sets.withColumn("hashed", xxhash64("element")).groupBy("owner", "number")
    sets = sets.agg(array(*map(hash_band, range(bands))).alias("buckets"))
    return sets.select("number", explode("buckets").alias("bucket"))


def _find_shared_buckets(
    unique_sets: DataFrame, elements: DataFrame, bands: int, hashes_per_band: int
) -> DataFrame:
    """Return a row per ``bucket`` and ``set`` for buckets with multiple sets, flagging hot ones as ``is_crowded``."""

    def sample_by_hash(df: DataFrame, column: str) -> DataFrame:
        return df.filter(xxhash64(column) % _SCOUTING_STEP == 0)

    hot_buckets = (
        _assign_lsh_buckets(
            sample_by_hash(unique_sets, "deputy"),
            sample_by_hash(elements, "owner"),
            bands,
            hashes_per_band,
        )
        .groupBy("bucket")
        .count()
    )
    hot_buckets = materialize(hot_buckets.filter(col("count") > HOT_BUCKET_THRESHOLD))
    buckets = _assign_lsh_buckets(unique_sets, elements, bands, hashes_per_band)
    if hot_buckets.isEmpty():
        buckets = buckets.withColumn(
            "count", count("*").over(Window.partitionBy("bucket"))
        )
    else:
        # A bucket that is already hot in the sample needs no exact count, so its sets can be spread across tasks.
        salted_window = Window.partitionBy(
            "bucket", when(isnotnull("count"), col("number"))
        )
        buckets = buckets.join(hot_buckets, "bucket", "left")
        buckets = buckets.withColumn(
            "count", coalesce("count", count("*").over(salted_window))
        )
    shared_buckets = buckets.filter(col("count") > 1).join(
        unique_sets.hint("merge"), "number"
    )
    is_hot = col("count") > HOT_BUCKET_THRESHOLD
    return shared_buckets.select(
        "bucket",
        struct("size", "deputy", "sketch").alias("set"),
        is_hot.alias("is_crowded"),
    )


def _candidates(
    buckets: DataFrame, elements: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs of sets that share a bucket, pruned by size, sketch and prefix filters."""
    hot_buckets = buckets.filter("is_crowded")
    small_buckets = buckets.filter(~col("is_crowded")).select("bucket", "set")
    pairs = (
        small_buckets.toDF("bucket", "a")
        .join(small_buckets.toDF("bucket", "b"), "bucket")
        .filter(col("a") < col("b"))
    )
    if not hot_buckets.isEmpty():
        sub_buckets = materialize(
            _split_by_prefix_filter(hot_buckets, elements, threshold)
        )
        pairs = union_by_name(
            [pairs, pairs_within(sub_buckets, "bucket", "set", col("may_lead"))]
        )

    pairs = pairs.filter(_meets_threshold(col("a.size"), col("b.size"), threshold))
    # The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = bit_count(col("a.sketch").bitwiseXOR(col("b.sketch")))
    total_size = col("a.size") + col("b.size")
    pairs = pairs.filter(
        _meets_threshold(
            total_size - hamming_distance, total_size + hamming_distance, threshold
        )
    )
    return pairs.select(
        col("a.deputy").alias("deputy_a"),
        col("b.deputy").alias("deputy_b"),
        total_size.alias("both_sizes"),
    ).distinct()


def _split_by_prefix_filter(
    buckets: DataFrame, elements: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split buckets so that sets sharing only the most frequent elements are never paired. No true match is lost.

    This is the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Sort
    each set by ascending element frequency. If two sets share k elements, the first is followed by at least k - 1
    more in both, so each set only needs to be indexed by a prefix. An even shorter prefix is enough when it is the
    smaller, left-hand set of a pair (``may_lead``).
    """
    elements = materialize(
        semi_join(elements, buckets.select(col("set.deputy").alias("owner")), ["owner"])
    )
    elements = join_lookup(
        elements,
        elements.groupBy("element").agg(count("*").alias("owners")),
        ["element"],
    )
    frequency_window = Window.partitionBy("owner").orderBy(desc("owners"), "element")
    elements = elements.withColumn(
        "remaining", row_number().over(frequency_window).cast("bigint")
    )

    def is_in_prefix(min_overlap: Fraction) -> Column:
        return (
            col("remaining") * min_overlap.denominator
            >= col("set.size") * min_overlap.numerator
        )

    prefix_index = buckets.join(
        elements, (col("set.deputy") == col("owner")) & is_in_prefix(threshold)
    )
    in_left_prefix = is_in_prefix(2 * threshold / (1 + threshold))
    return prefix_index.select(
        xxhash64("bucket", "element").alias("bucket"),
        "set",
        in_left_prefix.alias("may_lead"),
    )


def _verify_candidates(
    candidates: DataFrame, elements: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair and keep those that meet the threshold."""
    candidate_owners = candidates.select(
        explode(array("deputy_a", "deputy_b")).alias("owner")
    )
    elements = materialize(semi_join(elements, candidate_owners, ["owner"]))
    matches = candidates.join(elements.toDF("deputy_a", "element"), "deputy_a")
    matches = matches.join(
        elements.toDF("deputy_b", "element"), ["deputy_b", "element"]
    )
    overlaps = matches.groupBy(*candidates.columns).agg(count("*").alias("shared"))
    intersection_size = col("shared")
    union_size = col("both_sizes") - col("shared")
    return overlaps.filter(
        _meets_threshold(intersection_size, union_size, threshold)
    ).select(
        "deputy_a",
        "deputy_b",
        "shared",
        (intersection_size / union_size).alias("similarity"),
    )


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator
