"""Co-occurrence of moves with other moves and with types. Each distinct creature-move pair counts once."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from menagerie.datasets import CREATURES_MOVES, CREATURES_TYPES
from menagerie.operators.balance import small_tasks
from menagerie.operators.pairs import pairs_within
from menagerie.operators.ranking import add_rank_deltas
from menagerie.operators.sets import join_lookup
from menagerie.operators.similarity import find_similar_sets
from menagerie.sources.inputs import read_links, get_table_size_bytes
from menagerie.sources.workspace import materialize


def moves_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count learners per type and move, with their share of the type and the deltas from the adjacent ranks."""
    types = read_links(spark, data_dir, CREATURES_TYPES)
    moves_with_types = read_links(spark, data_dir, CREATURES_MOVES).join(
        types, "creature_name"
    )
    counts = moves_with_types.groupBy("creature_type", "move_name").agg(
        count("*").alias("learners")
    )
    ranked = add_rank_deltas(counts, "move_name", "learners", within=["creature_type"])
    return join_lookup(
        ranked, types.groupBy("creature_type").count(), ["creature_type"]
    ).select(
        *counts.columns,
        (col("learners") / col("count")).alias("share"),
        "delta_from_next_rank",
        "delta_from_previous_rank",
    )


def move_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared learner count and lift for each pair of co-occurring moves."""
    creature_moves = materialize(read_links(spark, data_dir, CREATURES_MOVES))
    creature_count = creature_moves.agg(
        count_distinct("creature_name").cast("double")
    ).scalar()
    learner_counts = creature_moves.groupBy("move_name").agg(count("*").cast("double"))
    pairs = (
        pairs_within(creature_moves, "creature_name", "move_name")
        .groupBy("a", "b")
        .count()
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs, learner_counts.toDF(side, f"learners_{side}"), [side]
        )
    return pairs.select(
        col("a").alias("move_a"),
        col("b").alias("move_b"),
        col("count").alias("shared_learners"),
        (col("count") * creature_count / (col("learners_a") * col("learners_b"))).alias(
            "lift"
        ),
    )


def similar_movesets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of creatures with five or more moves each whose move sets have a Jaccard similarity of at least 0.8."""
    creature_moves = read_links(spark, data_dir, CREATURES_MOVES)
    with small_tasks(
        spark, get_table_size_bytes(spark, data_dir, CREATURES_MOVES.feed)
    ):
        pairs = find_similar_sets(
            creature_moves,
            "creature_name",
            "move_name",
            threshold=Fraction(4, 5),
            min_size=5,
        )
        return materialize(
            pairs.toDF("creature_a", "creature_b", "shared_moves", "similarity")
        )
