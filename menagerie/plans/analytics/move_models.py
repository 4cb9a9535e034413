"""Models trained on move sets.

The number of moves grows with the number of catalogs, so both models are implemented as joins on count tables rather
than as vectors or matrices that must fit on one machine. Each job holds out part of its input with a hash-based split
to evaluate the model on unseen data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    desc_nulls_last,
    every,
    explode,
    flatten,
    floor,
    inline,
    lit,
    log,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from menagerie.datasets import CREATURES_MOVES, CREATURES_TYPES
from menagerie.functions.numbers import floor_div
from menagerie.operators.balance import hot_groups_apart, small_tasks
from menagerie.operators.ordered import scan_in_order
from menagerie.operators.ranking import first_per_group, top_per_group
from menagerie.operators.sets import join_lookup, union_by_name
from menagerie.sources.inputs import read_inserts, read_links, get_table_size_bytes
from menagerie.sources.workspace import materialize

CREATURE_MOVE_KEY = ["creature_name", "move_name"]

# Smoothing pseudo-counts added to the denominators to down-weight small samples.
_TYPE_PRIOR = 2
_PEER_PRIOR = 5

# A move votes for a type if its learners of that type exceed the expected count by this many standard deviations.
_SIGNIFICANCE_THRESHOLD = 2

# Ratio between the learner counts of consecutive move tiers.
_TIER_RATIO = 4

# Sentinel id of the peer group containing all creatures. Every other group is keyed by a move id.
_GLOBAL_PEER_GROUP = -1


def predict_creature_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a type from moves alone, for untyped creatures and a held-out set of typed ones."""
    creature_moves = materialize(read_links(spark, data_dir, CREATURES_MOVES))
    types = materialize(read_links(spark, data_dir, CREATURES_TYPES))
    is_held_out = _hash_starts_with(col("creature_name"), "012")
    training_types = types.filter(~is_held_out)
    held_out_types = types.filter(is_held_out)

    unlabelled = creature_moves.join(training_types, "creature_name", "left_anti")
    predictions = predict_types(unlabelled, creature_moves, training_types).join(
        held_out_types, "creature_name", "left"
    )
    evaluated = predictions.groupBy("creature_name", "predicted_type").agg(
        bool_or(col("creature_type") == col("predicted_type")).alias("correct"),
        when(count("creature_type") > 0, "held_out")
        .otherwise("untyped")
        .alias("split"),
    )
    return evaluated.select("creature_name", "split", "predicted_type", "correct")


def predict_types(
    unlabelled: DataFrame, creature_moves: DataFrame, types: DataFrame
) -> DataFrame:
    """Return a ``predicted_type`` per creature in ``unlabelled``, training on the moves of the creatures in ``types``.

    Each move votes for the types that are significantly overrepresented among its learners, weighted by the excess,
    so a move that every creature learns carries no signal. Creatures without votes fall back to the most common type.
    """
    counts = materialize(
        creature_moves.join(types, "creature_name")
        .groupBy("move_name", "creature_type")
        .count()
    )
    move_totals = counts.groupBy("move_name").agg(F.sum("count").alias("of_move"))
    type_totals = counts.groupBy("creature_type").agg(F.sum("count").alias("of_type"))
    expected = col("of_type") / counts.agg(F.sum("count")).scalar() * col("of_move")
    excess = col("count") - col("expected")
    weights = join_lookup(
        join_lookup(counts, move_totals, ["move_name"]), type_totals, ["creature_type"]
    )
    weights = weights.withColumn("expected", expected)
    # Decimal sums are order-independent, so near ties resolve deterministically across runs.
    weight = (
        (excess / (col("of_move") + _TYPE_PRIOR)).cast("decimal(8,7)").alias("weight")
    )
    weights = weights.filter(
        excess > _SIGNIFICANCE_THRESHOLD * sqrt("expected")
    ).select("move_name", "creature_type", weight)

    votes = unlabelled.join(weights, "move_name", "left")
    scores = votes.groupBy("creature_name", "creature_type").agg(
        F.sum("weight").alias("score")
    )
    top_types = first_per_group(
        scores, ["creature_name"], [desc_nulls_last("score"), "creature_type"]
    )
    most_common_type = type_totals.agg(
        max_by("creature_type", struct("of_type", "creature_type"))
    ).scalar()
    return top_types.select(
        "creature_name",
        coalesce("creature_type", most_common_type).alias("predicted_type"),
    )


def recommend_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten additional moves per creature and flag those that match its held-out moves."""

    def is_held_out(move: Column) -> Column:
        return _hash_starts_with(concat_ws("|", "creature_name", move), "01")

    with small_tasks(
        spark, get_table_size_bytes(spark, data_dir, CREATURES_MOVES.feed)
    ):
        creature_moves = (
            read_inserts(spark, data_dir, CREATURES_MOVES)
            .select(*CREATURE_MOVE_KEY)
            .dropna()
        )
        move_sets = creature_moves.groupBy("creature_name").agg(
            collect_set("move_name").alias("moves")
        )
        move_sets = materialize(
            move_sets.withColumn("hidden", F.filter("moves", is_held_out))
        )
        training = move_sets.select(
            "creature_name", explode(array_except("moves", "hidden")).alias("move_name")
        )
        recommendations = suggest_moves(training, 10).join(
            move_sets.hint("merge"), "creature_name"
        )
        was_hidden = array_contains("hidden", col("move_name")).alias("was_hidden")
        return materialize(
            recommendations.select("creature_name", "position", "move_name", was_hidden)
        )


def suggest_moves(creature_moves: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` moves each creature lacks, ranked by their highest popularity in any of its peer groups.

    For a creature with n known moves, the best candidates lie within the top n + ``top_k`` moves of its groups, so
    truncating each ranking at that depth is exact. Moves are encoded as ids that preserve name order. Rankings are
    shuffled as pages of arrays, which are exploded only in the task that selects the creature's recommendations.
    """
    moves = creature_moves.groupBy("move_name").count().orderBy("move_name")
    moves = materialize(moves.withColumn("move", monotonically_increasing_id()))
    creatures = materialize(_assign_peer_groups(creature_moves, moves)).withColumn(
        "depth", size("known") + top_k
    )
    groups = array_append("groups", lit(_GLOBAL_PEER_GROUP).cast("bigint"))
    members = creatures.withColumn("peer_group", explode(groups))

    # Include the page in the join key so that each creature matches only the part of the ranking it needs.
    required_pages = members.withColumn(
        "page", explode(sequence(lit(0), floor_div(col("depth") - 1, top_k)))
    )
    candidates = required_pages.join(
        _paginate_rankings(members, moves, top_k).hint("merge"), ["peer_group", "page"]
    )
    slice_length = (col("depth") - col("page") * top_k).cast("int")
    candidates = candidates.select(
        "creature_name",
        *(F.slice(name, 1, slice_length).alias(name) for name in ("move", "score")),
    )

    # Known moves get a null score, so one aggregation both deduplicates candidates and flags known moves for removal.
    known_moves = creatures.select(
        "creature_name", col("known").alias("move"), array().alias("score")
    )
    scores = union_by_name([candidates, known_moves]).repartition("creature_name")
    scores = scores.select(
        "creature_name", inline(arrays_zip("move", "score"))
    ).groupBy("creature_name", "move")
    scores = scores.agg(
        F.max("score").alias("score"), every(col("score").isNotNull()).alias("is_new")
    )
    top_moves = top_per_group(
        scores.filter("is_new"), ["creature_name"], [desc("score"), "move"], top_k
    )
    return top_moves.join(moves, "move").select(
        *CREATURE_MOVE_KEY, "score", "is_new", "position"
    )


def _assign_peer_groups(creature_moves: DataFrame, moves: DataFrame) -> DataFrame:
    """Return each creature's peer ``groups`` and ``known`` moves.

    Moves are bucketed into tiers by learner count, and a creature is assigned to the group of its rarest shared move in
    each tier. Low tiers provide close neighbours and high tiers provide broad coverage. The number of groups per
    creature grows only logarithmically with the number of creatures, and no pairwise comparison is needed.
    """
    # The fractional hash breaks ties between equally rare moves consistently across creatures.
    frequency = when(
        col("count") > 1, col("count") + xxhash64("move_name") / 2.0**64
    ).alias("commonness")
    tier = floor(log(float(_TIER_RATIO), "count")).alias("tier")
    tiers = creature_moves.join(
        moves.select("move_name", "move", tier, frequency), "move_name"
    ).drop("move_name")
    tiers = tiers.repartition("creature_name").groupBy("creature_name", "tier")
    tiers = tiers.agg(
        min_by("move", "commonness").alias("peer_group"),
        collect_list("move").alias("moves"),
    )
    known_moves = flatten(collect_list("moves")).alias("known")
    return tiers.groupBy("creature_name").agg(
        collect_list("peer_group").alias("groups"), known_moves
    )


def _paginate_rankings(
    members: DataFrame, moves: DataFrame, page_size: int
) -> DataFrame:
    """Rank each peer group's moves to its members' maximum depth, as ``move`` and ``score`` arrays per ``page``."""
    popularity = (
        members.select("peer_group", explode("known").alias("move"))
        .groupBy("peer_group", "move")
        .count()
    )
    popularity = materialize(popularity)
    groups = members.groupBy("peer_group").agg(
        count("*").alias("peers"), F.max("depth").alias("depth")
    )

    # Use a histogram of move counts to prune each group's long tail before ranking.
    histogram = (
        popularity.groupBy("peer_group", "count")
        .agg(count("*").alias("moves"))
        .join(groups, "peer_group")
    )
    moves_ahead = F.sum("moves").over(
        Window.partitionBy("peer_group").orderBy(desc("count"))
    ) - col("moves")
    histogram = histogram.withColumn("ahead", moves_ahead).filter(
        col("ahead") < col("depth")
    )
    groups = histogram.groupBy(*groups.columns).agg(F.min("count").alias("least"))
    top_moves = join_lookup(popularity, groups.hint("merge"), ["peer_group"]).filter(
        col("count") >= col("least")
    )
    top_moves = materialize(
        top_moves.join(
            moves.select("move", xxhash64("move_name").alias("tie_break")), "move"
        )
    )

    ranked = hot_groups_apart(top_moves, ["peer_group"], _rank_moves).filter(
        col("rank") <= col("depth")
    )
    score = col("count") / (col("peers") + _PEER_PRIOR)
    pages = ranked.groupBy(
        "peer_group", floor_div(col("rank") - 1, page_size).alias("page")
    )
    pages = pages.agg(
        sort_array(collect_list(struct("rank", "move", score.alias("score")))).alias(
            "entries"
        )
    )
    return materialize(
        pages.select("peer_group", "page", "entries.move", "entries.score")
    )


def _rank_moves(popularity: DataFrame, are_hot: bool) -> DataFrame:
    return scan_in_order(
        popularity,
        group=["peer_group"],
        order=[desc("count"), "tie_break", "move"],
        slice_by=struct("count", shiftright("tie_break", 56)) if are_hot else None,
        running={"rank": lit(1)},
    )


def _hash_starts_with(text: Column, hex_digits: str) -> Column:
    return substring(md5(text), 1, 1).isin(*hex_digits)
