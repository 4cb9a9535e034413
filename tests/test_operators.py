"""Check the operators against brute-force implementations in plain Python."""

import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, parse_json, shiftright

from menagerie.operators.balance import hot_groups_apart, repartition_small_scan
from menagerie.operators.distribution import describe_integers
from menagerie.operators.flatten import flatten_objects
from menagerie.operators.graph import breadth_first_search, connected_components
from menagerie.operators.ordered import scan_in_order
from menagerie.operators.pairs import pairs_within
from menagerie.operators.ranking import add_rank_deltas
from menagerie.operators.sets import join_lookup, unseen
from menagerie.operators.similarity import find_similar_sets
from menagerie.sources.workspace import get_scratch_folder
from tests.support import collect_multiset, collect_rows

GROUPS = st.sampled_from("abc")

# Small values produce ties; large values fall into different range buckets.
MEASURES = st.integers(-3, 3) | st.integers(-(2**23), 2**23)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@given(st.sets(st.tuples(GROUPS, st.integers(-40, 40)), min_size=60))
def test_ordered_scan_carries_values_across_bucket_boundaries(spark, rows):
    expected = Counter()
    for group, values in group_by_key(sorted(rows)).items():
        expected.update(
            (group, *row)
            for row in zip(
                values, [None, *values], [*values[1:], None], accumulate(values)
            )
        )
    result_df = scan_in_order(
        spark.createDataFrame(list(rows), "team string, value int"),
        ["team"],
        ["value"],
        shiftright("value", 3),
        previous={"before": "value"},
        following={"after": "value"},
        running={"so_far": "value"},
    )
    assert collect_multiset(result_df) == expected


@given(
    st.dictionaries(st.none() | st.text("aZ🙂ｚ", max_size=3), MEASURES, min_size=25)
)
def test_ranks_and_deltas_match_global_sort(spark, measures):
    names = sorted(measures, key=lambda name: (measures[name], name is None, name))
    deltas = [
        None,
        *(measures[upper] - measures[lower] for lower, upper in zip(names, names[1:])),
        None,
    ]
    expected = Counter(
        (
            name,
            measures[name],
            1 + sum(other > measures[name] for other in measures.values()),
            next_delta,
            prev_delta,
        )
        for name, prev_delta, next_delta in zip(names, deltas, deltas[1:])
    )
    df = spark.createDataFrame(list(measures.items()), "name string, measure bigint")
    assert (
        collect_multiset(add_rank_deltas(df, "name", "measure", rank_as="rank"))
        == expected
    )


@given(st.lists(st.tuples(GROUPS, MEASURES), min_size=20))
def test_summary_statistics_are_exact(spark, rows):
    rows = [*rows, ("alone", 7)]
    summary_df = describe_integers(
        spark.createDataFrame(rows, "team string, value bigint"), ["team"], "value"
    )
    actual = {group: stats for group, *stats in collect_rows(summary_df)}
    assert actual.keys() == group_by_key(rows).keys()
    for group, values in group_by_key(rows).items():
        stddev = statistics.stdev(values) if len(values) > 1 else None
        expected = [
            len(values),
            statistics.mean(values),
            stddev,
            statistics.median(values),
        ]
        assert actual[group] == pytest.approx(expected)


def test_tiling_generates_each_pair_once(spark):
    sizes = {"alone": 1, "one tile": 4, "many tiles": 23}
    rows = [(group, member) for group, size in sizes.items() for member in range(size)]
    members_df = spark.createDataFrame(rows, "team string, member int")
    pairs = [
        (group, *pair)
        for group in sizes
        for pair in combinations(range(sizes[group]), 2)
    ]
    assert collect_multiset(
        pairs_within(members_df, "team", "member", tile_side=4)
    ) == Counter(pairs)
    filtered_df = pairs_within(
        members_df, "team", "member", col("member") > 12, tile_side=4
    )
    assert collect_multiset(filtered_df) == Counter(
        pair for pair in pairs if pair[1] > 12
    )


def test_connected_components_of_shuffled_chain_star_and_cycles(spark):
    chain = [i * 37 % 101 for i in range(101)]
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (-1, -1),
        (-2, -3),
        (-3, -2),
    ]
    roots = dict(
        collect_rows(
            connected_components(
                spark.createDataFrame(edges, "one bigint, other bigint")
            )
        )
    )
    assert roots == dict.fromkeys(range(1, 101), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    ) | {-2: -3}


def test_bfs_finds_shortest_paths_within_scope(spark):
    links = [
        (1, "a", ["b", "c"]),
        (1, "b", ["c", "a"]),
        (1, "c", ["d"]),
        (2, "d", ["e"]),
    ]
    nodes_df = spark.createDataFrame(links, "run int, node string, links array<string>")
    visited_df = breadth_first_search(
        spark.createDataFrame([(1, "a")], "run int, node string"),
        nodes_df,
        ["run"],
        "node",
    )
    assert sorted(collect_rows(visited_df)) == [
        (1, "a", 0, True),
        (1, "b", 1, True),
        (1, "c", 1, True),
        (1, "d", 2, False),
    ]


def test_similar_sets_include_duplicates_and_respect_threshold(spark):
    sets = {
        "a": range(10),
        "copy": range(10),
        "on the line": range(8),
        "below": range(3, 10),
        "x": [99],
        "y": [99],
    }
    df = spark.createDataFrame(
        [(name, item) for name in sets for item in sets[name]], "name string, item int"
    )
    assert sorted(
        collect_rows(find_similar_sets(df, "name", "item", Fraction(4, 5), min_size=2))
    ) == [
        ("a", "copy", 10, 1.0),
        ("a", "on the line", 8, 0.8),
        ("copy", "on the line", 8, 0.8),
    ]


def test_sets_sharing_only_frequent_items_are_not_candidate_pairs(spark, monkeypatch):
    sets = {name: {*range(-7, 0), name, name + 10_000} for name in range(3_000)}
    sets |= {name + 5_000: sets[name] | {name + 20_000} for name in range(100)}
    sets |= {name + 6_000: sets[name] - {name} for name in range(50, 150)}
    pair_counts = []

    def count_pairs(*args):
        pairs_df = pairs_within(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr("menagerie.operators.similarity.pairs_within", count_pairs)
    df = spark.createDataFrame(
        [(name, item) for name in sets for item in sets[name]], "name int, item int"
    )
    result_df = find_similar_sets(
        df, "name", "item", Fraction(4, 5), bands=16, hashes_per_band=2
    )
    expected = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert sorted(collect_rows(result_df.select("a", "b"))) == expected
    assert len(expected) == 250 and sum(pair_counts) < 10_000


def test_similar_sets_do_not_materialize_signatures(spark):
    df = spark.range(50_000).selectExpr(
        "id div 5 AS name", "if(id < 10, id % 5, id) AS item"
    )
    scratch = get_scratch_folder(spark)
    scratch.create()
    size_before = scratch.size()
    assert collect_rows(find_similar_sets(df, "name", "item", Fraction(4, 5))) == [
        (0, 1, 5, 1.0)
    ]
    assert scratch.size() - size_before < 10_000 * 32 * 8


def test_oversized_buckets_do_not_drop_pairs(spark, monkeypatch):
    monkeypatch.setattr("menagerie.operators.similarity._SCOUTING_STEP", 2)
    sets = {name: {*range(-7, 0), name, name + 10_000} for name in range(400)}
    sets |= {name + 5_000: sets[name] - {name} for name in range(50)}
    df = spark.createDataFrame(
        [(name, item) for name in sets for item in sets[name]], "name int, item int"
    )
    result_df = find_similar_sets(
        df, "name", "item", Fraction(4, 5), bands=8, hashes_per_band=1
    )
    assert sorted(collect_rows(result_df.select("a", "b"))) == [
        (name, name + 5_000) for name in range(50)
    ]


def test_flattening_has_no_depth_limit(spark):
    nested_json = '{"k":' * 8 + '"leaf"' + "}" * 8
    rows = [
        (1, nested_json),
        (2, '{"a": true, "b": [1], "c": {}, "d": null}'),
        (3, "7"),
    ]
    df = spark.createDataFrame(rows, "id int, text string")
    flattened_df = flatten_objects(
        df.select("id", parse_json("text").alias("record")), "record"
    )
    assert sorted(collect_rows(flattened_df)) == [
        (1, ".".join("k" * 8), "leaf"),
        (2, "a", "true"),
    ]


def test_null_join_keys_match_nulls_but_not_empty_strings(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "key string, value int")
    lookup_df = spark.createDataFrame([(None, "found")], "key string, note string")
    assert collect_multiset(unseen(df, lookup_df, ["key"])) == Counter(
        [("", 2), ("a", 3)]
    )
    assert collect_rows(join_lookup(df, lookup_df, ["key"])) == [(None, 1, "found")]


def test_only_groups_above_limit_are_treated_as_hot_keys(spark):
    df = spark.createDataFrame(
        [("hot",)] * 3 + [(None,)] * 3 + [("cold",)] * 2, "team string"
    )
    flagged_df = hot_groups_apart(
        df,
        ["team"],
        lambda subset_df, is_hot: subset_df.withColumn("is_hot", lit(is_hot)),
        limit=2,
    )
    assert collect_multiset(flagged_df) == {
        ("hot", True): 3,
        (None, True): 3,
        ("cold", False): 2,
    }


def test_repartitions_only_scans_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df, "id") is partitioned_df
    assert (
        repartition_small_scan(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
