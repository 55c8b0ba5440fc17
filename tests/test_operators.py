"""Compare distributed operators with brute-force Python implementations on skewed data."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length, zeroifnull

from reelmart.operators.communities import detect_communities
from reelmart.operators.components import connected_components
from reelmart.operators.constraints import (
    MaxLength,
    NotNull,
    filter_valid_rows,
    filter_invalid_rows,
)
from reelmart.operators.cooccurrence import find_frequent_pairs
from reelmart.operators.cover import find_irredundant_cover
from reelmart.operators.joins import (
    lookup_join_on_date,
    lookup_join_null_safe,
    bloom_prefilter,
    tiled_join,
)
from reelmart.operators.keys import find_new_members, assign_surrogate_keys
from reelmart.operators.median import exact_median
from reelmart.operators.ordering import (
    with_row_number,
    with_previous,
    with_running_totals,
)
from reelmart.operators.similarity import (
    find_supersets,
    find_similar_sets,
    find_similar_rows,
)
from tests.plans import get_broadcast_join_keys, plans_of_writes
from tests.tables import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def draw():
    return random.Random(7)


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def generate_overlapping_sets(rng, min_count):
    """Generate sets of widely varying sizes with shared hot elements and many near-duplicates."""
    sets = []
    while len(sets) < min_count:
        base = set(rng.sample(range(3, 120), rng.choice([1, 2, 3, 4, 6, 9, 40]))) | {
            0,
            1,
        }
        for _ in range(rng.randint(1, 5)):
            subset = set(rng.sample(sorted(base), len(base) - rng.randint(0, 2)))
            sets.append(subset | set(rng.sample(range(400), rng.randint(0, 2))))
    return dict(enumerate(sets))


@pytest.mark.parametrize("hot_rows", [0, 50, 1000])
def test_lag_and_running_totals_span_partitions(spark, draw, hot_rows):
    rows = [
        (draw.choice(["hot"] * 6 + [None, None, *"abc"]), n, n % 7) for n in range(400)
    ]
    df = spark.createDataFrame(
        draw.sample(rows, len(rows)), "key string, n int, amount int"
    )
    last_by_key, totals, expected = {}, Counter(), []
    for key, n, amount in rows:
        expected.append((n, last_by_key.get(key), totals[key]))
        last_by_key[key] = n
        totals[key] += amount

    lagged_df = with_previous(df, ["key"], ["n"], ["n"], hot_rows)
    result_df = with_running_totals(lagged_df, ["key"], ["n"], ["amount"], hot_rows)
    assert (
        collect_sorted_rows(
            result_df.selectExpr("n", "previous.n AS p", "amount_before")
        )
        == expected
    )


def test_row_number_without_partition_keys(spark):
    numbered_df = with_row_number(spark.range(100), [], [desc("id")])
    assert collect_sorted_rows(numbered_df) == [(n, 100 - n) for n in range(100)]


@pytest.mark.parametrize("hot_rows", [0, 2])
def test_row_number_when_hot_key_count_exceeds_limit(spark, hot_rows):
    df = spark.range(4500).selectExpr("id", "id DIV 3 AS key")
    numbered_df = with_row_number(df, ["key"], ["id"], hot_rows)
    assert collect_sorted_rows(numbered_df) == [
        (n, n // 3, n % 3 + 1) for n in range(4500)
    ]


def test_weighted_medians(spark, draw):
    ranges = {
        "tiny": (-2, 2),
        "one band": (10**15, 10**15 + 99),
        "wide": (-(2**62), 2**62),
    }
    rows = [
        (f"{name} {size}", draw.randint(*bounds), draw.randint(1, 3))
        for name, bounds in ranges.items()
        for size in (1, 2, 3, 4, 50, 51)
        for _ in range(size)
    ]
    df = spark.createDataFrame([*rows, ("none", None, 1)], "key string, n long, w int")
    values_by_key = group_pairs(
        (key, n) for key, n, weight in rows for _ in range(weight)
    )
    assert collect_sorted_rows(exact_median(df, ["key"], "n", "w")) == [
        (key, pytest.approx(statistics.median(values), rel=1e-15), len(values))
        for key, values in sorted(values_by_key.items())
    ]


def test_tiled_join_matches_standard_join(spark):
    left_df = spark.range(60).selectExpr(
        "nullif(least(id, 5), 0) AS key", "id DIV 2 AS l"
    )
    right_df = spark.range(50).selectExpr(
        "nullif(least(id, 5), 1) AS key", "id DIV 2 AS r"
    )
    tiled_df = tiled_join(left_df, right_df, ["key"], tile_rows=4)
    assert collect_sorted_rows(tiled_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_null_safe_lookup_join_handles_hash_collisions(spark, monkeypatch, how):
    monkeypatch.setattr(F, "xxhash64", lambda column: zeroifnull(length(column)))
    keys = [None, None, "", "en", "en", "EN", "de", "en "]
    df = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    lookup_df = spark.createDataFrame(
        list(enumerate([None, "en", "en", "fr"])), "no long, key string"
    )
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert collect_sorted_rows(
        lookup_join_null_safe(df, lookup_df, "key", how)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_date_lookup_join_matches_standard_join(spark, how):
    day_expr = "date_from_unix_date(nullif(id DIV 2 - 3, 1)) AS day"
    df = spark.range(20).selectExpr(day_expr, "id")
    lookup_df = spark.range(12).selectExpr(day_expr, "id AS no")
    assert collect_sorted_rows(
        lookup_join_on_date(df, lookup_df, "day", how)
    ) == collect_sorted_rows(df.join(lookup_df, "day", how))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr("reelmart.operators.joins._FILTER_BLOCKS", 32)
    df = spark.range(50_000).selectExpr("id", "nullif(string(id), '0') AS key")
    candidate_ids = {
        n
        for n, _ in collect_sorted_rows(
            bloom_prefilter(df, df.filter("id < 1500"), ["key"])
        )
    }
    assert (
        candidate_ids >= set(range(1500)) and len(candidate_ids) < 1500 + 0.02 * 50_000
    )


@pytest.mark.parametrize("lanes", [1, 3, 4096])
def test_surrogate_keys_are_unique_above_existing_max_and_independent_of_partitioning(
    spark, lanes
):
    existing_df = spark.createDataFrame([(7, "0"), (2, "1")], "key long, member string")
    df = spark.range(300).selectExpr("nullif(string(id DIV 3), '5') AS member")
    keyed_rows, repartitioned_rows = (
        collect_sorted_rows(
            assign_surrogate_keys(
                find_new_members(input_df, existing_df, "member"),
                "key",
                existing_df,
                lanes,
            )
        )
        for input_df in (df, df.repartition(5).sortWithinPartitions(desc("member")))
    )
    assert keyed_rows == repartitioned_rows
    assert (
        len(dict(keyed_rows))
        == len(set(dict(keyed_rows).values()))
        == len(keyed_rows)
        == 98
    )
    assert min(dict(keyed_rows)) > 7


def test_constraints_split_rows_into_valid_and_invalid(spark):
    rows = [("a", "x"), ("a", None), ("b", "xx"), (None, "")]
    df = spark.createDataFrame(rows, "id string, t string")
    rules = [NotNull("t"), MaxLength("t", 1)]
    parents = {"id": spark.createDataFrame([("a",)], "id string")}
    assert collect_sorted_rows(filter_valid_rows(df, rules, parents)) == [("a", "x")]
    assert collect_sorted_rows(filter_invalid_rows(df, rules, parents)) == [
        (None, "", ["id: no_parent"]),
        ("a", None, ["t: not_null"]),
        ("b", "xx", ["t: max_length", "id: no_parent"]),
    ]


@pytest.mark.parametrize("threshold, min_shared", [(0.5, 3), (0.3, 1), (0.8, 1)])
def test_find_similar_sets_matches_brute_force(spark, draw, threshold, min_shared):
    sets = generate_overlapping_sets(draw, 150)
    members = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    df = spark.createDataFrame(members, "set int, element int")
    assert collect_sorted_rows(find_similar_sets(df, threshold, min_shared)) == [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if len(x & y) >= min_shared and len(x & y) / len(x | y) >= threshold
    ]


@pytest.mark.parametrize("threshold", [0.55, 0.75, 1.0])
def test_find_similar_rows_matches_brute_force(spark, draw, threshold):
    sets = generate_overlapping_sets(draw, 200)
    rows = [(set_id, sorted(elements)) for set_id, elements in sets.items()]
    result_df = find_similar_rows(
        spark.createDataFrame(rows, "id int, elements array<int>"), threshold
    )
    assert collect_sorted_rows(result_df) == [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if len(x & y) / len(x | y) >= threshold
    ]


def test_find_supersets_matches_brute_force(spark, draw):
    supersets = generate_overlapping_sets(draw, 80)
    subsets = [
        [],
        [0],
        [0],
        [1, 0],
        [0, 999],
        *(list(elements) for elements in supersets.values()),
    ]
    result_df = find_supersets(
        spark.createDataFrame(
            list(enumerate(subsets)), "part int, elements array<int>"
        ),
        spark.createDataFrame(
            [(set_id, list(elements)) for set_id, elements in supersets.items()],
            "whole int, elements array<int>",
        ),
    )
    assert collect_sorted_rows(result_df) == [
        (subset_id, superset_id)
        for subset_id, subset in enumerate(subsets)
        for superset_id, elements in supersets.items()
        if subset and set(subset) <= elements
    ]


def test_frequent_pairs_does_not_truncate_large_sets(spark, draw):
    sets = [
        *generate_overlapping_sets(draw, 80).values(),
        set(),
        *[set(range(150))] * 2,
        set(range(9, 140)),
    ]
    element_counts = Counter(element for elements in sets for element in elements)
    pair_counts = Counter(
        pair for elements in sets for pair in combinations(sorted(elements), 2)
    )
    df = spark.createDataFrame(
        [(sorted(elements),) for elements in sets], "s array<int>"
    )
    assert collect_sorted_rows(find_frequent_pairs(df, "s", 3)) == sorted(
        (a, b, count, element_counts[a], element_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 3
    )


def test_connected_components_handles_long_chains_and_high_degree_links(spark):
    chain = [(node, f"chain {node + step}") for node in range(120) for step in (0, 1)]
    star = [(node, "crowd") for node in range(200, 400)] + [
        (399, "tail"),
        (400, "tail"),
    ]
    df = spark.createDataFrame([*chain, *star, (500, "alone")], "node int, link string")
    components = group_pairs(
        (component, node)
        for node, component in collect_sorted_rows(connected_components(df))
    )
    assert sorted(components.values()) == [
        list(range(120)),
        list(range(200, 401)),
        [500],
    ]


def test_set_cover_is_complete_and_irredundant(spark, draw):
    ring = {
        f"ring {n}": {1000 + (n + step) % 60 for step in range(3)} for n in range(60)
    }
    sets = {**ring, "twin a": {-1}, "twin b": {-1}}
    sets |= {
        str(set_id): elements
        for set_id, elements in generate_overlapping_sets(draw, 80).items()
    }
    members = [
        (set_id, element) for set_id, elements in sets.items() for element in elements
    ]
    cover_df = find_irredundant_cover(
        spark.createDataFrame(members, "set string, element int")
    )

    selected_sets = [sets[set_id] for (set_id,) in collect_sorted_rows(cover_df)]
    cover_counts = Counter(
        element for elements in selected_sets for element in elements
    )
    assert set(cover_counts) == set().union(*sets.values())
    assert all(
        any(cover_counts[element] == 1 for element in elements)
        for elements in selected_sets
    )


def test_detect_communities_separates_cliques_sharing_a_hub(spark):
    cliques = [list(range(start, start + 8)) for start in range(0, 40, 8)]
    edges = [(a, b, 5) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(node, 99, 3) for node in range(40)] + [(7, 8, 1), (15, 16, 1)]
    labels = collect_sorted_rows(
        detect_communities(spark.createDataFrame(edges, "a int, b int, weight long"))
    )
    communities = group_pairs(
        (community, node) for node, community in labels if node != 99
    )
    assert sorted(communities.values()) == cliques


def test_detect_communities_does_not_broadcast_nodes_or_edges(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    sets_df = spark.range(4).selectExpr(
        "sequence(id % 2 * 2, id % 2 * 2 + 1) AS elements"
    )
    edges_df = find_frequent_pairs(sets_df, "elements", 2).withColumnRenamed(
        "both_count", "weight"
    )
    with plans_of_writes() as plans:
        communities = group_pairs(
            (community, node)
            for node, community in collect_sorted_rows(detect_communities(edges_df))
        )
    assert sorted(communities.values()) == [[0, 1], [2, 3]]
    assert plans and not get_broadcast_join_keys(plans)
