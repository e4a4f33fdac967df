"""Test the generic operators against naive implementations on skewed synthetic data."""

import random
import re
from collections import defaultdict
from functools import partial
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pagemill.operators import graphs
from pagemill.operators.graphs import connected_components, core_numbers, find_roots
from pagemill.operators.joins import broadcast_if_few, in_hash_tables, lookup
from pagemill.operators.overlap import find_overlapping_pairs
from pagemill.operators.sequences import GroupOrder
from pagemill.operators.substrings import PhraseFinder
from tests.support.brute_force import find_connected_components, compute_core_numbers
from tests.support.model import group_by
from tests.support.rows import assert_same_rows


def test_lookup_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    df = session.range(50_000).selectExpr("IF(id % 10 = 0, id, -1) AS key", "id")
    max_per_key = (
        lookup(df, df.groupBy("key").count(), "key").groupBy("key").max("id", "count")
    )
    assert (-1, 49_999, 45_000) in max_per_key.collect()
    assert "skew=true" in max_per_key._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("others", ["b", "ABCDEFGHIJKLMNOPQRSTUVWXYZbcdefghij"])
def test_group_order_matches_window_functions(spark, others):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["a", "a", "a", rng.choice(others), None]),
            at,
            rng.choice([1, 1, 1, 2]),
        )
        for at in rng.sample(range(900), 300)
    ]
    df = spark.createDataFrame(rows, "key string, at int, value int")
    order = GroupOrder(["key"], ["at"], n_slices=40)
    window = Window.partitionBy("key").orderBy("at")
    value = F.col("value")
    sparse = F.when(F.col("at") % 97 == 50, F.col("at"))
    value_changed = ~value.eqNullSafe(F.lag(value).over(window))
    for actual, expected in [
        (order.running_total(df, value, "x"), F.sum(value).over(window)),
        (order.previous(df, value, "x"), F.lag(value).over(window)),
        (order.following(df, value, "x"), F.lead(value).over(window)),
        (order.latest(df, sparse, "x"), F.last(sparse, ignorenulls=True).over(window)),
        (order.spell_number(df, "value", "x"), F.count_if(value_changed).over(window)),
    ]:
        assert_same_rows(actual, df.withColumn("x", expected))


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_overlapping_pairs_match_brute_force(spark, min_shared):
    rng = random.Random(4)
    rows = [
        (rng.randrange(40), rng.choice([0, 1, rng.randrange(60)])) for _ in range(700)
    ]
    memberships = spark.createDataFrame([*rows, (None, 1)], "who int, what int")
    actual = find_overlapping_pairs(
        memberships, "who", "what", min_shared, F.col("what") % 7, tile_members=8
    )

    groups = {
        m: {group for _, group in pairs}
        for m, pairs in group_by(rows, lambda r: r[0]).items()
    }
    expected = [
        (a, b, len(groups[a]), len(groups[b]), len(values), min(values), max(values))
        for a, b in combinations(sorted(groups), 2)
        if len(values := [group % 7 for group in groups[a] & groups[b]]) >= min_shared
    ]
    columns = [
        "member_a",
        "member_b",
        "n_a",
        "n_b",
        "n_shared",
        "min_value",
        "max_value",
    ]
    assert_same_rows(actual.select(columns), expected)


def test_large_group_is_counted_without_enumerating_pairs(spark):
    large_group = spark.range(100_000).select("id", F.lit(-1).alias("what"))
    small_group = spark.range(2).select("id", F.lit(0).alias("what"))
    pairs = find_overlapping_pairs(
        large_group.union(small_group), "id", "what", min_shared=2
    )
    assert_same_rows(pairs.select("member_a", "member_b", "n_shared"), [(0, 1, 2)])


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    edges = [
        *pairwise(range(300)),
        *((400, n) for n in range(401, 450)),
        (500, 501),
        (501, 500),
    ]
    actual = connected_components(
        spark.createDataFrame([*edges, (7, 7)], "src int, dst int")
    )
    components = group_by(actual.collect(), lambda row: row.component).values()
    expected = {
        frozenset(nodes) for nodes in find_connected_components([], edges).values()
    }
    assert {
        frozenset(row.node for row in component) for component in components
    } == expected


def test_find_roots_handles_long_chain_and_cycles(spark):
    parents = [*pairwise(range(100)), (200, 200), (201, 202), (202, 203), (203, 202)]
    expected = [(n, 99, 99 - n) for n in range(99)] + [
        (n, None, None) for n in range(200, 204)
    ]
    assert_same_rows(
        find_roots(spark.createDataFrame(parents, "node int, parent int")), expected
    )


def test_core_numbers_match_peeling_algorithm(spark):
    rng = random.Random(5)
    edges = [
        pair
        for pair in combinations(range(40), 2)
        if pair[0] == 0 or rng.random() < 3 / pair[1]
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    expected = [
        (n, len(neighbours[n]), core)
        for n, core in compute_core_numbers(neighbours).items()
    ]
    assert_same_rows(
        core_numbers(spark.createDataFrame(edges, "src int, dst int")), expected
    )


def test_core_numbers_broadcast_only_small_sets_of_changed_nodes(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(graphs, "_MAX_TRACED_EDGES", 2, raising=False)
    edges = [*combinations("abcd", 2), *pairwise("defgh")]
    actual = core_numbers(spark.createDataFrame(edges, "src string, dst string"))
    tail = [(node, 2, 1) for node in "efg"] + [("h", 1, 1)]
    assert_same_rows(actual, [(node, 3, 3) for node in "abc"] + [("d", 4, 3), *tail])
    broadcasts = [
        plan.count("BroadcastExchange") for plan in written_plans if "Window" in plan
    ]
    assert broadcasts == [0, 0, 2, 2]


@pytest.mark.parametrize("max_inline", [0, 100], ids=["joined", "inline"])
def test_finds_phrases_with_join_and_inline_strategies(spark, max_inline):
    phrases = ["a", "Agua", "agua", "aguas ", "100%", "a_b*", "ñ\nu", "😀x", "", None]
    texts = ["AGUAS 100%", "a_b*", "Ñ\nU😀X", "ab", "", None]
    phrases_df = spark.createDataFrame(
        [(phrase,) for phrase in phrases], "phrase string"
    )
    texts_df = spark.createDataFrame([(text,) for text in texts * 2], "text string")
    finder = PhraseFinder(phrases_df, ignore_case=True, max_inline=max_inline)
    expected = [
        (text, sorted(p for p in phrases if p and p.lower() in (text or "").lower()))
        for text in texts
    ]
    assert_same_rows(finder.add_found(texts_df, "text", "found"), expected * 2)


@pytest.mark.parametrize(
    ("hinted", "n_rows", "expected"),
    [
        (broadcast_if_few, 10, "BroadcastHashJoin"),
        (broadcast_if_few, 10**9, "SortMergeJoin"),
        (
            partial(in_hash_tables, key="key"),
            10,
            r"ShuffledHashJoin(.*key#\d+L, 4\)){2}",
        ),
        (
            partial(in_hash_tables, key="key"),
            10**9,
            r"ShuffledHashJoin(.*key#\d+L, 1000\)){2}",
        ),
    ],
)
def test_row_count_determines_join_strategy(spark, hinted, n_rows, expected):
    left, right = (spark.range(10**9).selectExpr(f"id * {n} AS key") for n in (2, 3))
    plan = left.join(hinted(right, n_rows), "key")._jdf.queryExecution().executedPlan()
    assert re.search(expected, plan.toString(), re.DOTALL)
