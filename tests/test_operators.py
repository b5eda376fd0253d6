"""Tests for the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from casebridge.operators.components import connected_components
from casebridge.operators.itemsets import mine_frequent_itemsets
from casebridge.operators.near_texts import find_similar_text_pairs
from casebridge.operators.numbering import assign_surrogate_ids
from casebridge.operators.quantiles import describe_groups
from casebridge.operators.relational import anti_join, semi_join, pair_join
from tests.support import make_df, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_semi_and_anti_join_handle_null_and_duplicate_keys(spark):
    left_df = make_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    right_df = make_df(spark, "key string", [("a",), ("a",), (None,)])
    assert rows(semi_join(left_df, right_df, ["key"])) == [("a",), ("a",)]
    assert rows(anti_join(left_df, right_df, ["key"])) == [("b",), (None,)]


@pytest.mark.parametrize("tile_rows", [3, 1000])
def test_pair_join_returns_each_pair_once(spark, tile_rows):
    left = list(enumerate([1] * 20 + [2] * 9 + [3, 4, None] + [5] * 7))
    right = list(enumerate([1] * 11 + [2] + [3] * 8 + [4, None] + [6] * 7))
    input_dfs = make_df(spark, "x int, key int", left), make_df(
        spark, "y int, key int", right
    )
    joined_df = pair_join(*input_dfs, ["key"], tile_rows)
    assert rows(joined_df, "x y") == [
        (x, y) for x, a in left for y, b in right if a == b and a
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_ids_are_consecutive_and_independent_of_partitioning(
    spark, settings, partitions
):
    settings(NO_COALESCE_CONF)
    rng = random.Random(1)
    values = [
        (rng.choice([None, *range(30)]), rng.choice([None, "a", "b"]))
        for _ in range(600)
    ]
    df = make_df(spark, "person int, term string", values)
    result_df = assign_surrogate_ids(df.repartition(partitions), "id", ["person"])
    assert rows(result_df) == [(row_id, *row) for row_id, row in enumerate(rows(df), 1)]


def test_group_statistics_are_exact(spark, settings):
    settings(NO_COALESCE_CONF)
    rng = random.Random(2)
    groups = {
        "wide": [rng.lognormvariate(0, 5) * rng.choice([-1, 1]) for _ in range(500)],
        "narrow": [70 + rng.randrange(40) / 1e6 for _ in range(500)],
        None: [0.0, 1.0],
    }
    values = [(key, value) for key, group in groups.items() for value in group]
    df = make_df(
        spark, "key string, x double", [*values, ("wide", None), ("single", 3.0)]
    )
    actual = {
        key: stats
        for key, *stats in rows(describe_groups(df, ["key"], "x", {"p": 0.3}))
    }

    assert actual.pop("single") == [1, 3.0, 3.0, 3.0, None, 3.0]
    for key, x in groups.items():
        expected = [
            len(x),
            min(x),
            max(x),
            np.mean(x),
            np.std(x, ddof=1),
            np.quantile(x, 0.3),
        ]
        assert actual[key] == pytest.approx(expected, rel=1e-9)


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    star = [(1500, leaf) for leaf in range(1000, 1400)]
    edges = [
        *itertools.pairwise(chain),
        *star,
        (2000, 2001),
        (2001, 2002),
        (2002, 2000),
        (7, 7),
    ]
    assert rows(connected_components(make_df(spark, "a int, b int", edges))) == [
        *[(node, 0) for node in range(1, 300)],
        *[(node, 1000) for node in [*range(1001, 1400), 1500]],
        (2001, 2000),
        (2002, 2000),
    ]


def test_frequent_itemsets_do_not_truncate_large_baskets(spark):
    rng = random.Random(4)
    small_baskets = [
        sorted(rng.sample(range(12), rng.randint(0, 7))) for _ in range(80)
    ]
    counts = Counter(
        itemset
        for basket in [*small_baskets, range(12)]
        for size in range(1, 5)
        for itemset in itertools.combinations(basket, size)
    )
    baskets_df = make_df(
        spark,
        "items array<int>",
        [(basket,) for basket in [*small_baskets, list(range(900))]],
    )
    actual = rows(mine_frequent_itemsets(baskets_df, min_count=4, max_size=4))
    assert actual == sorted(
        (list(itemset), n) for itemset, n in counts.items() if n >= 4
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("block_limit", [1, 200])
def test_finds_all_similar_text_pairs_regardless_of_block_limit(spark, block_limit):
    rng = random.Random(5)

    def generate_texts() -> list[str]:
        words = [
            "".join(rng.choices("ab\U0001d518", k=rng.randint(1, 7))) for _ in range(90)
        ]
        return sorted({word + rng.choice(["", " SODIUM", " SODUM"]) for word in words})

    queries = generate_texts()
    references = generate_texts()
    distances = [(a, b, edit_distance(a, b)) for a in queries for b in references]
    input_dfs = [
        make_df(spark, "name string", zip(texts)) for texts in (queries, references)
    ]
    assert rows(find_similar_text_pairs(*input_dfs, block_limit)) == [
        d for d in distances if d[2] <= 2
    ]
