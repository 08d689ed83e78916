"""Tests that skew-aware operators match their naive equivalents and distribute hot keys across tasks."""

from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.operators import baskets, graphs
from rowtide.operators.sequences import (
    SLICE,
    Sequences,
    count_after,
    count_before,
    following,
    max_before,
    previous,
)
from rowtide.operators.skew import skew_join
from rowtide.session import default_settings
from tests.support.tables import assert_same_rows, get_physical_plan, collect_rows

ROW_COUNT = 30_000


@pytest.fixture
def skewed(spark):
    """Skewed data: a third of the rows have key 0 and a fifth have a null key. ``stamp`` has many ties and nulls."""
    return spark.range(ROW_COUNT).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 < 7 THEN id % 1000 END AS key",
        "nullif(timestamp_micros(id div 7000), timestamp_micros(2)) AS stamp",
        "hex(xxhash64(id)) AS label",
        "CASE WHEN hash(id) % 500 = 0 THEN hash(id, 1) END AS rare",
    )


def create_dataframe(spark, rows, *column_names):
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_functions_match_native_windows(skewed, keys):
    asc_window = Window.partitionBy(*keys).orderBy("stamp", "label")
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("stamp"), F.desc("label"))
    following_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "last_label": (previous("label"), F.lag("label").over(asc_window)),
        "next_label": (following("label"), F.lead("label").over(asc_window)),
        "last_rare": (previous("rare"), F.last("rare", True).over(preceding_window)),
        "next_rare": (following("rare"), F.last("rare", True).over(following_window)),
        "rare_before": (
            count_before(F.col("rare") > 0),
            F.count_if(F.col("rare") > 0).over(preceding_window),
        ),
        "rows_after": (count_after(), F.count("*").over(following_window)),
        "highest": (max_before("rare"), F.max("rare").over(preceding_window)),
    }
    sequences = Sequences(skewed, keys, ["stamp", "label"])
    result_df = sequences.annotate(
        skewed, **{name: window_fn for name, (window_fn, _) in cases.items()}
    )
    assert_same_rows(
        result_df,
        collect_rows(
            skewed.withColumns(
                {name: native_expr for name, (_, native_expr) in cases.items()}
            )
        ),
    )


def test_hot_key_is_split_into_small_slices(skewed):
    sliced_df = Sequences(skewed, ["key"], ["stamp", "label"]).with_slices(skewed)
    assert (
        sliced_df.groupBy("key", SLICE).count().agg(F.max("count")).first()[0]
        < ROW_COUNT / 12
    )
    assert "from_json" not in get_physical_plan(
        sliced_df
    ), "the cuts must be folded into a constant, not parsed for every row"


def test_row_numbers_are_correct_with_unrepresentative_slice_boundaries(skewed):
    unrepresentative_df = skewed.withColumn(
        "label", F.substring("label", 3, 1)
    ).withColumn("key", F.col("key") % 3)
    result_df = Sequences(unrepresentative_df, ["key"], ["label"]).number(
        skewed, "place"
    )
    expected_df = skewed.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("label"))
    )
    assert_same_rows(result_df, collect_rows(expected_df))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_native_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(0, 1000, 2).selectExpr(
        "CAST(id % 600 AS INT) AS key", "id AS detail"
    )
    assert_same_rows(
        skew_join(skewed, lookup_df, ["key"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_keys_across_tasks(spark, skewed, no_broadcast):
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(
            skewed, spark.range(1000).toDF("key"), ["key"]
        ).withColumn("task", F.spark_partition_id())
        key_task_counts = Counter(
            (row["key"], row["task"]) for row in collect_rows(joined_df)
        )
    assert max(key_task_counts.values()) < ROW_COUNT / 8


def test_salted_join_distributes_duplicate_rows_across_tasks(spark, no_broadcast):
    duplicates_df = spark.range(ROW_COUNT, numPartitions=32).selectExpr(
        "id div 1000000 AS key"
    )
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_join(
            duplicates_df, spark.range(1000).toDF("key"), ["key"], "inner"
        ).select(F.spark_partition_id())
        assert max(Counter(joined_df.collect()).values()) < ROW_COUNT / 2


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    plan = get_physical_plan(skew_join(skewed, spark.range(1000).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = Random(0).sample(range(-(2**62), 2**62, 2**40), 150)
    node_links = [(node, link) for i, node in enumerate(chain) for link in (i, i + 1)]
    node_links += [(node, -1) for node in range(1, 3001)] + [
        (5000, None),
        (5001, None),
        (5002, -2),
    ]
    expected = {
        **dict.fromkeys(chain, (min(chain), 150)),
        **dict.fromkeys(range(1, 3001), (1, 3000)),
    }
    expected |= {node: (node, 1) for node in (5000, 5001, 5002)}
    result_df = graphs.group_linked_nodes(
        create_dataframe(spark, node_links, "account", "mail"), "account", "mail"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (node, *component) for node, component in expected.items()
    )


def test_shortest_paths_are_exact_on_long_chain_with_branches_and_cycles(
    spark, monkeypatch
):
    rng, length = Random(0), 3000
    edges = [(node, node + 1, length - node) for node in range(length)]
    edges += [(node, -node, 0) for node in rng.sample(range(1, length), 300)]
    edges += [(10, 40, 0), (1500, 1700, 0), (length, 5, 0), (-7000, 0, 0)]
    expected, frontier = {0: 0}, [0]
    for node in frontier:
        for src, dst, _ in edges:
            if src == node and dst not in expected:
                expected[dst] = expected[node] + 1
                frontier.append(dst)

    writes = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: writes.append(df) or original_materialize(df)
    )
    result_df = graphs.shortest_path_lengths(
        create_dataframe(spark, [(0,)], "node"),
        create_dataframe(spark, edges, "node", "other", "promise"),
        1,
    )
    assert dict(result_df.collect()) == expected
    assert (
        len(writes) < 50
    ), "the passes must grow with the logarithm of the chain's length"


@pytest.mark.parametrize("tile_items", [3, baskets.TILE_ITEMS])
def test_frequent_pairs_match_brute_force_counts(spark, no_broadcast, tile_items):
    rng = Random(0)
    basket_items = [
        sorted(rng.sample(range(60), rng.choice([1, 2, 2, 3, 5, 25])))
        for _ in range(60)
    ]
    pair_counts = Counter(
        pair for items in basket_items for pair in combinations(items, 2)
    )
    rows = [
        (basket, item)
        for basket, items in enumerate(basket_items)
        for item in items * 2
    ]
    result_df = baskets.find_frequent_pairs(
        create_dataframe(spark, rows, "cart", "thing"), ["cart"], "thing", tile_items
    )
    assert {(a, b): n for a, b, n, *_ in result_df.collect()} == {
        pair: n for pair, n in pair_counts.items() if n >= 2
    }


def test_large_basket_does_not_cause_pair_explosion(spark):
    large_basket_df = spark.range(300_000).selectExpr("0L AS cart", "id AS thing")
    small_baskets_df = create_dataframe(
        spark, [(1, 5), (1, 6), (1, -1), (2, 7)], "cart", "thing"
    )
    result_df = baskets.find_frequent_pairs(
        large_basket_df.union(small_baskets_df), ["cart"], "thing"
    )
    assert list(map(tuple, result_df.collect())) == [(5, 6, 2, 2, 2, 1.5)]
