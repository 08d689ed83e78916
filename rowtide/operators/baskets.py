"""Market basket analysis: item pairs that co-occur in multiple baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.skew import skew_join
from rowtide.sources.folders import materialize

# Target number of items per tile. Larger baskets are split into tiles, and each tile pair is a separate join key.
TILE_ITEMS = 256


def find_frequent_pairs(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    tile_size: int = TILE_ITEMS,
) -> DataFrame:
    """Return every pair ``item_a < item_b`` that co-occurs in at least two baskets, with exact counts and lift.

    Generating all pairs is quadratic in basket size, and most pairs in a very large basket occur only once.
    Each item is therefore excluded from pair generation in its own largest basket. This can only skip the
    largest basket a pair shares, so a pair with two shared baskets is still found, and one lookup corrects its
    count. The cost of a very large basket depends only on its overlap with a larger one, and every pair in
    that overlap is part of the result.
    """
    basket_items = materialize(
        df.select(*basket_cols, F.col(item_col).alias("item")).distinct()
    )
    basket_sizes = materialize(
        basket_items.groupBy(*basket_cols).agg(F.count("*").alias("size"))
    )
    multi_item_baskets = skew_join(
        basket_items, basket_sizes.filter(F.col("size") > 1), basket_cols, "inner"
    )
    memberships = materialize(
        multi_item_baskets.select(
            F.struct("size", *basket_cols).alias("basket"), "item"
        )
    )
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    item_stats = materialize(
        item_counts.join(
            memberships.groupBy("item").agg(F.max("basket").alias("largest")), "item"
        )
    )

    candidates = skew_join(memberships, item_stats, ["item"], "inner").filter(
        F.col("basket") < F.col("largest")
    )
    pairs = _count_pairs(candidates.select("basket", "item"), tile_size)
    for side in "ab":
        side_stats = item_stats.toDF(
            f"item_{side}", f"baskets_{side}", f"largest_{side}"
        )
        pairs = skew_join(
            pairs,
            side_stats,
            [f"item_{side}"],
            "inner",
            measure_on=memberships.toDF("basket", f"item_{side}"),
        )

    # Only the smaller of the two items' largest baskets can have been skipped. Check if it contains the other item.
    other_item = F.when(
        F.col("largest_a") < F.col("largest_b"), F.col("item_b")
    ).otherwise(F.col("item_a"))
    lookups = pairs.withColumns(
        {"basket": F.least("largest_a", "largest_b"), "item": other_item}
    )
    joined = skew_join(
        lookups,
        memberships.withColumn("missed", F.lit(1)),
        ["basket", "item"],
        measure_on=memberships,
    )
    pair_counts = joined.withColumn(
        "together", F.col("paired") + F.coalesce("missed", F.lit(0))
    )

    total_baskets = basket_sizes.agg(F.count("*").cast("double")).scalar()
    lift = (
        F.col("together")
        * total_baskets
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    frequent_pairs = pair_counts.filter(F.col("together") >= 2)
    return frequent_pairs.select(
        "item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift")
    )


def _count_pairs(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Count baskets per item pair, using a tiled self-join to distribute large baskets across tasks."""
    num_tiles = F.ceil(F.col("basket.size") / tile_size)
    tiled = memberships.withColumn("tile", F.pmod(F.xxhash64("item"), num_tiles))
    other_tile = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    replicated = tiled.select("basket", "item", "tile", other_tile)
    left = replicated.toDF("basket", "item_a", "tile_a", "tile_b")
    right = replicated.toDF("basket", "item_b", "tile_b", "tile_a")
    pairs = left.join(right, ["basket", "tile_a", "tile_b"]).filter(
        F.col("item_a") < F.col("item_b")
    )
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("paired"))
