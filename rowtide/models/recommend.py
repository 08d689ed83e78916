"""Product recommendations based on clusters of customers with similar purchases.

Customers are assigned to a few clusters, and each cluster ranks the whole catalogue by its members' purchases.
Every step is an aggregation or an equi-join over the purchases, so the cost is linear in their number: there is
no customer-product or product-product cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.sequences import Sequences
from rowtide.operators.skew import SkewedKeys, skew_join
from rowtide.sources.folders import materialize

_RANKS_PER_BLOCK = 1024


def recommend(
    purchases: DataFrame, top_k: int, n_clusters: int = 16, n_iterations: int = 3
) -> DataFrame:
    """Recommend to each customer their cluster's ``top_k`` highest-ranked products that they haven't purchased.

    ``purchases`` has ``customer_id`` and ``product_id``. The result adds ``place`` and ``score``, which is the
    number of buyers in the cluster plus a fractional tiebreaker based on overall popularity.
    """
    interactions = materialize(purchases.select("customer_id", "product_id").distinct())
    customer_skew = SkewedKeys(interactions, ["customer_id"])
    product_skew = SkewedKeys(interactions, ["product_id"])
    assignments = _initialize_clusters(interactions, n_clusters)
    for _ in range(n_iterations):
        clustered = materialize(
            customer_skew.join(interactions, assignments.select("customer_id", "group"))
        )
        buyer_counts = _count_buyers_by_cluster(clustered, n_clusters)
        assignments = _reassign_clusters(
            product_skew.join(clustered, buyer_counts), buyer_counts, n_clusters
        )
    assignments = materialize(assignments)
    rankings = _rank_products(
        _count_buyers_by_cluster(
            customer_skew.join(interactions, assignments), n_clusters
        )
    )
    return _get_top_unpurchased(interactions, assignments, rankings, top_k)


def _initialize_clusters(purchases: DataFrame, n_clusters: int) -> DataFrame:
    """Seed one cluster per best seller and assign each customer to the least popular seed they purchased, if any."""
    best_sellers = (
        purchases.groupBy("product_id")
        .count()
        .orderBy(F.desc("count"), "product_id")
        .limit(n_clusters)
    )
    seeds = F.lit([row.product_id for row in best_sellers.collect()]).cast(
        "array<bigint>"
    )
    rarest_seed_idx = F.max(F.array_position(seeds, F.col("product_id"))) - 1
    return purchases.groupBy("customer_id").agg(
        rarest_seed_idx.cast("int").alias("group")
    )


def _array_per_cluster(sql_template: str, n_clusters: int) -> Column:
    """Build an array with one expression per cluster, substituting its index for ``{0}`` in ``sql_template``."""
    return F.expr(
        f"array({', '.join(sql_template.format(cluster) for cluster in range(n_clusters))})"
    )


def _count_buyers_by_cluster(clustered: DataFrame, n_clusters: int) -> DataFrame:
    """Count each product's buyers per cluster (the ``buyers`` array) and in total (``overall``)."""
    counts = _array_per_cluster("count_if(`group` = {0})", n_clusters)
    return materialize(
        clustered.groupBy("product_id").agg(
            counts.alias("buyers"), F.count("*").alias("overall")
        )
    )


def _reassign_clusters(
    purchases: DataFrame, buyer_counts: DataFrame, n_clusters: int
) -> DataFrame:
    """Reassign each customer to the cluster that best matches their purchases.

    Each purchase has one vote, split in proportion to the product's share of each cluster's purchases. The
    customer's own purchase is excluded; otherwise their current cluster would always score highest.
    """
    sizes = buyer_counts.agg(
        _array_per_cluster("greatest(sum(buyers[{0}]), 1)", n_clusters)
    ).scalar()
    weights = _array_per_cluster(
        "(buyers[{0}] - int(`group` = {0})) / sizes[{0}]", n_clusters
    )
    total_weight = F.expr(
        " + ".join(f"weights[{cluster}]" for cluster in range(n_clusters))
    )
    weighted = (
        purchases.withColumn("sizes", sizes)
        .withColumn("weights", weights)
        .withColumn("whole", total_weight)
    )
    votes = _array_per_cluster("sum(try_divide(weights[{0}], whole))", n_clusters)
    customer_votes = weighted.groupBy("customer_id").agg(
        votes.alias("votes"), F.count("*").alias("owned")
    )
    best_cluster = F.coalesce(
        F.array_position("votes", F.array_max("votes")) - 1, F.lit(0)
    )
    return customer_votes.select(
        "customer_id", best_cluster.cast("int").alias("group"), "owned"
    )


def _rank_products(buyer_counts: DataFrame) -> DataFrame:
    """Compute each product's ``score`` and ``rank`` within every cluster."""
    exploded = buyer_counts.select(
        "product_id", "overall", F.posexplode("buyers").alias("group", "buyers")
    )
    scored = exploded.select(
        "group",
        "product_id",
        (F.col("buyers") + 1 - 1 / F.col("overall")).alias("score"),
    )
    return Sequences(scored, ["group"], [-F.col("score"), "product_id"]).number(
        scored, "rank"
    )


def _get_top_unpurchased(
    purchases: DataFrame, assignments: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return each customer's top unpurchased products. With n purchases, the first n + ``top_k`` ranks suffice."""
    max_rank = F.col("owned") + top_k
    # Explode the ranks in blocks, so that a customer with very many purchases is spread across tasks.
    block_start = F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_BLOCK)))
    blocks = assignments.withColumn("start", block_start).repartition(
        "customer_id", "start"
    )
    rank = F.explode(
        F.sequence("start", F.least(max_rank, F.col("start") + _RANKS_PER_BLOCK - 1))
    )
    candidate_ranks = blocks.select("customer_id", "group", rank.alias("rank"))
    candidates = skew_join(
        candidate_ranks, materialize(rankings), ["group", "rank"], "inner"
    )
    unpurchased = candidates.join(purchases, ["customer_id", "product_id"], "anti")
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy("rank"))
    return unpurchased.select(
        "customer_id", position.alias("place"), "product_id", "score"
    ).filter(F.col("place") <= top_k)
