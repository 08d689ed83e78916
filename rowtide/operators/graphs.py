"""Connected components and shortest paths in graphs whose nodes are 64-bit ids.

Both algorithms iterate over joins and aggregations. Each iteration is materialized, so query plans stay
small and a lost executor only costs the current iteration. Neither has an iteration limit.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.shapes import top_row_per_key, union_all
from rowtide.operators.skew import SkewedKeys, skew_join, partition_per_core
from rowtide.sources.folders import materialize

_ID_ORDERED_ITERATIONS = 3

# Shortcut edges cost one shuffle of the graph per iteration, so they are only built for searches deeper than this.
BFS_ITERATIONS = 2

# Merge the accumulated results after this many iterations to keep the query plans of a deep search small.
_ITERATIONS_PER_MERGE = 8

# No acyclic path is this long, so a shortcut that reaches this length contains a cycle and can be dropped.
_MAX_PATH_LENGTH = 2**48


def group_linked_nodes(memberships: DataFrame, node: str, link: str) -> DataFrame:
    """Group nodes that share a ``link`` value, directly or transitively. Null links are ignored.

    Returns each ``node`` with ``group_id`` (the minimum node id in its group) and ``group_size``. Nodes sharing
    a link are connected only to the smallest of them, so the edge count stays linear even for a frequent link.
    ``memberships`` is read several times, so it should be a plain scan.
    """
    node_links = memberships.select(
        F.col(node).alias("node"), F.col(link).alias("link")
    )
    non_null_links = node_links.filter(F.isnotnull("link"))
    id_bounds = non_null_links.groupBy("link").agg(
        F.min("node").alias("other"), F.max("node").alias("highest")
    )
    shared_links = id_bounds.filter(F.col("other") < F.col("highest")).select(
        "link", "other"
    )
    members = connected_components(
        skew_join(non_null_links, shared_links, ["link"], "inner")
    )

    sizes = members.groupBy("lowest").agg(F.count("*").alias("group_size"))
    nodes = (
        node_links.select("node")
        .distinct()
        .join(skew_join(members, sizes, ["lowest"], "inner"), "node", "left")
    )
    return nodes.select(
        F.col("node").alias(node),
        F.coalesce("lowest", "node").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with ``lowest``, the minimum node id in its connected component.

    ``edges`` connect ``node`` to ``other``. Each iteration contracts every node into the neighbour with the
    lowest hash. That removes a constant fraction of the nodes for any topology, so even a long chain needs only
    O(log n) iterations (Boegeholz, Brand and Todor: In-database connected component analysis, 2020). The first
    iterations rank by id instead, which immediately resolves the common case of a star around the minimum id.
    """
    contractions = []
    edges = _materialize_pairs(_simplify_edges(edges))
    for iteration in count():
        symmetric_edges = union_all([edges, edges.toDF("other", "node")])
        rank = (
            F.col
            if iteration < _ID_ORDERED_ITERATIONS
            else partial(F.xxhash64, F.lit(iteration))
        )
        min_neighbours = symmetric_edges.groupBy("node").agg(
            F.min_by("other", rank("other")).alias("other")
        )
        leader = F.when(rank("other") < rank("node"), F.col("other")).otherwise(
            F.col("node")
        )
        contractions.append(
            _materialize_pairs(min_neighbours.select("node", leader.alias("leader")))
        )
        relabelled = _relabel_nodes(edges, "node", contractions[-1])
        edges = _materialize_pairs(
            _simplify_edges(
                _relabel_nodes(relabelled, "other", contractions[-1], measure_on=edges)
            )
        )
        if edges.isEmpty():
            break

    leaders = contractions.pop()
    for contraction in reversed(contractions):
        leaders = _materialize_pairs(_relabel_nodes(contraction, "leader", leaders))
    if iteration < _ID_ORDERED_ITERATIONS:
        return leaders.toDF("node", "lowest")
    min_ids = leaders.groupBy("leader").agg(F.min("node").alias("lowest"))
    return _materialize_pairs(
        skew_join(leaders, min_ids, ["leader"], "inner").select("node", "lowest")
    )


def _materialize_pairs(pairs: DataFrame) -> DataFrame:
    return materialize(partition_per_core(pairs))


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    non_loops = edges.filter(F.col("node") != F.col("other"))
    return non_loops.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ).distinct()


def _relabel_nodes(
    rows: DataFrame,
    column: str,
    leaders: DataFrame,
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """Replace each node id in ``column`` with its leader's id, leaving unmatched nodes unchanged."""
    joined = skew_join(
        rows, leaders.toDF(column, "replacement"), [column], measure_on=measure_on
    )
    return joined.withColumn(column, F.coalesce("replacement", column)).select(
        *rows.columns
    )


def shortest_path_lengths(
    sources: DataFrame, edges: DataFrame, bfs_iterations: int = BFS_ITERATIONS
) -> DataFrame:
    """Return each ``node`` reachable from ``sources`` with its shortest path length in ``hops``.

    ``edges`` are directed from ``node`` to ``other``; ``promise`` is a heuristic for how far a path continues
    past an edge. Each iteration expands the frontier of nodes whose distance just decreased. After
    ``bfs_iterations``, the search adds shortcuts along the highest-scoring edges and doubles their length each
    iteration, so a long chain takes O(log n) iterations. Shortcuts are weighted by hop count, so distances stay exact.
    """
    unit_length = F.lit(1).cast("bigint").alias("length")
    edges = materialize(
        edges.groupBy("node", "other").agg(
            unit_length, F.max("promise").alias("promise")
        )
    )
    skewed_keys = SkewedKeys(edges, ["node"])
    search_edges = edges.drop("promise")
    shortcuts = top_row_per_key(edges, ["node"], F.struct("promise", "other")).drop(
        "promise"
    )

    frontier = materialize(
        sources.select("node", F.lit(0).cast("bigint").alias("hops"))
    )
    distances = frontier
    for iteration in count():
        if iteration >= bfs_iterations and shortcuts is not None:
            shortcuts = _double_shortcuts(shortcuts)
            search_edges = (
                search_edges
                if shortcuts is None
                else search_edges.unionByName(shortcuts)
            )
        out_edges = skewed_keys.join(search_edges, frontier, "inner")
        candidates = out_edges.select(
            F.col("other").alias("node"),
            (F.col("hops") + F.col("length")).alias("offer"),
        )
        by_node = union_all([distances, candidates]).groupBy("node")
        min_distances = by_node.agg(
            F.min("hops").alias("hops"), F.min("offer").alias("offer")
        )
        improved = min_distances.filter(
            F.isnull("hops") | (F.col("offer") < F.col("hops"))
        )
        frontier = materialize(improved.select("node", F.col("offer").alias("hops")))
        if frontier.isEmpty():
            return _min_hops_per_node(distances)
        distances = distances.unionByName(frontier)
        if iteration % _ITERATIONS_PER_MERGE == _ITERATIONS_PER_MERGE - 1:
            distances = materialize(_min_hops_per_node(distances))


def _min_hops_per_node(distances: DataFrame) -> DataFrame:
    return distances.groupBy("node").agg(F.min("hops").alias("hops"))


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame | None:
    """Extend each shortcut with its successor (pointer doubling). Return None once no path is long enough."""
    successors = shortcuts.toDF("other", "beyond", "rest")
    joined = skew_join(shortcuts, successors, ["other"], "inner").filter(
        F.col("node") != F.col("beyond")
    )
    doubled = joined.select(
        "node",
        F.col("beyond").alias("other"),
        (F.col("length") + F.col("rest")).alias("length"),
    )
    materialized = materialize(doubled.filter(F.col("length") < _MAX_PATH_LENGTH))
    return None if materialized.isEmpty() else materialized
