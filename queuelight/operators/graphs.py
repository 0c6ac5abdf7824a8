"""Iterative graph algorithms for paths of any length.

The number of iterations grows logarithmically with the longest path. Every iteration is staged to truncate
the lineage, which keeps query plans short and means a lost executor reruns one task rather than every iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelight.functions.numbers import zero_if_null
from queuelight.workspace import stage


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``hops`` of each ``node``, given ``node``, ``parent`` rows with one parent per node.

    A root is a parent that never appears as a node. Nodes on or below a cycle are omitted. Uses pointer jumping:
    in each iteration an unresolved node takes over its current ancestor's pointer, doubling the distance covered.
    """
    pending = edges.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("arrived"),
    )
    resolved = []
    while True:
        all_nodes = reduce(DataFrame.unionByName, resolved, pending)
        ancestors = all_nodes.select(
            F.col("node").alias("root"),
            F.struct("root", "hops", "arrived").alias("next"),
        )
        updated = stage(
            pending.join(ancestors, "root", "left").select(
                "node",
                F.coalesce("next.root", "root").alias("root"),
                (F.col("hops") + zero_if_null("next.hops")).alias("hops"),
                F.coalesce("next.arrived", F.lit(True)).alias("arrived"),
            )
        )
        resolved.append(updated.filter("arrived"))
        pending = updated.filter(~F.col("arrived"))
        # The pending node nearest a root always resolves, so if none did, all the rest are on or below a cycle.
        if resolved[-1].isEmpty() or pending.isEmpty():
            return reduce(DataFrame.unionByName, resolved).drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its component (``least``), given undirected ``a``, ``b`` edges.

    The minimum nodes themselves are omitted. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    edges = edges.filter(F.col("a") != F.col("b"))
    edges = stage(
        edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``steps`` from each node to every other it reaches via directed ``source``, ``target`` edges.

    Intended for hierarchies, where a node reaches only a few ancestors. Each iteration extends the longest
    known paths by every known path, which doubles the length covered.
    """
    not_self_loop = F.col("source") != F.col("target")
    paths = stage(
        edges.filter(not_self_loop)
        .distinct()
        .withColumn("steps", F.lit(1).cast("bigint"))
    )
    length = 1
    while not (frontier := paths.filter(F.col("steps") == length)).isEmpty():
        suffixes = paths.select(
            F.col("source").alias("via"),
            "target",
            (F.col("steps") + length).alias("steps"),
        )
        extended = (
            frontier.select("source", F.col("target").alias("via"))
            .join(suffixes, "via")
            .drop("via")
        )
        candidate_paths = paths.unionByName(extended.filter(not_self_loop))
        paths = stage(
            candidate_paths.groupBy("source", "target").agg(
                F.min("steps").alias("steps")
            )
        )
        length *= 2
    return paths


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Aggregate each node's subtree, given ``node``, nullable ``parent``, ``load`` and ``tangled`` rows.

    Each ``node`` gets the ``size``, ``depth`` and ``load`` of its subtree, and is ``tangled`` if any node in
    it is. Nodes on a cycle are also flagged ``tangled``, and their totals are undefined. Each iteration propagates
    a node's totals to an ancestor twice as far up as before, so there is never more than one row per node.
    """
    totals = stage(
        nodes.selectExpr(
            "node",
            "parent",
            "bigint(1) AS size",
            "bigint(0) AS depth",
            "load",
            "tangled",
        )
    )
    distance, prev_num_receivers = 1, None
    while True:
        messages = totals.filter("parent IS NOT NULL").groupBy(
            F.col("parent").alias("node")
        )
        aggregates = (
            F.sum("size"),
            F.max("depth") + distance,
            F.sum("load"),
            F.bool_or("tangled"),
        )
        messages = stage(
            messages.agg(*aggregates).toDF(
                "node", "more", "deeper", "more_load", "any_tangled"
            )
        )
        joined_df = totals.join(messages, "node", "left")
        # The number of nodes receiving messages drops in every iteration, until only nodes on cycles remain.
        if (num_receivers := messages.count()) in (0, prev_num_receivers):
            return joined_df.selectExpr(
                "node",
                "size",
                "depth",
                "load",
                "tangled OR more IS NOT NULL AS tangled",
            )
        totals = stage(
            joined_df.join(
                totals.selectExpr("node AS parent", "parent AS ancestor"),
                "parent",
                "left",
            ).select(
                "node",
                F.col("ancestor").alias("parent"),
                (F.col("size") + zero_if_null("more")).alias("size"),
                F.greatest("depth", "deeper").alias("depth"),
                (F.col("load") + zero_if_null("more_load")).alias("load"),
                F.greatest("tangled", "any_tangled").alias("tangled"),
            )
        )
        distance = 2 * distance
        prev_num_receivers = num_receivers


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has no other edges. This is cheaper than an iteration."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, 1 AS down), struct(least AS id, 0 AS down)))"
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("down").alias("down"), F.count("*").alias("edges")
    )
    return degrees.filter("down = 1 AND edges > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # The extra shuffle lets adaptive query execution split the skewed partition of a high-degree node in the next join.
    return edges.groupBy("node").agg(F.min("least").alias("lowest")).hint("rebalance")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "least"), "least", "left"
    )
    return joined_df.select("node", F.coalesce("lowest", "least").alias("least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum of them."""
    is_not_min = F.col("least") != F.col("lowest")
    relinked_edges = edges.join(_min_neighbours(edges), "node").select(
        F.when(is_not_min, F.col("least")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("least"),
    )
    return relinked_edges.distinct()
