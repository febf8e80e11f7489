"""Iterative graph algorithms on DataFrames of edges.

Each iteration is a few joins and aggregates; the loop on the Spark driver only decides
when to stop (one small aggregate per iteration).  Lineage is cut with
``checkpoint()`` into the session's checkpoint folder every few iterations, so
plans stay short and a lost executor recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.operators.joins import MAX_BROADCAST_ROWS
from feedscope.session import checkpoint_root


def _both_directions(edges: DataFrame, weight: str | None = None) -> DataFrame:
    cols = [weight] if weight else []
    fwd = edges.select(F.col("src"), F.col("dst"), *cols)
    rev = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *cols)
    return fwd.unionByName(rev)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of an undirected graph with the smallest vertex of its component.

    ``edges`` has comparable ``src`` and ``dst`` columns (any orderable type,
    structs included); repeated edges and loops are allowed.  Returns ``vertex``,
    ``component``.

    Every round replaces the edges twice: each vertex first hands its larger
    neighbours over to its smallest one, then its smaller neighbours.  Components
    shrink to stars around their smallest vertex in a number of rounds that grows
    with the logarithm of the graph's size, not with its diameter, and the edge
    count never grows.  The loop runs until the edges stop changing.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    alone = links.where("src = dst").select(F.col("src").alias("vertex")).distinct()
    # Edges point from the larger vertex to the smaller one.
    star = (links.where("src != dst")
            .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
            .distinct().checkpoint())
    state = _edge_digest(star)
    while True:
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        hubs = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (star.select(F.col("v").alias("u"), F.col("u").alias("v")).join(hubs, "u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        star = (larger.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        before, state = state, _edge_digest(star)
        if state == before:
            break
    labels = (star.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
              .unionByName(star.select(F.col("v").alias("vertex"), F.col("v").alias("component")))
              .unionByName(alone.select("vertex", F.col("vertex").alias("component"))))
    return labels.groupBy("vertex").agg(F.min("component").alias("component"))


def _edge_digest(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum; equal for equal edge sets."""
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), digest).first())


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
                      max_iterations: int = 300, checkpoint_every: int = 15) -> DataFrame:
    """PageRank of an undirected weighted graph (``src``, ``dst``, ``weight``).

    score(v) = (1 - d)/N + d * sum over neighbours u of score(u) * w(u, v) / W(u),
    with W(u) the total weight at u.  Iterates until the summed absolute change
    is below ``tolerance``.  Returns ``vertex``, ``score``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = _both_directions(edges, "weight").checkpoint()
    out_w = e.groupBy("src").agg(F.sum("weight").alias("_w")).checkpoint()
    flow = (e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("share"))
            .checkpoint())
    vertices = flow.select(F.col("src").alias("vertex")).distinct()
    n = vertices.count()
    if n == 0:
        return vertices.withColumn("score", F.lit(0.0))
    # Start from the weighted-degree distribution (the fixed point without
    # damping on an undirected graph), which is closer to the answer than uniform.
    ranks = (out_w.select(F.col("src").alias("vertex"),
                          (F.col("_w") / F.sum("_w").over(Window.partitionBy())).alias("score"))
             .checkpoint())
    base = (1.0 - damping) / n
    # The rank vector has one row per vertex; when that count is bounded it is
    # broadcast to the edge partitions, leaving one shuffle per iteration.
    ship = F.broadcast if n <= MAX_BROADCAST_ROWS else (lambda df: df)
    for i in range(1, max_iterations + 1):
        # Undirected: every vertex has a neighbour, so every vertex receives a share.
        new = (flow.join(ship(ranks.withColumnRenamed("vertex", "src")), "src")
               .groupBy(F.col("dst").alias("vertex"))
               .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("score") * F.col("share"))).alias("score")))
        if i % checkpoint_every == checkpoint_every - 1:
            ranks = new.checkpoint()  # what the next round is compared with
        elif i % checkpoint_every == 0:
            new = new.checkpoint()
            delta = (new.join(ranks.withColumnRenamed("score", "_old"), "vertex")
                     .agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0])
            ranks = new
            if delta is not None and delta < tolerance:
                break
        else:
            ranks = new
    return ranks


def label_propagation(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Community labels on a weighted bipartite graph (``left``, ``right``, ``weight``).

    Left vertices start with their own id as label.  Each round, right vertices
    take the label with the most weight among their left neighbours, then left
    vertices do the same from their right neighbours; ties go to the smallest
    label.  Returns ``vertex`` (left ids) and ``label``.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()

    def strongest(pairs: DataFrame) -> DataFrame:
        w = Window.partitionBy("vertex").orderBy(F.desc("w"), F.asc("label"))
        return (pairs.groupBy("vertex", "label").agg(F.sum("weight").alias("w"))
                .withColumn("_r", F.row_number().over(w)).where("_r = 1").select("vertex", "label"))

    left = edges.select(F.col("left").alias("vertex")).distinct().withColumn("label", F.col("vertex"))
    for i in range(1, iterations + 1):
        right = strongest(edges.join(left.withColumnRenamed("vertex", "left"), "left")
                          .select(F.col("right").alias("vertex"), "label", "weight"))
        new_left = strongest(edges.join(right.withColumnRenamed("vertex", "right"), "right")
                             .select(F.col("left").alias("vertex"), "label", "weight"))
        left = new_left.checkpoint() if i % 3 == 0 else new_left
    return left
