"""Iterative graph algorithms over edge DataFrames.

Each algorithm keeps its state (labels, distances, scores) as a DataFrame with one
row per vertex and advances it with joins and grouped aggregates, so every step is
an ordinary distributed Spark stage.  The state is checkpointed to the session's
checkpoint folder as it advances, which keeps the plan short and lets a lost
executor be recovered from the last checkpoint instead of from the first step.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablekit.operators.relational import fits_broadcast
from tablekit.session import checkpoint_root, fresh_path


def _cut(df: DataFrame, **measures) -> DataFrame | tuple[DataFrame, dict]:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    One job materialises the state; the plan that follows starts from the written
    files, so its lineage stays short and its size is known to the planner.  Named
    aggregate ``measures`` (columns) are observed during that same write and returned
    with the state, so convergence checks need no extra pass.
    """
    spark = df.sparkSession
    path = fresh_path(posixpath.join(checkpoint_root(spark), "graph-state"), "step")
    if not measures:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    obs = Observation(f"graph-step-{posixpath.basename(path)}")
    df.observe(obs, *[m.alias(name) for name, m in measures.items()]).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), obs.get


def materialize(edges: DataFrame) -> DataFrame:
    """Compute an edge table once and continue from the written copy."""
    return _cut(edges)


def _vertex_side(df: DataFrame, vertices: int) -> DataFrame:
    """Per-vertex state joined to the edges: broadcast while its size is bounded, so the
    (larger) edge table stays in place; beyond the bound, a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, vertices) else df


def both_directions(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected edges as directed pairs (u, v) and (v, u); a self-loop appears once."""
    forward = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    backward = edges.where(F.col(src) != F.col(dst)).select(F.col(dst).alias("u"), F.col(src).alias("v"))
    return forward.unionByName(backward)


def vertices_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct vertex ids occurring in the edges."""
    return edges.select(F.col(src).alias("vertex")).union(edges.select(F.col(dst).alias("vertex"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Every round a vertex takes the smallest label among its own and its neighbours',
    hands that offer to the vertex its label names, and then replaces its label by
    that label's own label.  The last two steps halve the remaining distances, so the
    number of rounds grows with the logarithm of the longest path, not with its length.
    Runs until nothing changes.  Returns ``vertex``, ``component``.
    """
    adjacency = _cut(both_directions(edges, src, dst).distinct())
    first = adjacency.groupBy(F.col("u").alias("vertex")).agg(F.min("v").alias("least"))
    labels, seen = _cut(
        first.select("vertex", F.least("vertex", "least").alias("component")), vertices=F.count(F.lit(1))
    )
    n = seen.get("vertices") or 0
    while n:
        offers = (
            adjacency.join(_vertex_side(labels.withColumnRenamed("vertex", "v"), n), "v")
            .groupBy(F.col("u").alias("vertex"))
            .agg(F.min("component").alias("offer"))
        )
        held = offers.join(_vertex_side(labels, n), "vertex")
        nothing = F.lit(None).cast(labels.schema["component"].dataType)
        merged = (
            held.select("vertex", F.least("offer", "component").alias("label"), F.col("component").alias("old"))
            .unionByName(held.select(F.col("component").alias("vertex"), F.col("offer").alias("label"), nothing.alias("old")))
            .groupBy("vertex")
            .agg(F.min("label").alias("label"), F.min("old").alias("old"))
        )
        merged = _cut(merged)
        named = merged.select(F.col("vertex").alias("label"), F.col("label").alias("component"))
        jumped = merged.join(_vertex_side(named, n), "label").select("vertex", "component", "old")
        jumped, seen = _cut(jumped, changed=F.count(F.when(F.col("component") != F.col("old"), 1)))
        labels = jumped.drop("old")
        if not seen.get("changed"):
            break
    return labels


def hop_distances(edges: DataFrame, source, src: str = "src", dst: str = "dst") -> DataFrame:
    """Fewest edges from ``source`` to every reachable vertex (breadth-first search).

    Returns ``vertex``, ``hops`` (int); the source has 0, unreachable vertices are absent.
    """
    spark = edges.sparkSession
    adjacency = _cut(both_directions(edges, src, dst).distinct())
    vertex_type = adjacency.schema["u"].dataType
    frontier = spark.createDataFrame([(source,)], f"vertex {vertex_type.simpleString()}")
    visited = _cut(frontier.withColumn("hops", F.lit(0)))
    seen, size = 1, 1
    hops = 0
    while True:
        hops += 1
        reached = (
            adjacency.join(_vertex_side(frontier.withColumnRenamed("vertex", "u"), size), "u")
            .select(F.col("v").alias("vertex"))
            .distinct()
            .join(_vertex_side(visited, seen), "vertex", "left_anti")
        )
        reached, measured = _cut(reached, size=F.count(F.lit(1)))
        size = int(measured.get("size") or 0)
        if size == 0:
            return visited
        seen += size
        visited = _cut(visited.unionByName(reached.withColumn("hops", F.lit(hops))))
        frontier = reached


def weighted_pagerank(
    edges: DataFrame,
    weight: str,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 500,
    check_every: int = 2,
) -> DataFrame:
    """Stationary vector of a damped random walk on an undirected weighted graph.

    With probability ``damping`` the walk moves to a neighbour with probability
    proportional to the edge weight (a self-loop is one edge back to the vertex);
    otherwise it jumps to a uniformly chosen vertex.  Power iteration starts from the
    weighted-degree distribution, which is the undamped walk's stationary vector and
    so already close, and stops when the L1 change of one step drops below
    ``tolerance``.  Returns ``vertex``, ``score`` (scores sum to 1).
    """
    forward = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    backward = edges.where(F.col(src) != F.col(dst)).select(
        F.col(dst).alias("u"), F.col(src).alias("v"), F.col(weight).cast("double").alias("w")
    )
    directed = forward.unionByName(backward).groupBy("u", "v").agg(F.sum("w").alias("w"))
    out_weight = directed.groupBy("u").agg(F.sum("w").alias("total"))
    transitions = _cut(
        directed.join(out_weight, "u").select("u", "v", (F.col("w") / F.col("total")).alias("p"))
    )
    degree = _cut(out_weight.select(F.col("u").alias("vertex"), "total"))
    n = degree.count()
    grand = degree.agg(F.sum("total")).first()[0]
    scores = _cut(degree.select("vertex", (F.col("total") / F.lit(grand)).alias("score")))
    jump = (1.0 - damping) / n
    for step in range(1, max_iterations + 1):
        flow = transitions.join(_vertex_side(scores.withColumnRenamed("vertex", "u"), n), "u").groupBy(
            F.col("v").alias("vertex")
        ).agg(F.sum(F.col("p") * F.col("score")).alias("inflow"))
        new_scores = flow.join(_vertex_side(degree.select("vertex"), n), "vertex", "right").select(
            "vertex", (F.lit(jump) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("score")
        )
        if step % check_every:
            scores = new_scores
            continue
        compared = new_scores.join(_vertex_side(scores.withColumnRenamed("score", "old"), n), "vertex")
        written, seen = _cut(compared, change=F.sum(F.abs(F.col("score") - F.col("old"))))
        scores = written.select("vertex", "score")
        if (seen.get("change") or 0.0) < tolerance:
            break
    else:
        raise RuntimeError(f"scores still change by more than {tolerance} after {max_iterations} steps")
    total = scores.agg(F.sum("score")).first()[0]
    return scores.select("vertex", (F.col("score") / F.lit(total)).alias("score"))
