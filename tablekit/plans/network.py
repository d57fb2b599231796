"""The domestic route network: airports as vertices, routes as undirected edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.graph import connected_components, hop_distances, materialize, weighted_pagerank
from tablekit.operators.ranking import rank_desc, top_k

# Scores closer than this are the same place in the ranking (float summation noise).
SCORE_DIGITS = 12


def airport_route_components(routes: DataFrame) -> DataFrame:
    """Each airport with the smallest code of its connected network and the network size."""
    labels = connected_components(materialize(routes), "extremo_a", "extremo_b")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("tamano"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("aeropuerto"), F.col("component").alias("componente"), "tamano"
    )


def airport_hub_rank(routes: DataFrame, damping: float = 0.85) -> DataFrame:
    """Damped random-walk score of every airport, weighted by movements, and its place."""
    scores = weighted_pagerank(materialize(routes), "movimientos", "extremo_a", "extremo_b", damping=damping)
    rounded = scores.withColumn("_key", F.round("score", SCORE_DIGITS))
    return rank_desc(rounded, "_key").select(F.col("vertex").alias("aeropuerto"), "score", "puesto")


def busiest_airport(flights: DataFrame, rows: str | None = None):
    """The non-NULL airport code with the most flight rows (ties: smallest code).

    ``rows`` names a column of row counts when ``flights`` is already aggregated.
    """
    weight = F.sum(rows) if rows else F.count(F.lit(1))
    counts = flights.where(F.col("aeropuerto").isNotNull()).groupBy("aeropuerto").agg(weight.alias("n"))
    best = top_k(counts, "n", 1, ties=["aeropuerto"]).first()
    return None if best is None else best["aeropuerto"]


def airport_pairs(flights: DataFrame) -> DataFrame:
    """Rows and passengers per (aeropuerto, origen_destino) as reported, NULLs included.

    Both the route edges and the per-airport row counts derive from this one aggregate,
    so the flight rows are read once.
    """
    return flights.groupBy("aeropuerto", "origen_destino").agg(
        F.count(F.lit(1)).alias("movimientos"), F.sum("pasajeros").alias("pasajeros")
    )


def routes_from_pairs(pairs: DataFrame) -> DataFrame:
    """Unordered routes (smaller code first) from directed airport pairs."""
    known = pairs.where(F.col("aeropuerto").isNotNull() & F.col("origen_destino").isNotNull())
    return known.groupBy(
        F.least("aeropuerto", "origen_destino").alias("extremo_a"),
        F.greatest("aeropuerto", "origen_destino").alias("extremo_b"),
    ).agg(F.sum("movimientos").alias("movimientos"), F.sum("pasajeros").alias("pasajeros"))


def airport_hop_distance(flights: DataFrame) -> DataFrame:
    """Fewest route hops from the busiest airport to every airport reachable from it."""
    pairs = materialize(airport_pairs(flights))
    source = busiest_airport(pairs, rows="movimientos")
    if source is None:
        return flights.sparkSession.createDataFrame([], "aeropuerto string, saltos int")
    hops = hop_distances(routes_from_pairs(pairs), source, "extremo_a", "extremo_b")
    return hops.select(F.col("vertex").alias("aeropuerto"), F.col("hops").cast("int").alias("saltos"))
