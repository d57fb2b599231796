"""Where passengers would change planes, and how many travel from each origin to each destination.

``transfer_importance`` counts shortest routes from all airports at once, one hop further with
each step, and then hands the share of each route back from its far end to its start.  Airports
are put in blocks; a step joins the blocks of routes with the blocks of links and multiplies them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import stored, stored_with, stored_with_count

# Airports in a block, about.
BLOCK = 256
KEYS = ["start", "at"]


def _links(width: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Table of the links between two blocks, with 1 where two airports are linked."""

    def table(key: tuple, links: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((width, width), np.uint8)
        cells[links["from"], links["to"]] = 1
        return pd.DataFrame([(*key, cells.tobytes())], columns=["at", "next", "links"])

    return table


def _products(rows: pd.DataFrame, width: int) -> np.ndarray:
    """Sum over all ways from one block to another, each through one block between them."""
    total = np.zeros((width, width))
    for cells, links in zip(rows["cells"], rows["links"]):
        if links is not None:
            total += np.frombuffer(cells).reshape(width, width) @ np.frombuffer(links, np.uint8).reshape(width, width).astype(float)
    return total


def _known(rows: pd.DataFrame, width: int) -> Iterator[np.ndarray]:
    return (np.frombuffer(cells).reshape(width, width) for cells in rows.loc[rows["links"].isna(), "cells"])


def _onward(width: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Number of shortest routes to the airports that are first reached with one more hop."""

    def step(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        routes = _products(rows, width)
        for seen in _known(rows, width):
            routes[seen > 0] = 0
        return pd.DataFrame([(*key, routes.tobytes())] if routes.any() else [], columns=[*KEYS, "cells"])

    return step


def _back(width: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """What leads on through each airport, in all and as the share of each route to it."""

    def step(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for routes in _known(rows, width):
            through = routes * _products(rows, width)
            share = np.divide(1 + through, routes, out=np.zeros_like(routes), where=routes > 0)
            found.append((*key, share.tobytes(), through.sum(axis=0)))
        return pd.DataFrame(found, columns=[*KEYS, "cells", "through"])

    return step


def transfer_importance(pairs: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each airport the shortest routes between two others that lead through it.

    ``pairs`` has each connected pair once, as ``extremo_a`` and ``extremo_b``.  Where two
    airports have several shortest routes, each counts for its share.  A step holds at most a
    number for each two airports, whatever the number of flights.
    """
    pairs = pairs.where("extremo_a != extremo_b").select(F.col("extremo_a").alias("from"), F.col("extremo_b").alias("to"))
    links = stored(pairs.union(pairs.select("to", "from")), "transfers")
    codes, count = stored_with_count(links.select(F.col("from").alias("code")).distinct(), "transfers")
    blocks = F.pmod(F.xxhash64("code"), F.lit(max(1, ceil(count / block)))).cast("int")
    place = F.row_number().over(Window.partitionBy("block").orderBy("code")) - 1
    airports, last = stored_with(codes.withColumn("block", blocks).withColumn("place", place), "transfers", F.max("place"))
    width = last + 1

    ends = [airports.select(F.col("code").alias(end), F.col("block").alias(f"{end}_block"), F.col("place").alias(f"{end}_place")) for end in ("from", "to")]
    placed = links.join(ends[0], "from").join(ends[1], "to")
    placed = placed.select(F.col("from_block").alias("at"), F.col("to_block").alias("next"), F.col("from_place").alias("from"), F.col("to_place").alias("to"))
    tables = stored(placed.groupBy("at", "next").applyInPandas(_links(width), "at int, next int, links binary"), "transfers")

    def advance(state: DataFrame, known: list[DataFrame], step: Callable, schema: str) -> DataFrame:
        rows = state.select(*KEYS, "cells").join(tables, "at").select("start", F.col("next").alias("at"), "cells", "links")
        for level in known:
            rows = rows.union(level.select(*KEYS, "cells", F.lit(None).cast("binary")))
        return rows.groupBy(*KEYS).applyInPandas(step(width), schema)

    own = F.lit(np.eye(width).tobytes())
    levels = [stored(airports.select(F.col("block").alias("start"), F.col("block").alias("at")).distinct().withColumn("cells", own), "transfers")]
    while True:
        # A neighbour of the last level is new, or in that level, or in the one before.
        level, rows = stored_with_count(advance(levels[-1], levels[-2:], _onward, "start int, at int, cells binary"), "transfers")
        if not rows:
            break
        levels.append(level)
    schema = "start int, at int, cells binary, through array<double>"
    sums = airports.select("block", "place", F.lit(0.0).alias("through"))
    share = levels[-1].limit(0)
    for level in levels[:0:-1]:
        share = stored(advance(share, [level], _back, schema), "transfers")
        sums = sums.union(share.select("at", F.posexplode("through")))
    # Every route was counted from both of its ends.
    total = sums.groupBy("block", "place").agg((F.sum("through") / 2).alias("intermediacion"))
    return airports.join(total, ["block", "place"]).select(F.col("code").alias("aeropuerto"), "intermediacion")


def origin_destination_table(flights: DataFrame) -> DataFrame:
    """Flights and passengers per month, origin and destination, with totals in which NULL stands for all.

    ``flights`` has one row per whole flight, as ``flight_pairs.pair_reports`` gives them.  The
    take-off report counts where both ends report; ``en_desacuerdo`` tells how often they differ.
    """
    left, arrived = F.col("fecha_salida").isNotNull(), F.col("fecha_llegada").isNotNull()
    people = F.when(left, F.col("pasajeros_salida")).otherwise(F.col("pasajeros_llegada"))
    routes = flights.groupBy(F.trunc(F.coalesce("fecha_salida", "fecha_llegada"), "month").alias("mes"), "origen", "destino").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(people.cast("long")).alias("people"),
        F.count_if(left & arrived & (F.col("pasajeros_salida") != F.col("pasajeros_llegada"))).alias("differ"),
    )
    month, origin, destination = F.col("mes"), F.col("origen"), F.col("destino")
    totals = [[month, origin, destination], [month, origin], [month, destination], [month]]
    return routes.groupingSets(totals, month, origin, destination).agg(
        F.sum("n").alias("vuelos"), F.sum("people").alias("pasajeros"), F.sum("differ").alias("en_desacuerdo")
    )
