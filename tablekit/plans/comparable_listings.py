"""Daily rates of the nearest similar vehicles of other hosts, to judge a vehicle's own rate.

The nearest neighbours are found on places (one vehicle type at one pair of coordinates), so any
number of vehicles on one spot counts as one.

1. A place is a point on the unit sphere, which lies in a cube; a straight line through the sphere
   grows with the way over ground, so no date line or pole needs care.  The cube is cut into
   smaller and smaller parts until each holds few places.
2. Each part tells how far its hosts must look at most to find enough vehicles of others.
3. Places of other parts within this reach are handed to the part, and the comparables of all its
   vehicles are found there at once.

Work and moved data grow with the number of places, not with the pairs that are compared.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.relational import small_side
from tablekit.session import stored

NEIGHBOURS = 10
# Places that a part may hold before it is cut further.
ENOUGH_PLACES = 2000
# The cube is cut into 4 ** level parts a side; the last parts are 200 m wide.
LAST_LEVEL = 8
# Levels whose parts are counted in one pass; the smallest of the first pass are 50 km wide, so they
# are few however many vehicles there are.
LEVELS_AT_ONCE = 5
VEHICLE = ["owner_id", "vehicle_type", "vehicle_make", "vehicle_model", "vehicle_year", "rate_daily"]
SPOT = ["kind", "latitude", "longitude"]
AXES = ("x", "y", "z")
# Allows for rounding when squared lengths are compared.
SLACK = 1e-12
EARTH_KM = 6371.0
# Pairs of a host and a place that are compared at once.
BLOCK_PAIRS = 1_000_000


def _cube(level: int) -> Column:
    """Number of the part of the cube in which a point lies, different for each level."""
    parts = 4**level
    at = [F.least(F.floor((F.col(axis) + 1) / 2 * parts), F.lit(parts - 1)).cast("long") for axis in AXES]
    return at[0] + F.shiftleft(at[1], 17) + F.shiftleft(at[2], 34) + F.lit(level << 52)


def _cut(placed: DataFrame, large: DataFrame, level: int) -> DataFrame:
    """Rows of the ``large`` parts move to the smaller part of ``level`` in which they lie."""
    part = F.when(F.col("large"), _cube(level)).otherwise(F.col("part"))
    return placed.join(large, ["kind", "part"], "left").withColumn("part", part).drop("large")


def _in_parts(hosts: DataFrame, enough_places: int) -> DataFrame:
    """Hosts with the ``part`` in which their place lies."""
    placed = hosts.withColumn("part", _cube(0))
    for level in range(LAST_LEVEL):
        if level % LEVELS_AT_ONCE == 0:
            # Larger parts consist of whole smaller ones, so one count of these gives the sizes of
            # all levels up to theirs, and any point in one tells which larger parts it belongs to.
            smallest = _cube(min(level + LEVELS_AT_ONCE, LAST_LEVEL) - 1).alias("smallest")
            points = placed.where(F.col("part") == _cube(level)).groupBy("kind", "part", smallest)
            counted = stored(points.agg(F.count(F.lit(1)).alias("hosts"), *[F.min(axis).alias(axis) for axis in AXES]), "comparable-listings")
        sizes = counted.groupBy("kind", "part").agg(F.sum("hosts").alias("hosts")).where(F.col("hosts") > enough_places)
        large = small_side(sizes.select("kind", "part", F.lit(True).alias("large")))
        if large.isEmpty():
            break
        placed, counted = _cut(placed, large, level + 1), _cut(counted, large, level + 1)
    return placed


def _candidates(rows: pd.DataFrame, neighbours: int) -> Iterator[tuple]:
    """For some asking hosts at a time: their rows, and the places that may hold their comparables.

    Yields the rows, pairs of a row's position and a place, the vehicles of others there, and for
    each row the squared length that holds enough of them (infinite if there are too few).
    """
    place, points = rows["place"].to_numpy(), rows.groupby("place")[list(AXES)].first().to_numpy()
    vehicles = np.bincount(place, rows["vehicles"])
    by_owner = rows.groupby("owner_id").indices
    asking = np.flatnonzero(rows["asks"])
    owners, own = rows["owner_id"].to_numpy(), rows["vehicles"].to_numpy()
    size = max(1, BLOCK_PAIRS // len(points))
    for start in range(0, len(asking), size):
        some = asking[start : start + size]
        others = np.repeat(vehicles[None, :], len(some), axis=0)
        for i, row in enumerate(some):
            mine = by_owner[owners[row]]
            others[i, place[mine]] -= own[mine]
        squared = np.where(others > 0, 2 - 2 * points[place[some]] @ points.T, np.inf)
        # Each place left has a vehicle of others, so as many places as neighbours are enough.
        last = min(neighbours, len(points)) - 1
        reach = np.partition(squared, last, axis=1)[:, last]
        few = np.flatnonzero(np.isinf(reach) | (last + 1 < neighbours))
        within = reach.copy()
        within[few] = np.inf
        reach[few] = np.where(others[few].sum(axis=1) >= neighbours, np.where(np.isinf(squared[few]), 0, squared[few]).max(axis=1), np.inf)
        asks, near = np.nonzero((squared <= within[:, None] + SLACK) & (others > 0))
        yield some, asks, near, others[asks, near], reach


def _reach_in_part(neighbours: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """How far the hosts of a part must look, with the corners of its contents and its vehicles."""

    def reach(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows["place"], rows["asks"] = rows.groupby(["latitude", "longitude"]).ngroup(), True
        farthest = max(found[-1].max() for found in _candidates(rows, neighbours))
        own = rows.groupby("owner_id")["vehicles"].sum()
        corners = [f for axis in AXES for f in (rows[axis].min(), rows[axis].max())]
        return pd.DataFrame([(*key, farthest, own.sum() - own.max(), *corners)])

    return reach


def _kilometres(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Way over ground between pairs of latitude and longitude, to a millionth of a metre."""
    (north, east), (to_north, to_east) = np.radians(a).T, np.radians(b).T
    half = np.sin((to_north - north) / 2) ** 2 + np.cos(north) * np.cos(to_north) * np.sin((to_east - east) / 2) ** 2
    return np.round(2 * EARTH_KM * np.arcsin(np.sqrt(np.minimum(1.0, half))), 9)


def _compare(neighbours: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Number, greatest distance and median rate of the comparables of each host and place of a part."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows["place"] = rows.groupby(["latitude", "longitude"]).ngroup()
        spots = rows.groupby("place")[["latitude", "longitude"]].first().to_numpy()
        rates = rows[["place", "owner_id", "rates"]].explode("rates").dropna(subset="rates").astype({"rates": "int64"})
        at_place = rates.groupby(["place", "rates"]).size().rename("n").reset_index()
        own_rates = rates.groupby(["place", "owner_id", "rates"]).size().rename("n").reset_index()
        results = []
        for some, asks, near, others, _ in _candidates(rows, neighbours):
            found = pd.DataFrame({"asks": asks, "place": near, "others": others})
            found["distance"] = _kilometres(spots[rows["place"].to_numpy()[some[asks]]], spots[near])
            tied = found.groupby(["asks", "distance"])["others"].sum().reset_index()
            tied["nearer"] = tied.groupby("asks")["others"].cumsum() - tied["others"]
            found = found.merge(tied.loc[tied["nearer"] < neighbours, ["asks", "distance"]], on=["asks", "distance"])
            found["owner_id"] = rows["owner_id"].to_numpy()[some[found["asks"]]]
            # All rates at the chosen places, less the host's own.
            own = found.merge(own_rates, on=["place", "owner_id"])
            counted = pd.concat([found.merge(at_place, on="place")[["asks", "rates", "n"]], own.assign(n=-own["n"])[["asks", "rates", "n"]]])
            counted = counted.groupby(["asks", "rates"])["n"].sum().reset_index()
            upto, rated = counted["n"].cumsum().to_numpy(), counted.groupby("asks")["n"].sum()
            rated = rated[rated > 0]
            before = rated.cumsum() - rated
            middle = [counted["rates"].to_numpy()[np.searchsorted(upto, before + at, side="right")] for at in ((rated - 1) // 2, rated // 2)]
            result = found.groupby("asks").agg(comparables=("others", "sum"), distancia_km=("distance", "max"))
            result["tarifa_comparable"] = pd.Series((middle[0] + middle[1]) / 2, rated.index, dtype=float)
            results.append(pd.concat([rows.iloc[some[result.index]][[*SPOT, "owner_id"]].reset_index(drop=True), result.reset_index(drop=True)], axis=1))
        return pd.concat(results)

    return compare


def _apart(one: Callable[[str], tuple[Column, Column]], two: Callable[[str], tuple[Column, Column]]) -> tuple[Column, Column]:
    """Least and greatest squared length between the contents of two boxes."""
    least, most = [], []
    for (low, high), (to_low, to_high) in ((one(axis), two(axis)) for axis in AXES):
        least.append(F.greatest(F.lit(0.0), to_low - high, low - to_high))
        most.append(F.greatest(to_high - low, high - to_low))
    squared = lambda sides: functools.reduce(lambda s, t: s + t, [side * side for side in sides])
    return squared(least), squared(most)


def _box(side: str) -> Callable[[str], tuple[Column, Column]]:
    return lambda axis: (F.col(f"{side}.low_{axis}"), F.col(f"{side}.high_{axis}"))


def _near_parts(parts: DataFrame, neighbours: int) -> DataFrame:
    """For each part those with places in its reach (``near``), with the reach and the part's corners."""
    others = small_side(parts).alias("b")
    least, most = _apart(_box("a"), _box("b"))
    # Where a part has too few vehicles of others, the parts around it tell how far is enough.
    around = Window.partitionBy("kind", "part").orderBy("most")
    lonely = parts.where(F.col("reach") == float("inf")).alias("a").join(others, F.col("a.kind") == F.col("b.kind"))
    lonely = lonely.select("a.kind", "a.part", "b.others", most.alias("most")).withColumn("within", F.sum("others").over(around))
    enough = lonely.where(F.col("within") >= neighbours).groupBy("kind", "part").agg(F.min("most").alias("enough"))
    known = stored(parts.join(enough, ["kind", "part"], "left").withColumn("reach", F.least("reach", "enough") + SLACK), "comparable-listings")
    met = known.alias("a").join(others, (F.col("a.kind") == F.col("b.kind")) & (least <= F.col("a.reach")))
    return met.select("a.kind", "a.part", F.col("b.part").alias("near"), "a.reach", *[f"a.{end}_{axis}" for axis in AXES for end in ("low", "high")])


def comparable_listing_rates(listings: DataFrame, neighbours: int = NEIGHBOURS, enough_places: int = ENOUGH_PLACES) -> DataFrame:
    """Each vehicle with the median daily rate of its comparables.

    These are the ``neighbours`` nearest vehicles of the same type and of other hosts, and all
    others exactly as far away as the last of them.  Rows equal in all columns are one vehicle;
    rows without usable coordinates are left out.  ``distancia_km`` is the distance to the farthest
    comparable; without any, it and ``tarifa_comparable`` are NULL.  Distances are compared to a
    millionth of a metre.
    """
    latitude, longitude = F.col("location_latitude"), F.col("location_longitude")
    placed = listings.distinct().where(latitude.between(-90, 90) & longitude.between(-180, 180))
    kind = F.coalesce(F.concat(F.lit("="), "vehicle_type"), F.lit(""))  # no type is a type of its own
    vehicles = stored(placed.select(*VEHICLE, kind.alias("kind"), latitude.alias("latitude"), longitude.alias("longitude")), "comparable-listings")
    north, east = F.radians("latitude"), F.radians("longitude")
    hosts = vehicles.groupBy(*SPOT, "owner_id").agg(F.count(F.lit(1)).alias("vehicles"), F.collect_list("rate_daily").alias("rates"))
    hosts = hosts.select("*", (F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z"))
    # Vehicles without a host are compared with, but have no comparables.
    hosts = hosts.withColumn("asks", F.col("owner_id").isNotNull()).withColumn("owner_id", F.coalesce("owner_id", F.lit(-(2**63)).cast("long")))
    hosts = stored(_in_parts(stored(hosts, "comparable-listings"), enough_places), "comparable-listings")

    corners = ", ".join(f"{end}_{axis} double" for axis in AXES for end in ("low", "high"))
    narrow = hosts.select(*SPOT, "part", "owner_id", "vehicles", *AXES)
    parts = stored(narrow.groupBy("kind", "part").applyInPandas(_reach_in_part(neighbours), f"kind string, part long, reach double, others double, {corners}"), "comparable-listings")
    point = lambda axis: (F.col(f"h.{axis}"), F.col(f"h.{axis}"))
    near = small_side(_near_parts(parts, neighbours)).alias("n")
    met = hosts.alias("h").join(near, (F.col("h.kind") == F.col("n.kind")) & (F.col("h.part") == F.col("n.near")))
    inside = F.col("n.part") == F.col("h.part")
    met = met.where(inside | (_apart(_box("n"), point)[0] <= F.coalesce("n.reach", F.lit(float("inf")))))
    met = met.select(*[f"h.{name}" for name in [*SPOT, "owner_id", "vehicles", "rates", *AXES]], F.col("n.part").alias("part"), (inside & F.col("h.asks")).alias("asks"))
    result = "kind string, latitude double, longitude double, owner_id long, comparables long, distancia_km double, tarifa_comparable double"
    compared = met.groupBy("kind", "part").applyInPandas(_compare(neighbours), result)
    return vehicles.join(compared, [*SPOT, "owner_id"], "left").select(
        *VEHICLE,
        F.coalesce("comparables", F.lit(0).cast("long")).alias("comparables"),
        "distancia_km",
        "tarifa_comparable",
    )
