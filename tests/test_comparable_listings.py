"""Comparable vehicles against a search over all pairs, on made-up listings."""

from __future__ import annotations

import glob
import math
import random
from collections import Counter
from statistics import median
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tablekit.plans.comparable_listings import LAST_LEVEL, _cube, _in_parts, comparable_listing_rates
from tablekit.session import checkpoint_root

SCHEMA = (
    "owner_id long, vehicle_type string, vehicle_make string, vehicle_model string, vehicle_year int, rate_daily int, "
    "location_latitude double, location_longitude double"
)


def kilometres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (map(math.radians, x[6:8]) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return round(2 * 6371.0 * math.asin(math.sqrt(min(1.0, h))), 9)


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    rows = [r for r in set(rows) if r[6] is not None and r[7] is not None and abs(r[6]) <= 90 and abs(r[7]) <= 180]
    out = []
    for row in rows:
        others = sorted((kilometres(row, o), o[5]) for o in rows if o[0] != row[0] and o[1] == row[1])
        if len(others) > k:
            others = [o for o in others if o[0] <= others[k - 1][0]]
        out.append((*row[:6], len(others), others[-1][0] if others else None, median(o[1] for o in others) if others else None))
    return out


def listings() -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for i in range(900):
        owner = 1 if rng.random() < 0.3 else rng.randrange(2, 200)
        kind = rng.choice(["car", "car", "suv", None])
        place = rng.random()
        if place < 0.3:  # many vehicles at one airport
            spot = (40.64, -73.78)
        elif place < 0.6:  # a town
            spot = (rng.gauss(34, 0.05), rng.gauss(-118, 0.05))
        elif place < 0.7:  # on both sides of the date line
            spot = (rng.gauss(-17, 0.2), rng.choice([-180.0, 180.0, -179.9, 179.9]))
        else:
            spot = (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
        rows.append((owner, kind, "make", f"model {i}", 2000 + i % 20, rng.randrange(20, 300), *spot))
    rows += rows[:20]
    rows += [(7, "car", None, None, None, 50, *spot) for spot in ((None, 1.0), (1.0, None), (math.nan, 1.0), (91.0, 0.0), (0.0, -181.0), (90.0, 0.0))]
    rows += [(8, "van", "make", "alone", 2001, 10, 0.0, 0.0), (8, "van", "make", "same host", 2001, 30, 0.0, 0.0)]
    rows += [(i, "truck", "make", "few", 2001, 10 * i, 0.0, float(i)) for i in range(4)]
    return rows


@pytest.mark.parametrize("enough_places", [3, 200])
def test_comparables_equal_a_search_over_all_pairs(spark, enough_places):
    rows = listings()
    got = comparable_listing_rates(spark.createDataFrame(rows, SCHEMA), enough_places=enough_places).collect()
    order = lambda r: tuple(str(v) for v in r[:6])
    got, want = sorted(map(tuple, got), key=order), sorted(brute_force(rows, 10), key=order)
    assert [r[:7] for r in got] == [r[:7] for r in want]
    assert [r[8] for r in got] == [r[8] for r in want]
    assert [r[7] for r in got] == [r[7] if r[7] is None else pytest.approx(r[7], abs=1e-6) for r in want]


def test_no_listings(spark):
    assert comparable_listing_rates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_pairs_of_places_are_not_stored(spark):
    rows = listings()
    stored = f"{urlparse(checkpoint_root(spark)).path}/comparable-listings/*/*.parquet"
    earlier = set(glob.glob(stored))
    comparable_listing_rates(spark.createDataFrame(rows, SCHEMA)).collect()
    new = set(glob.glob(stored)) - earlier
    assert new and sum(pq.read_metadata(file).num_rows for file in new) < 5 * len(rows)


def test_parts_are_the_largest_that_hold_few_enough_hosts_found_in_few_passes(spark):
    rng = random.Random(3)
    # Corners and middle planes of the cube, one crowded spot, and points close to it.
    points = [(x, y, z) for x in (-1.0, 0.0, 1.0) for y in (-1.0, 0.0, 1.0) for z in (-1.0, 0.0, 1.0)] + [(0.6, 0.8, 0.0)] * 5
    points += [(0.6 + rng.gauss(0, 10.0**-k), 0.8, 0.0) for k in range(1, 7) for _ in range(20)]
    hosts = spark.createDataFrame([(kind, *point) for kind in ("", "=car") for point in points], "kind string, x double, y double, z double")
    read = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    got = _in_parts(hosts.mapInPandas(count, hosts.schema), 3).select("kind", "x", "y", "z", "part").collect()
    assert read.value <= 3 * 2 * len(points)
    levels = hosts.select("*", *[_cube(level).alias(f"part{level}") for level in range(LAST_LEVEL + 1)]).collect()
    sizes = Counter((r["kind"], r[f"part{level}"]) for r in levels for level in range(LAST_LEVEL + 1))
    want = [(*r[:4], next((p for p in r[4:] if sizes[r["kind"], p] <= 3), r[-1])) for r in levels]
    assert Counter(map(tuple, got)) == Counter(want)
