"""Cuttings of a series against all possible ones."""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import cache

import numpy as np

from tablekit.plans.traffic_breaks import airport_traffic_breaks, best_cuts


def price(values: np.ndarray) -> float:
    return 3 * math.log(len(values)) * float(np.mean(np.diff(values) ** 2)) / 2


def cost(values: np.ndarray, cuts: list[int]) -> float:
    stretches = [values[a:b] for a, b in zip(cuts, [*cuts[1:], len(values)])]
    return sum(float(((s - s.mean()) ** 2).sum()) for s in stretches) + price(values) * (len(cuts) - 1)


def least_cost(values: np.ndarray, min_days: int) -> float:
    @cache
    def rest(start: int) -> float:
        whole = float(((values[start:] - values[start:].mean()) ** 2).sum())
        ends = range(start + min_days, len(values) - min_days + 1)
        return min([whole, *(float(((values[start:e] - values[start:e].mean()) ** 2).sum()) + price(values) + rest(e) for e in ends)])

    return rest(0)


def test_no_cutting_is_cheaper():
    rng = np.random.default_rng(4)
    for _ in range(150):
        n, min_days = int(rng.integers(1, 60)), int(rng.integers(1, 9))
        levels = np.repeat(rng.integers(0, 40, 60), int(rng.integers(3, 30)))[:n]
        values = np.maximum(levels + rng.integers(-6, 7, len(levels)), 0).astype(float)
        cuts = best_cuts(values, min_days)
        lengths = np.diff([*cuts, len(values)])
        assert len(cuts) == 1 or lengths.min() >= min_days
        if len(values) > 1:
            assert cost(values, cuts) <= least_cost(values, min_days) * (1 + 1e-9) + 1e-6


def test_stretches_of_airports(spark):
    first = date(2022, 1, 1)
    rows = [("A", first + timedelta(i), 100 if i < 40 else 900) for i in range(90)]
    rows += [(None, first + timedelta(10 * i), 5) for i in range(3)] + [("B", first, 7), ("C", None, 1)]
    daily = spark.createDataFrame(rows, "aeropuerto string, fecha date, pasajeros long")
    got = sorted(map(tuple, airport_traffic_breaks(daily).collect()), key=str)
    assert got == sorted([
        ("A", first, first + timedelta(39), 100.0, None),
        ("A", first + timedelta(40), first + timedelta(89), 900.0, 800.0),
        ("B", first, first, 7.0, None),
        (None, first, first + timedelta(20), 15 / 21, None),
    ], key=str)
