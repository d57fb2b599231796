"""Estimated daily rates, on made-up listings."""

from __future__ import annotations

import random
from statistics import median

import pytest

from tablekit.plans.rate_estimates import estimate_rates, fit_rate_factors

SCHEMA = "owner_id long, vehicle_type string, vehicle_make string, vehicle_model string, vehicle_year int, rate_daily int"
MAKES = {"plain": 40, "good": 80, "grand": 200}


def listings(n: int = 3000) -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for _ in range(n):
        make, year = rng.choice(list(MAKES)), rng.randrange(2010, 2020)
        rate = MAKES[make] * (1 + 0.05 * (year - 2010)) * rng.uniform(0.8, 1.25)
        rows.append((rng.randrange(300), rng.choice(["car", None]), make, rng.choice("abc"), year, round(rate)))
    return rows + [(1, None, None, None, None, 70), (2, "car", "rare", "only one", 1920, 9000), (2, "car", "rare", "only one", 1920, 9000)]


def estimates(spark, rows: list[tuple]) -> list[tuple]:
    """Rows with their estimates, in a fixed order that leaves the rate out."""
    df = spark.createDataFrame([(*row[:3], f"{row[3]}", *row[4:]) for row in rows], SCHEMA)
    return sorted(map(tuple, estimate_rates(df, fit_rate_factors(df)).collect()), key=lambda r: str((r[:4], r[5])))


def test_estimates_follow_make_and_year_and_resist_absurd_rates(spark):
    rows = listings()
    got = estimates(spark, rows)
    assert len(got) == len(rows) and all(r[5] > 0 for r in got)
    middle = median(r[4] for r in got)
    error = sum(abs(r[5] - r[4]) for r in got if r[1] in MAKES)
    assert error < 0.35 * sum(abs(middle - r[4]) for r in got if r[1] in MAKES)

    rng = random.Random(4)
    absurd = [(*row[:5], row[5] * (100 if rng.random() < 0.01 else 1)) for row in rows]
    moved = estimates(spark, absurd)
    assert median(r[5] for r in moved) == pytest.approx(median(r[5] for r in got), rel=0.05)


def test_a_hosts_own_rates_do_not_change_its_estimates(spark):
    rows = listings()
    changed = [(*row[:5], row[5] * 7 if row[0] == 5 else row[5]) for row in rows]
    own = lambda got: sorted((r[5] for r in got if r[0] == 5))
    assert own(estimates(spark, changed)) == own(estimates(spark, rows))


def test_few_or_no_listings(spark):
    assert estimates(spark, []) == []
    assert [r[5] for r in estimates(spark, [(1, "car", "a", "b", 2000, 10)])] == [1.0]
