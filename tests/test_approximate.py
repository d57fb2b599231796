"""Approximate queries stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.jobs import aviation, rentals
from tablekit.jobs import common
from tablekit.operators.sketches import heavy_hitters
from tablekit.plans.flights import domestic_flights


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def flights_rows(spark, source):
    return domestic_flights(common.flight_lines(spark, source)).collect()


def test_distinct_routes_within_five_percent(spark, source, flights_rows):
    exact = {}
    for r in flights_rows:
        exact.setdefault(r.aerolinea_nombre, set())
        if r.origen_destino is not None:
            exact[r.aerolinea_nombre].add(r.origen_destino)
    got = aviation.approx_distinct_routes_per_airline(spark, source).collect()
    assert len(got) == len(exact)
    moves = Counter(r.aerolinea_nombre for r in flights_rows)
    for row in got:
        truth = len(exact[row.aerolinea_nombre])
        assert row.movimientos == moves[row.aerolinea_nombre]
        if truth == 0:
            assert row.destinos_aprox == 0
        else:
            assert abs(row.destinos_aprox - truth) <= 0.05 * truth


def test_passenger_quantiles_rank_error(spark, source, flights_rows):
    groups = {}
    for r in flights_rows:
        groups.setdefault(r.aerolinea_nombre, []).append(r.pasajeros)
    for row in aviation.approx_passenger_quantiles_by_airline(spark, source).collect():
        values = sorted(groups[row.aerolinea_nombre])
        n = len(values)
        assert row.movimientos == n
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            assert got in values
            lo = sum(v < got for v in values)
            hi = sum(v <= got for v in values)
            # Some rank of the returned value lies within 0.01 n of the exact rank.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_aircraft_bounds(spark, source, flights_rows):
    n = len(flights_rows)
    counts = Counter(r.aeronave for r in flights_rows if r.aeronave is not None)
    got = {r.aeronave: r.cuenta_aprox for r in aviation.approx_heavy_aircraft(spark, source).collect()}
    for item, c in counts.items():
        if c > 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, estimate in got.items():
        assert abs(estimate - counts[item]) <= 0.005 * n


def test_heavy_hitters_on_many_small_partitions(spark):
    # Made-up skewed values spread over many tasks: one value holds a third of rows.
    values = [("hot",)] * 3000 + [(f"v{i % 50}",) for i in range(6000)] + [(f"rare{i}",) for i in range(1000)]
    df = spark.createDataFrame(values, "x string").repartition(37)
    got = {r.item: r.estimate for r in heavy_hitters(df, "x", 0.01).collect()}
    n = len(values)
    assert set(got) >= {"hot"} | {f"v{i}" for i in range(50)}
    assert not any(k.startswith("rare") for k in got)
    assert abs(got["hot"] - 3000) <= 0.005 * n


def test_rate_quartiles_and_hosts(spark, source):
    rentals_rows = rentals._rentals(spark, source).collect()
    by_state = {}
    for r in rentals_rows:
        by_state.setdefault(r.state_name, []).append(r.rate_daily)
    for row in rentals.approx_rate_percentiles_by_state(spark, source).collect():
        values = sorted(by_state[row.state_name])
        n = len(values)
        assert row.listings == n and row.q1 <= row.q2 <= row.q3
        for q, got in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            assert got in values
            assert sum(v < got for v in values) - 0.01 * n - 1 <= q * n <= sum(v <= got for v in values) + 0.01 * n + 1
    listings = common.car_listings(spark, source)
    exact = {
        r.location_state: (r.hosts, r.n)
        for r in listings.groupBy("location_state").agg(F.countDistinct("owner_id").alias("hosts"), F.count("*").alias("n")).collect()
    }
    for row in rentals.approx_distinct_owners_by_state(spark, source).collect():
        hosts, n = exact[row.location_state]
        assert row.listings == n
        assert abs(row.hosts_aprox - hosts) <= 0.05 * hosts
