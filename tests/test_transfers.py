"""Changes of plane against a search over all shortest routes; totals of the origin-destination table."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import pytest

from tablekit.plans.transfers import origin_destination_table, transfer_importance


def shortest_routes(links: dict[str, set[str]], start: str, end: str) -> list[list[str]]:
    routes, seen = [[start]], {start}
    while routes and not any(r[-1] == end for r in routes):
        routes = [[*r, to] for r in routes for to in links[r[-1]] if to not in seen]
        seen |= {r[-1] for r in routes}
    return [r for r in routes if r[-1] == end]


@pytest.mark.parametrize("n, m", [(2, 1), (14, 17), (16, 40)])
def test_importance_equals_all_shortest_routes(spark, n, m):
    rng = random.Random(n)
    codes = [f"A{i}" for i in range(n)]
    pairs = rng.sample(list(combinations(codes, 2)), m)
    links = defaultdict(set)
    for a, b in pairs:
        links[a].add(b)
        links[b].add(a)
    expected = dict.fromkeys(links, 0.0)
    for a, b in combinations(sorted(links), 2):
        routes = shortest_routes(links, a, b)
        for route in routes:
            for between in route[1:-1]:
                expected[between] += 1 / len(routes)
    frame = spark.createDataFrame([*pairs, ("A0", "A0")], "extremo_a string, extremo_b string")
    got = {r.aeropuerto: r.intermediacion for r in transfer_importance(frame).collect()}
    assert got == pytest.approx(expected)
    in_blocks = {r.aeropuerto: r.intermediacion for r in transfer_importance(frame, block=5).collect()}
    assert in_blocks == pytest.approx(expected)


def test_totals_of_origins_and_destinations(spark):
    jan, feb = date(2022, 1, 31), date(2022, 2, 1)
    rows = [("A", "B", jan, 10, feb, 11), ("A", "B", None, None, jan, 5), ("A", "C", jan, 7, None, None), ("B", "A", feb, 1, feb, 1)]
    flights = spark.createDataFrame(rows, "origen string, destino string, fecha_salida date, pasajeros_salida int, fecha_llegada date, pasajeros_llegada int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in origin_destination_table(flights).collect()}
    month = date(2022, 1, 1)
    assert {k[1:]: v for k, v in got.items() if k[0] == month} == {
        ("A", "B"): (2, 15, 1), ("A", "C"): (1, 7, 0), ("A", None): (3, 22, 1), (None, "B"): (2, 15, 1), (None, "C"): (1, 7, 0), (None, None): (3, 22, 1),
    }
    assert {k[1:]: v for k, v in got.items() if k[0] == feb} == dict.fromkeys([("B", "A"), ("B", None), (None, "A"), (None, None)], (1, 1, 0))
