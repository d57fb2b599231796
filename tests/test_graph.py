"""Graph iterations against brute force on small made-up graphs and on the route network."""

from __future__ import annotations

import random
from collections import deque

import numpy as np
import pytest

from tablekit.jobs import aviation, common
from tablekit.operators import graph
from tablekit.operators.graph import connected_components, hop_distances, weighted_pagerank
from tablekit.plans import aviation_reports as reports
from tablekit.plans.flights import domestic_flights
from tablekit.plans.network import busiest_airport

# A made-up graph: two components, a self-loop, parallel weights and a long path.
EDGES = [("a", "b", 3), ("b", "c", 1), ("c", "c", 2), ("c", "d", 5), ("x", "y", 1), ("d", "e", 1), ("e", "f", 1)]


def _components(edges):
    adj = {}
    for u, v, _ in edges:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    label = {}
    for start in adj:
        if start in label:
            continue
        seen, todo = {start}, [start]
        while todo:
            for w in adj[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        for v in seen:
            label[v] = min(seen)
    return label


def _bfs(edges, source):
    adj = {}
    for u, v, _ in edges:
        adj.setdefault(u, set()).add(v)
        adj.setdefault(v, set()).add(u)
    dist, todo = {source: 0}, deque([source])
    while todo:
        u = todo.popleft()
        for w in adj[u]:
            if w not in dist:
                dist[w] = dist[u] + 1
                todo.append(w)
    return dist


def _pagerank(edges, damping=0.85):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, x in edges:
        w[idx[u], idx[v]] += x
        if u != v:
            w[idx[v], idx[u]] += x
    p = w / w.sum(axis=1, keepdims=True)
    # Stationary vector: solve (I - d P^T) r = (1 - d) / n.
    r = np.linalg.solve(np.eye(n) - damping * p.T, np.full(n, (1 - damping) / n))
    return {v: r[idx[v]] / r.sum() for v in nodes}


@pytest.fixture(scope="module")
def edges_df(spark):
    return spark.createDataFrame(EDGES, "src string, dst string, w long")


def test_components_small(edges_df):
    got = {r.vertex: r.component for r in connected_components(edges_df).collect()}
    assert got == _components(EDGES)


def test_hops_small(edges_df):
    got = {r.vertex: r.hops for r in hop_distances(edges_df, "a").collect()}
    assert got == _bfs(EDGES, "a")


def test_pagerank_small(edges_df):
    got = {r.vertex: r.score for r in weighted_pagerank(edges_df, "w").collect()}
    want = _pagerank(EDGES)
    assert set(got) == set(want)
    for v, s in want.items():
        assert got[v] == pytest.approx(s, abs=1e-9)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def route_network(request, spark, data_root):
    source = f"{data_root}/{request.param}"
    flights = domestic_flights(common.flight_lines(spark, source))
    routes = [(r.extremo_a, r.extremo_b, r.movimientos) for r in reports.route_passengers(flights).collect()]
    return source, flights, routes


def test_route_queries_match_brute_force(spark, route_network):
    source, flights, routes = route_network
    components = _components(routes)
    sizes = {}
    for label in components.values():
        sizes[label] = sizes.get(label, 0) + 1
    got = {r.aeropuerto: (r.componente, r.tamano) for r in aviation.airport_route_components(spark, source).collect()}
    assert got == {v: (c, sizes[c]) for v, c in components.items()}

    start = busiest_airport(flights)
    hops = {r.aeropuerto: r.saltos for r in aviation.airport_hop_distance(spark, source).collect()}
    assert hops == _bfs(routes, start)

    want = _pagerank(routes)
    ranked = aviation.airport_hub_rank(spark, source).collect()
    assert {r.aeropuerto for r in ranked} == set(want)
    for r in ranked:
        assert r.score == pytest.approx(want[r.aeropuerto], rel=1e-6, abs=1e-10)
    order = sorted(want.values(), reverse=True)
    for r in ranked:
        larger = sum(1 for s in order if s > want[r.aeropuerto] * (1 + 1e-9))
        assert r.puesto == 1 + larger


def test_busiest_airport_prefers_smallest_code_on_ties(spark):
    df = spark.createDataFrame([("B",), ("A",), ("B",), ("A",), (None,), (None,), (None,)], "aeropuerto string")
    assert busiest_airport(df) == "A"


def test_components_of_a_long_path(spark):
    path = [(f"n{i:03d}", f"n{i + 1:03d}", 1) for i in range(40)]
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(path, "src string, dst string, w long")).collect()}
    assert set(got.values()) == {"n000"} and len(got) == 41



def test_components_of_a_long_path_take_few_rounds(spark, monkeypatch):
    """A shuffled path of 1,500 hops is one component, found in a logarithmic number of rounds."""
    names = list(range(1500))
    random.Random(5).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])) + [(9001, 9000)], "src long, dst long").coalesce(2)
    steps = []
    cut = graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df, **kw: (steps.append(1), cut(df, **kw))[1])
    got = {r["vertex"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert got == {**{v: 0 for v in names}, 9000: 9000, 9001: 9000}
    assert len(steps) < 2 * 30
