"""Daily summaries: exact sums, bounded errors, single days refreshed alone."""

from __future__ import annotations

import os
import random
import uuid
from collections import defaultdict
from datetime import date, timedelta

from tablekit.plans.period_summaries import period_summaries, read_summaries, store_summaries

SCHEMA = "fecha date, aerolinea_nombre string, aeropuerto string, origen_destino string, pasajeros int"


def made_up_flights(n: int) -> list[tuple]:
    rng = random.Random(9)
    code = lambda: rng.choice([None, *(f"A{i}" for i in range(60))])
    return [
        (date(2021, 11, 1) + timedelta(rng.randrange(130)), rng.choice(["x", "y", None]), code(), code(), int(rng.expovariate(0.01)))
        for _ in range(n)
    ]


def test_periods_come_from_the_stored_days(spark, scratch):
    path = os.path.join(scratch, f"days-{uuid.uuid4().hex}")
    rows = made_up_flights(30_000) + [(None, "x", "A1", "A2", 5), (date(2021, 11, 1), "z", None, "A1", 3)]
    store_summaries(spark.createDataFrame(rows, SCHEMA), path)
    groups = defaultdict(list)
    for row in rows:
        if row[0]:
            day = row[0]
            groups[row[1], "mes", day.replace(day=1)].append(row)
            groups[row[1], "trimestre", date(day.year, (day.month - 1) // 3 * 3 + 1, 1)].append(row)
            groups[row[1], "anual", date(day.year, 1, 1)].append(row)
    got = period_summaries(read_summaries(spark, path)).collect()
    assert {(r.aerolinea_nombre, r.periodo, r.desde) for r in got} == set(groups) and len(got) == len(groups)
    for r in got:
        own = groups[r.aerolinea_nombre, r.periodo, r.desde]
        people = sorted(row[4] for row in own)
        routes = {tuple(sorted(row[2:4])) for row in own if row[2] and row[3]}
        assert (r.movimientos, r.pasajeros) == (len(own), sum(people))
        assert abs(r.rutas_aprox - len(routes)) <= 0.05 * len(routes)
        for value, share in ((r.p50, 0.5), (r.p90, 0.9)):
            first, last = people.index(value) + 1, len(people) - people[::-1].index(value)
            assert first - 0.01 * len(people) - 1 <= share * len(people) <= last + 0.01 * len(people) + 1


def test_a_day_is_refreshed_alone(spark, scratch):
    path = os.path.join(scratch, f"days-{uuid.uuid4().hex}")
    first, second = date(2022, 1, 30), date(2022, 1, 31)
    flight = lambda day, people: (day, "x", "A", "B", people)
    store_summaries(spark.createDataFrame([flight(first, 1), flight(second, 10)], SCHEMA), path)
    total = lambda: {r.periodo: (r.movimientos, r.pasajeros) for r in period_summaries(read_summaries(spark, path)).collect()}
    store_summaries(spark.createDataFrame([flight(first, 99), flight(second, 20), flight(second, 30)], SCHEMA), path, [second])
    assert total()["mes"] == (3, 51)
    store_summaries(spark.createDataFrame([flight(first, 99)], SCHEMA), path, [second])  # all flights of the day withdrawn
    assert total() == {"mes": (1, 1), "trimestre": (1, 1), "anual": (1, 1)}
