"""Revisions of monthly airline figures, on made-up deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from tablekit.plans.figure_revisions import monthly_figures, revisions, stored_changes
from tests.test_deliveries import HEADER


def line(day: str, airline: str, passengers: int) -> str:
    return f"{day};10:00;Regular;Doméstico;Despegue;AAA;BBB;{airline};X-1;{passengers}"


JANUARY = [line("05/01/2022", "SUR", 10), line("06/01/2022", "SUR", 20), line("07/01/2022", "", 5), line("xx", "SUR", 99)]
FEBRUARY = [line("05/02/2022", "SUR", 7), line("31/01/2022", "SUR", 1)]
DELIVERIES = {
    ("jan.csv", 1): JANUARY,
    ("feb.csv", 2): FEBRUARY,  # a new file alone revises nothing
    ("jan.csv", 3): JANUARY[::-1],  # nor do the same lines in another order
    ("jan.csv", 4): [JANUARY[0], line("06/01/2022", "SUR", 25), line("07/01/2022", "NORTE", 5)],
    ("feb.csv", 4): FEBRUARY[:1],
    ("mar.csv", 4): [line("30/01/2022", "SUR", 100)],
    ("feb.csv", 5): None,  # lacks columns, so the delivery before it still counts
    ("jan.csv", 6): [],
}


@pytest.fixture
def lines(spark):
    rows = []
    for (name, day), text in DELIVERIES.items():
        for n, content in enumerate(["Fecha;Pasajeros"] if text is None else [HEADER, *text], 1):
            rows.append((name, dt.datetime(2022, 4, day), n, content))
    return spark.createDataFrame(rows, "source_file string, landed_at timestamp_ntz, source_line long, line string").repartition(5)


def test_only_redeliveries_that_change_sums_are_revisions(lines):
    changes = stored_changes(lines)
    january, fourth, sixth = dt.date(2022, 1, 1), dt.datetime(2022, 4, 4), dt.datetime(2022, 4, 6)
    assert {tuple(r) for r in revisions(changes).collect()} == {
        (fourth, "SUR", january, 131, 135, 4, 3),
        (fourth, None, january, 5, 0, 1, 0),
        (fourth, "NORTE", january, 0, 5, 0, 1),
        (sixth, "SUR", january, 135, 100, 3, 1),
        (sixth, "NORTE", january, 5, 0, 1, 0),
    }
    assert {tuple(r) for r in monthly_figures(changes).collect()} == {("SUR", january, 100, 1), ("SUR", dt.date(2022, 2, 1), 7, 1)}
