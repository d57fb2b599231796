"""Monthly forecasts on made-up flights."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from tablekit.plans.passenger_forecast import ERROR, MODEL, forecast_passengers

SCHEMA = "fecha date, aerolinea_nombre string, pasajeros int"


def test_steady_airlines_keep_their_level(spark, scratch):
    """One airline always carries 10, one (without a name) swings around 20, one is new, one has ended."""
    months = [dt.date(2021 + m // 12, m % 12 + 1, 15) for m in range(24)]
    rows = [(day, "STEADY", 5) for day in months for _ in range(2)]
    rows += [(day, None, 10 if i % 2 else 30) for i, day in enumerate(months)]
    rows += [(months[-1], "NEW", 7), (months[0], "ENDED", 9), (None, "UNDATED", 4), (months[3], "STEADY", None)]
    root = os.path.join(scratch, uuid.uuid4().hex)
    got = {(r["aerolinea_nombre"], r["mes"]): r for r in forecast_passengers(spark.createDataFrame(rows, SCHEMA), root).collect()}

    window = [dt.date(2022, 10, 1), dt.date(2022, 11, 1), dt.date(2022, 12, 1), dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1)]
    assert set(got) == {(name, month) for name in ("STEADY", None, "ENDED") for month in window}
    assert [got["STEADY", month]["pasajeros"] for month in window] == [10, 10, 10, None, None, None]
    assert [got["ENDED", month]["pasajeros"] for month in window] == [0, 0, 0, None, None, None]
    assert all(got["STEADY", month]["pronostico"] == pytest.approx(10) for month in window)
    assert all(15 < got[None, month]["pronostico"] < 25 for month in window)
    assert all(0 <= got["ENDED", month]["pronostico"] < 1 for month in window)
    assert spark.read.parquet(os.path.join(root, MODEL)).count() == 6
    error = spark.read.parquet(os.path.join(root, ERROR)).first()
    assert error["error"] <= error["error_repeated_month"] + 15


def test_short_histories(spark, scratch):
    one_month = spark.createDataFrame([(dt.date(2022, 5, 1), "A", 3)], SCHEMA)
    assert forecast_passengers(one_month, os.path.join(scratch, uuid.uuid4().hex)).count() == 0
    assert forecast_passengers(one_month.where("false"), os.path.join(scratch, uuid.uuid4().hex)).count() == 0
