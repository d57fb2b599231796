"""Column converters on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tablekit.functions import (
    as_float,
    as_int,
    as_int_or_zero,
    hour_of_day,
    name_key,
    parse_date,
    round_to_int,
)


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_passenger_text_reads_truncated_or_zero(spark):
    # Made-up passenger texts covering every reading rule.
    values = ["12", "12.7", "-3.9", " 42 ", "\t7\n", "1e3", "2.5E1", "x", "s/d", "", None, "NaN", "Infinity",
              "12d", "1,5", "3000000000", "2147483647.9", "-2147483648.5", "-2147483649", ".5", "5."]
    got = _one_column(spark, values, as_int_or_zero)
    assert got == [12, 12, -3, 42, 7, 1000, 25, 0, 0, 0, 0, 0, 0, 0, 0, 0, 2147483647, -2147483648, 0, 0, 5]


def test_as_int_keeps_null_for_unreadable(spark):
    assert _one_column(spark, ["7", "x", None], as_int) == [7, None, None]


def test_day_month_year_dates(spark):
    values = ["01/02/2021", "1/2/2021", "31/02/2022", "2022-06-01", "29/02/2024", "29/02/2023", "s/d", None,
              "01/13/2021", " 01/02/2021"]
    got = _one_column(spark, values, parse_date)
    assert got == [dt.date(2021, 2, 1), None, None, None, dt.date(2024, 2, 29), None, None, None, None, None]


def test_rounding_half_away_from_zero(spark):
    values = ["4.5", "4.49", "2.5", "5", "5.0", "", "n/a", None, "1.25"]
    assert _one_column(spark, values, round_to_int) == [5, 4, 3, 5, 5, None, None, None, 1]


def test_float_text_with_comma_or_marker_is_null(spark):
    got = _one_column(spark, ["5.5", "0,7", "n/d", None, "-12"], as_float)
    assert got == [5.5, None, None, None, -12.0]


def test_hour_of_day(spark):
    values = ["00:02", "23:59", "24:00", "7:05", "12:60", None, "12:30:00"]
    assert _one_column(spark, values, hour_of_day) == [0, 23, None, None, None, None, None]


def test_name_key_ignores_case_accents_punctuation_and_spacing(spark):
    values = ["L.A.D.E.", "lade", "Líneas Sur", "LINEAS  SUR", "éxito", "ÉXITO S.A.", None]
    got = _one_column(spark, values, name_key)
    assert got == ["LADE", "LADE", "LINEASSUR", "LINEASSUR", "EXITO", "EXITOSA", None]
