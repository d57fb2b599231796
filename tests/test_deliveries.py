"""Delivered text files: header binding, unusable files, corrections, daily loads.

All file contents are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from tablekit.plans.loads import add_to_months, store_by_month

HEADER = (
    "Fecha;Hora UTC;Clase de Vuelo (todos los vuelos);Clasificación Vuelo;Tipo de Movimiento;"
    "Aeropuerto;Origen / Destino;Aerolinea Nombre;Aeronave;Pasajeros"
)
# The same columns in another order, with a byte-order mark and one column more.
SWAPPED = (
    "\ufeffPasajeros;Observaciones;Fecha;Hora UTC;Clase de Vuelo (todos los vuelos);Clasificación Vuelo;"
    "Tipo de Movimiento;Aeropuerto;Origen / Destino;Aerolinea Nombre;Aeronave"
)
FIRST = "01/02/2022;10:00;Regular;Doméstico;Despegue;AAA;BBB;\"AIR; \"\"SUR\"\"\";X-1;12.7"
SECOND = "31/02/2022;11:00;Regular;DOMESTICO;Aterrizaje;BBB;;AIR ;X-1"
FIRST_ROW = (dt.date(2022, 2, 1), "10:00", "Regular", "Doméstico", "Despegue", "AAA", "BBB", 'AIR; "SUR"', "X-1", 12)
SECOND_ROW = (None, "11:00", "Regular", "DOMESTICO", "Aterrizaje", "BBB", None, "AIR ", "X-1", 0)
DELIVERIES = {
    ("a.csv", 1): [" ", HEADER, FIRST, "", SECOND, "02/02/2022;10:00;Regular;Internacional;Despegue;AAA;BBB;AIR;X-1;5"],
    ("a.csv", 3): [HEADER, SECOND, SECOND, "02/02/2022;10:00;Regular;Doméstico;Despegue;AAA;BBB;AIR;X-1;5"],
    ("b.csv", 1): ["Fecha;Pasajeros", "01/02/2022;5"],
    ("b.csv", 2): [SWAPPED, '12.7;;01/02/2022;10:00;Regular;Doméstico;Despegue;AAA;BBB;"AIR; ""SUR""";X-1'],
    ("c.csv", 2): ["", " "],
}
THIRD_ROW = (dt.date(2022, 2, 2), "10:00", "Regular", "Doméstico", "Despegue", "AAA", "BBB", "AIR", "X-1", 5)


def _landed(day: int) -> dt.datetime:
    return dt.datetime(2022, 3, day, 23, 59)


def _key(row):
    return [(v is None, str(v)) for v in row]


def _rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=_key)


@pytest.fixture
def lines(spark):
    rows = [(f, _landed(d), n, line) for (f, d), text in DELIVERIES.items() for n, line in enumerate(text, 1)]
    return spark.createDataFrame(rows, "source_file string, landed_at timestamp_ntz, source_line long, line string").repartition(5)


@pytest.fixture
def root(scratch):
    return os.path.join(scratch, f"deliveries-{uuid.uuid4().hex[:8]}")


def test_adding_files_rewrites_only_their_months(spark, root):
    schema = (
        "source_file string, fecha date, horaUTC string, clase_de_vuelo string, clasificacion_de_vuelo string, tipo_de_movimiento string,"
        " aeropuerto string, origen_destino string, aerolinea_nombre string, aeronave string, pasajeros int"
    )
    flight = lambda file, month: (file, month and dt.date(2022, month, 5), *FIRST_ROW[1:])
    store_by_month(spark.createDataFrame([flight("a", 1), flight("a", 2), flight("a", None)], schema), root)
    files = lambda month: sorted(os.listdir(os.path.join(root, f"mes=2022-{month:02d}-01")))
    january = files(1)
    new = spark.createDataFrame([flight("b", 2), flight("b", 3), flight("b", None)], schema)
    for _ in range(2):
        add_to_months(new, root)
        months = {r.mes and r.mes.month: r["count"] for r in spark.read.parquet(root).groupBy("mes").count().collect()}
        assert months == {1: 1, 2: 2, 3: 1, None: 2}
        assert files(1) == january
