"""Aviation tables: flight lines, the domestic-flights table and airport details.

Raw flight lines arrive as monthly extract files.  Each line carries the file it came
in (``source_file``), its line number (``source_line``) and when that delivery of the
file landed (``landed_at``).  A file may be delivered more than once; the tables
hold its first delivery, and quality views each line number once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import as_float, as_int_or_zero, as_string, parse_date
from tablekit.operators.contracts import Field, conform, output_names
from tablekit.operators.ranking import newest_first
from tablekit.operators.relational import keep_in, lookup, small_side

# Business columns of a flight line, in file order, with the header each has in the
# delivered ';'-separated extract.
FLIGHT_SOURCE_HEADERS = {
    "fecha": "Fecha",
    "hora_utc": "Hora UTC",
    "clase_vuelo": "Clase de Vuelo (todos los vuelos)",
    "clasificacion_vuelo": "Clasificación Vuelo",
    "tipo_movimiento": "Tipo de Movimiento",
    "aeropuerto": "Aeropuerto",
    "origen_destino": "Origen / Destino",
    "aerolinea_nombre": "Aerolinea Nombre",
    "aeronave": "Aeronave",
    "pasajeros": "Pasajeros",
    "calidad_dato": "Calidad dato",
}
FLIGHT_BUSINESS_COLUMNS = list(FLIGHT_SOURCE_HEADERS)
LINE_KEYS = ["source_file", "source_line"]

# The two spellings of "domestic" accepted after lower-casing (precomposed accent).
DOMESTIC_SPELLINGS = ["doméstico", "domestico"]
INTERNATIONAL_SPELLING = "internacional"

# Typed domestic-flights table (aeropuerto_tabla): raw column -> output column.
FLIGHT_CONTRACT = [
    Field("fecha", "fecha", parse_date),
    Field("hora_utc", "horaUTC", as_string),
    Field("clase_vuelo", "clase_de_vuelo", as_string),
    Field("clasificacion_vuelo", "clasificacion_de_vuelo", as_string),
    Field("tipo_movimiento", "tipo_de_movimiento", as_string),
    Field("aeropuerto", "aeropuerto", as_string),
    Field("origen_destino", "origen_destino", as_string),
    Field("aerolinea_nombre", "aerolinea_nombre", as_string),
    Field("aeronave", "aeronave", as_string),
    Field("pasajeros", "pasajeros", as_int_or_zero),
]
FLIGHT_COLUMNS = output_names(FLIGHT_CONTRACT)

# Typed airport-details table (aeropuerto_detalles_tabla); fir and inhab are not kept.
AIRPORT_CONTRACT = [
    Field("local", "aeropuerto"),
    Field("oaci", "oac"),
    Field("iata", "iata"),
    Field("tipo", "tipo"),
    Field("denominacion", "denominacion"),
    Field("coordenadas", "coordenadas"),
    Field("latitud", "latitud"),
    Field("longitud", "longitud"),
    Field("elev", "elev", as_float),
    Field("uom_elev", "uom_elev"),
    Field("ref", "ref"),
    Field("distancia_ref", "distancia_ref", as_float, default=0.0),
    Field("direccion_ref", "direccion_ref"),
    Field("condicion", "condicion"),
    Field("control", "control"),
    Field("region", "region"),
    Field("uso", "uso"),
    Field("trafico", "trafico"),
    Field("sna", "sna"),
    Field("concesionado", "concesionado"),
    Field("provincia", "provincia"),
]
AIRPORT_COLUMNS = output_names(AIRPORT_CONTRACT)


def is_domestic(col: str = "clasificacion_vuelo"):
    """Lower-cased, untrimmed classification is one of the two domestic spellings."""
    return F.lower(F.col(col)).isin(DOMESTIC_SPELLINGS)


# Largest number of redelivered files handled by name (the names travel inside every
# task's plan); beyond it the per-file summary is joined instead.
REDELIVERED_NAME_LIMIT = 10_000


def redelivered_files(lines: DataFrame, limit: int = REDELIVERED_NAME_LIMIT) -> list[str] | None:
    """Names of files delivered more than once, or ``None`` when there are more than ``limit``.

    One aggregate over two narrow columns; partial results are combined per task,
    so only one row per file and task crosses the network.
    """
    per_file = lines.groupBy("source_file").agg(F.min("landed_at").alias("_a"), F.max("landed_at").alias("_b"))
    names = per_file.where(F.col("_a") != F.col("_b")).select("source_file").limit(limit + 1).collect()
    return None if len(names) > limit else sorted(r[0] for r in names)


def _first_delivery(lines: DataFrame) -> DataFrame:
    first = Window.partitionBy(*LINE_KEYS).orderBy(F.col("landed_at").asc())
    return lines.withColumn("_pick", F.row_number().over(first)).where(F.col("_pick") == 1).drop("_pick")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each (source_file, source_line) once, taken from the file's first delivery.

    Files delivered once pass through untouched in a single scan.  Only lines of
    redelivered files are shuffled to pick first deliveries, and they are read with
    a ``source_file IN (...)`` filter that the Parquet reader uses to skip row groups.
    With very many redelivered files, the per-file summary is joined instead (broadcast
    after a size check).
    """
    names = redelivered_files(lines)
    if names is not None:
        if not names:
            return lines
        once = lines.where(~F.col("source_file").isin(names))
        again = _first_delivery(lines.where(F.col("source_file").isin(names)))
        return once.unionByName(again)
    deliveries = lines.groupBy("source_file").agg(
        F.min("landed_at").alias("_first_landed"), F.max("landed_at").alias("_last_landed")
    )
    tagged = lines.join(small_side(deliveries), "source_file")
    once = tagged.where(F.col("_first_landed") == F.col("_last_landed"))
    again = _first_delivery(tagged.where(F.col("_first_landed") != F.col("_last_landed")))
    return once.unionByName(again).drop("_first_landed", "_last_landed")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of each file's first delivery; what only a later delivery holds is left out.

    The lines are read in one pass and not shuffled: one row per file tells which landed first.
    """
    first = lines.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    return lines.join(small_side(first), ["source_file", "landed_at"], "left_semi").select(*lines.columns)


def domestic_rows(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Domestic lines in table form, keeping extra columns such as ``landed_at``."""
    return conform(keep_in(lines, "clasificacion_vuelo", DOMESTIC_SPELLINGS), FLIGHT_CONTRACT, carry=carry)


def domestic_flights(lines: DataFrame, ordered: bool = False, deduplicate: bool = True) -> DataFrame:
    """The typed domestic-flights table from raw flight lines.

    ``deduplicate=False`` is for inputs that hold one delivery of each extract.  ``ordered=True`` sorts by ``fecha`` descending, NULLs last, as
    the written table is; reports do not need that global sort.
    """
    source = first_deliveries(lines) if deduplicate else lines
    flights = domestic_rows(source)
    return newest_first(flights, "fecha") if ordered else flights


def airport_details(registry: DataFrame) -> DataFrame:
    """The typed airport-details table: every registry row, 21 columns."""
    return conform(registry, AIRPORT_CONTRACT)


def flights_with_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Flight rows with oac, denominacion, region, trafico and provincia of their airport.

    Exact, case-sensitive match on the code; a code listed twice doubles its flights,
    and unmatched or NULL codes keep the flight once with NULL attributes.
    """
    attrs = airports.select(
        F.col("aeropuerto").alias("_code"), "oac", "denominacion", "region", "trafico", "provincia"
    )
    joined = lookup(flights, attrs, "aeropuerto", "_code")
    return joined.select(*FLIGHT_COLUMNS, "oac", "denominacion", "region", "trafico", "provincia")
