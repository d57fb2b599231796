"""Table loads and full refreshes.

A load builds one warehouse table from its raw input and replaces the table
directory.  A full refresh runs, in one application and in order: land the sources
in the raw zone, rebuild the tables from what landed, register them in the catalog
and report how many rows each got.  Any failing step raises and fails the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.relational import small_side
from tablekit.plans.flights import (
    FLIGHT_COLUMNS,
    FLIGHT_SOURCE_HEADERS,
    airport_details,
    domestic_flights,
)
from tablekit.plans.rentals import LISTING_SOURCE_HEADERS, STATE_SOURCE_HEADERS, car_rentals
from tablekit.session import fresh_path, stored
from tablekit.sources.files import new_version, register_table, write_table
from tablekit.sources.landing import (
    AIRPORTS,
    LISTINGS,
    STATES,
    land_file,
    land_flight_extracts,
    read_landed_extracts,
    read_landed_file,
)

FLIGHTS_TABLE = "aeropuerto_tabla"
AIRPORTS_TABLE = "aeropuerto_detalles_tabla"
RENTALS_TABLE = "car_rental_analytics"

# Delivered airport list: its headers are the registry column names, fir and inhab included.
AIRPORT_SOURCE_HEADERS = {
    name: name
    for name in [
        "local", "oaci", "iata", "tipo", "denominacion", "coordenadas", "latitud", "longitud", "elev",
        "uom_elev", "ref", "distancia_ref", "direccion_ref", "condicion", "control", "region", "fir",
        "uso", "trafico", "sna", "concesionado", "provincia", "inhab",
    ]
}


def write_newest_first(df: DataFrame, key: str, table_path: str, name: str) -> int:
    """Write ``df`` sorted by ``key`` descending (NULLs last) and return the row count.

    The rows of each key are counted first, which reads little more than the key.  The counts
    tell which files a key's rows belong to, so that all files get equally many: a date with
    very many rows, or all rows without a date, are spread over several.
    """
    # One row per key; a calendar is short enough for one task.
    newer = Window.orderBy(F.col("_key").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")), "key-counts")
    rows = counts.agg(F.sum("_rows")).first()[0] or 1
    before = F.coalesce(F.sum("_rows").over(newer), F.lit(0))
    places = small_side(counts.withColumn("_before", before))
    files = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.col("_before") + F.pmod(F.xxhash64(*df.columns), F.col("_rows"))
    placed = df.join(places, F.col(key).eqNullSafe(F.col("_key")))
    dealt = placed.select(*df.columns, F.floor(place * files / rows).cast("int").alias("_file")).repartitionById(files, "_file")
    return write_table(dealt.select(*df.columns).sortWithinPartitions(F.col(key).desc_nulls_last()), table_path, name)


def load_domestic_flights(lines: DataFrame, table_path: str, deduplicate: bool = True) -> int:
    """Build the domestic-flights table (ordered by ``fecha`` descending) and replace it."""
    return write_newest_first(domestic_flights(lines, deduplicate=deduplicate), "fecha", table_path, FLIGHTS_TABLE)


def load_airport_details(registry: DataFrame, table_path: str) -> int:
    """Build the airport-details table and replace it."""
    return write_table(airport_details(registry), table_path, AIRPORTS_TABLE)


def load_car_rentals(listings: DataFrame, states: DataFrame, table_path: str) -> int:
    """Build the rental analytics table and replace it."""
    return write_table(car_rentals(listings, states), table_path, RENTALS_TABLE)


def _replace_months(rows: DataFrame, path: str) -> None:
    """Write flights by month; the files of months without rows in ``rows`` stay as they are."""
    months = rows.withColumn("mes", F.trunc("fecha", "month"))
    months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("mes").parquet(path)


def store_by_month(flights: DataFrame, path: str) -> None:
    """Write a new flights table stored by month of ``fecha``; it keeps each row's ``source_file``."""
    _replace_months(flights.select("source_file", *FLIGHT_COLUMNS), path)


def add_to_months(flights: DataFrame, path: str) -> None:
    """Add the flights of some files to a table stored by month.

    Only months that gain rows are rewritten.  Rows that the table already has from these
    files are replaced, so adding the same files again changes nothing.
    """
    added = stored(flights.select("source_file", *FLIGHT_COLUMNS), "months")
    month = F.trunc("fecha", "month")
    # As literals, the few touched months keep the scan from listing any other.
    months = [row["mes"] for row in added.select(month.alias("mes")).distinct().collect()]
    touched = F.col("mes").isin([m for m in months if m]) | (F.col("mes").isNull() if None in months else F.lit(False))
    table = added.sparkSession.read.schema(f"{_ddl(added)}, mes date").parquet(path)
    kept = table.where(touched).join(small_side(added.select("source_file").distinct()), "source_file", "left_anti")
    # Computed before the write, which replaces the files that it reads.
    _replace_months(stored(kept.drop("mes").unionByName(added), "months"), path)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def _counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def aviation_full_refresh(
    spark: SparkSession,
    lines: DataFrame,
    registry: DataFrame,
    raw_root: str,
    warehouse: str,
    database: str | None = None,
) -> DataFrame:
    """Land flight extracts and the airport list, rebuild both aviation tables from
    the landed copies, register them and return their row counts.

    Each run lands its sources in a folder of its own and reads only that, so nothing
    from an earlier run gets into the tables.  Both tables are written to new directories
    before either name is pointed there, so a run that fails leaves the old tables readable.
    """
    raw_root = fresh_path(raw_root, "refresh")
    land_flight_extracts(lines, raw_root, FLIGHT_SOURCE_HEADERS)
    land_file(registry, raw_root, AIRPORTS, AIRPORT_SOURCE_HEADERS, ";")

    landed_lines = read_landed_extracts(spark, raw_root, FLIGHT_SOURCE_HEADERS)
    landed_airports = read_landed_file(spark, raw_root, AIRPORTS, AIRPORT_SOURCE_HEADERS, ";")
    flights = domestic_flights(landed_lines, deduplicate=False)
    airports = airport_details(landed_airports)
    # Resolve both plans before anything is written, so a broken input fails the run
    # before either table is touched.
    resolved = (flights.schema, airports.schema)
    assert all(resolved)
    paths = {name: new_version(warehouse, name) for name in (FLIGHTS_TABLE, AIRPORTS_TABLE)}
    counts = {
        FLIGHTS_TABLE: write_newest_first(flights, "fecha", paths[FLIGHTS_TABLE], FLIGHTS_TABLE),
        AIRPORTS_TABLE: write_table(airports, paths[AIRPORTS_TABLE], AIRPORTS_TABLE),
    }
    for name, path in paths.items():
        register_table(spark, name, path, database)
    return _counts(spark, counts)


def car_rental_full_refresh(
    spark: SparkSession,
    listings: DataFrame,
    states: DataFrame,
    raw_root: str,
    warehouse: str,
    database: str | None = None,
) -> DataFrame:
    """Land listings and states, rebuild the rental table from the landed copies,
    register it and return its row count."""
    land_file(listings, raw_root, LISTINGS, LISTING_SOURCE_HEADERS, ",")
    land_file(states, raw_root, STATES, STATE_SOURCE_HEADERS, ";")
    landed_listings = read_landed_file(spark, raw_root, LISTINGS, LISTING_SOURCE_HEADERS, ",")
    landed_states = read_landed_file(spark, raw_root, STATES, STATE_SOURCE_HEADERS, ";")
    rentals = car_rentals(landed_listings, landed_states)
    path = new_version(warehouse, RENTALS_TABLE)
    count = write_table(rentals, path, RENTALS_TABLE)
    register_table(spark, RENTALS_TABLE, path, database)
    return _counts(spark, {RENTALS_TABLE: count})

