"""Aviation jobs over the flight lines and the airport registry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.jobs import common
from tablekit.operators.relational import small_side
from tablekit.plans import aviation_reports as reports
from tablekit.plans import flight_quality as quality
from tablekit.plans import flight_pairs, near_spellings, network, period_summaries, traffic_breaks, transfers
from tablekit.plans.flights import airport_details, domestic_flights, domestic_rows, first_deliveries, flights_with_airports
from tablekit.plans.loads import (
    AIRPORTS_TABLE,
    FLIGHTS_TABLE,
    add_to_months,
    load_airport_details,
    load_domestic_flights,
    store_by_month,
)
from tablekit.session import stored
from tablekit.sources.files import export_report, new_version, register_table, run_sql, write_table

QUARANTINE_TABLE = "vuelos_cuarentena"


def _flights(spark: SparkSession, source_dir: str) -> DataFrame:
    return domestic_flights(common.flight_lines(spark, source_dir))


def _airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return airport_details(common.airport_registry(spark, source_dir))


def _monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_monthly_passengers(_flights(spark, source_dir))


def domestic_flights_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the domestic-flights table and put it in the place of the old one; return the new table."""
    root = common.output_root(spark, root)
    path = new_version(root, FLIGHTS_TABLE)
    load_domestic_flights(common.flight_lines(spark, source_dir), path)
    return spark.table(register_table(spark, FLIGHTS_TABLE, path, common.database_of(root)))


def _loaded_flights(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """The domestic-flights table under ``root`` as last loaded; it is loaded if there is none yet."""
    name = f"{common.database_of(root)}.{FLIGHTS_TABLE}"
    return spark.table(name) if spark.catalog.tableExists(name) else domestic_flights_load(spark, source_dir, root)


def airport_details_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the airport-details table and put it in the place of the old one; return the new table."""
    root = common.output_root(spark, root)
    path = new_version(root, AIRPORTS_TABLE)
    load_airport_details(common.airport_registry(spark, source_dir), path)
    return spark.table(register_table(spark, AIRPORTS_TABLE, path, common.database_of(root)))


def top_airlines_by_passengers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rank airlines by passengers in the loaded flights table and export the ranking."""
    root = common.output_root(spark, root)
    ranked = reports.top_airlines_by_passengers(_loaded_flights(spark, source_dir, root))
    return export_report(ranked, common.report_path(root, "top_airlines_by_passengers"))


def top_aircraft_by_flights(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rank aircraft types by movements in the loaded flights table and export the ranking."""
    root = common.output_root(spark, root)
    ranked = reports.top_aircraft_by_flights(_loaded_flights(spark, source_dir, root))
    return export_report(ranked, common.report_path(root, "top_aircraft_by_flights"))


def top_airports_by_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_airports_by_passengers(_flights(spark, source_dir))


def flights_with_airports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flights_with_airports(_flights(spark, source_dir), _airports(spark, source_dir))


def passengers_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.passengers_by_province(_flights(spark, source_dir), _airports(spark, source_dir))


def movements_by_class_and_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.movements_by_class_and_type(_flights(spark, source_dir))


def airline_monthly_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _monthly(spark, source_dir)


def airline_market_share_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_market_share_by_month(_monthly(spark, source_dir))


def airline_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_rank_by_month(_monthly(spark, source_dir))


def month_over_month_airline_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_over_month_airline_growth(_monthly(spark, source_dir))


def daily_passengers_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_passengers_by_airport(_flights(spark, source_dir))


def rolling_7day_airport_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    daily = reports.daily_passengers_by_airport(_flights(spark, source_dir))
    return reports.rolling_7day_airport_passengers(daily)


def weekday_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_passengers(_flights(spark, source_dir))


def busiest_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.busiest_hours(_flights(spark, source_dir))


def airline_fleet_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_fleet_mix(_flights(spark, source_dir))


def airline_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_name_variants(_flights(spark, source_dir))


def route_passengers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.route_passengers(_flights(spark, source_dir))


def route_passenger_km(spark: SparkSession, source_dir: str) -> DataFrame:
    routes = reports.route_passengers(_flights(spark, source_dir))
    return reports.route_passenger_km(routes, common.airport_registry(spark, source_dir))


def approx_distinct_routes_per_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_routes_per_airline(_flights(spark, source_dir))


def approx_passenger_quantiles_by_airline(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_passenger_quantiles_by_airline(_flights(spark, source_dir))


def approx_heavy_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_heavy_aircraft(_flights(spark, source_dir))


def airport_registry_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airport_registry_duplicates(common.airport_registry(spark, source_dir))


def airports_by_province_and_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airports_by_province_and_type(_airports(spark, source_dir))


def flight_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.flight_quality_report(common.flight_lines(spark, source_dir))


def flight_bad_rows_quarantine(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write unreadable domestic lines to the quarantine table; return that table."""
    root = common.output_root(spark, root)
    path = common.table_path(root, QUARANTINE_TABLE)
    write_table(quality.flight_bad_rows(common.flight_lines(spark, source_dir)), path, QUARANTINE_TABLE)
    return spark.read.parquet(path)


def copied_flight_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.copied_flight_lines(common.flight_lines(spark, source_dir))


def redelivered_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.redelivered_extracts(common.flight_lines(spark, source_dir))


def late_flight_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_flight_rows(common.flight_lines(spark, source_dir))


def unmatched_airport_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = common.flight_lines(spark, source_dir)
    return quality.unmatched_airport_codes(lines, common.airport_registry(spark, source_dir))


def domestic_share_by_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.domestic_share_by_airport(common.flight_lines(spark, source_dir))


def international_movements_by_foreign_end(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.international_movements_by_foreign_end(common.flight_lines(spark, source_dir))


def airport_route_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.airport_route_components(reports.route_passengers(_flights(spark, source_dir)))


def airport_hub_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.airport_hub_rank(reports.route_passengers(_flights(spark, source_dir)))


def airport_hop_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.airport_hop_distance(_flights(spark, source_dir))


# The airline ranking written as SQL, the way a SQL client of the warehouse asks it.
CATALOG_TOP_AIRLINES_SQL = """
SELECT aerolinea_nombre AS nombre_aerolinea, SUM(pasajeros) AS cantidad_pasajeros
FROM {flights}
GROUP BY aerolinea_nombre
ORDER BY cantidad_pasajeros DESC, aerolinea_nombre ASC NULLS LAST
LIMIT 10
"""


def catalog_top_airlines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rank airlines with SQL over the flights table of the catalog."""
    return run_sql(spark, CATALOG_TOP_AIRLINES_SQL, flights=_loaded_flights(spark, source_dir, common.output_root(spark, root)))


def route_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.route_month_over_month(_flights(spark, source_dir))


def airline_route_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.airline_route_share(_flights(spark, source_dir))


def airport_pair_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return flight_pairs.airport_pair_balance(_flights(spark, source_dir))


def monthly_partition_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Add the extracts that landed on the latest day to a flights table stored by month.

    Returns the rows of each month and how many of them are new.  The table is built from
    all other extracts first.
    """
    path = common.table_path(common.output_root(spark, root), f"{FLIGHTS_TABLE}_por_mes")
    lines = common.flight_lines(spark, source_dir)
    first_landed = lines.groupBy("source_file").agg(F.to_date(F.min("landed_at")).alias("day"))
    newest = small_side(first_landed.where(F.col("day") == F.lit(first_landed.agg(F.max("day")).first()[0])).select("source_file"))
    flights = domestic_rows(first_deliveries(lines), carry=("source_file",))
    store_by_month(flights.join(newest, "source_file", "left_anti"), path)
    add_to_months(flights.join(newest, "source_file", "left_semi"), path)
    is_new = F.col("new").isNotNull()
    table = spark.read.parquet(path).join(newest.withColumn("new", F.lit(True)), "source_file", "left")
    return table.groupBy("mes").agg(F.count(F.lit(1)).alias("filas"), F.count_if(is_new).alias("filas_nuevas"))


def airline_period_summaries(spark: SparkSession, source_dir: str, root: str | None = None, days: Sequence[date] | None = None) -> DataFrame:
    """Traffic of each airline by month, quarter and year, from summaries kept per day.

    With a fixed ``root``, ``days`` names the days to refresh; all others stay as stored.
    """
    path = common.table_path(common.output_root(spark, root), "resumen_diario")
    period_summaries.store_summaries(_flights(spark, source_dir), path, days)
    return period_summaries.period_summaries(period_summaries.read_summaries(spark, path))


def near_spelling_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airline names and aircraft codes one character apart, for a person to confirm."""
    return near_spellings.near_spellings(stored(near_spellings.counted_keys(_flights(spark, source_dir)), "near-spellings"))


def airport_traffic_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stretches of days on which each airport kept its level of passengers."""
    return traffic_breaks.airport_traffic_breaks(reports.daily_passengers_by_airport(_flights(spark, source_dir)))


def airport_transfer_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each airport would be a place to change planes on routes with the fewest hops."""
    return transfers.transfer_importance(reports.route_passengers(_flights(spark, source_dir)))
