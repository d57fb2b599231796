"""Jobs over delivered text files.

Each reads the lines of a table of the source folder or, with ``delivered``, the text files
of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.jobs import common
from tablekit.plans import deliveries as plan
from tablekit.plans import figure_revisions, rental_publication, transfers
from tablekit.plans.flight_pairs import pair_reports
from tablekit.plans.passenger_forecast import forecast_passengers
from tablekit.sources.deliveries import LINE_COLUMNS, one_per_file, read_delivered_files
from tablekit.sources.files import new_version, read_table, register_table, write_table

EXTRACT_LINES = "extract_lines"
LISTING_LINES = "listing_lines"


def _lines(spark: SparkSession, source_dir: str, table: str, delivered: str | None) -> DataFrame:
    lines = read_delivered_files(spark, delivered) if delivered else read_table(spark, source_dir, table)
    return lines.select(*LINE_COLUMNS)


def delivered_extracts_load(
    spark: SparkSession, source_dir: str, root: str | None = None, delivered: str | None = None
) -> DataFrame:
    """Replace the flights table by the first usable delivery of every extract; return it."""
    lines = _lines(spark, source_dir, EXTRACT_LINES, delivered)
    return spark.read.parquet(plan.load_delivered_extracts(lines, common.output_root(spark, root)))


def delivered_listings_load(
    spark: SparkSession, source_dir: str, root: str | None = None, delivered: str | None = None
) -> DataFrame:
    """Replace the rental table by the latest usable delivery of every listing export; return it."""
    lines = _lines(spark, source_dir, LISTING_LINES, delivered)
    states = common.us_states(spark, source_dir)
    return spark.read.parquet(plan.load_delivered_listings(lines, states, common.output_root(spark, root)))


def flight_corrections(
    spark: SparkSession, source_dir: str, root: str | None = None, delivered: str | None = None
) -> DataFrame:
    """Bring the flights table to the latest deliveries; return what each redelivery changed."""
    lines = _lines(spark, source_dir, EXTRACT_LINES, delivered)
    return plan.load_corrected_flights(lines, common.output_root(spark, root))


def scheduled_extract_loads(
    spark: SparkSession, source_dir: str, root: str | None = None, delivered: str | None = None
) -> DataFrame:
    """Load extracts that landed before today and are not in the flights table yet; return the ledger.

    Meant to run daily with a fixed ``root``, which keeps the table and its progress.
    """
    lines = _lines(spark, source_dir, EXTRACT_LINES, delivered)
    return plan.load_new_extracts(lines, common.output_root(spark, root))


def reconstructed_flights(spark: SparkSession, source_dir: str, delivered: str | None = None) -> DataFrame:
    """Whole flights from the take-off and landing reports of the delivered extracts."""
    lines = _lines(spark, source_dir, EXTRACT_LINES, delivered)
    return pair_reports(plan.delivered_flights(lines, one_per_file(plan.extract_deliveries(lines))))


def origin_destination_table(spark: SparkSession, source_dir: str, delivered: str | None = None) -> DataFrame:
    """Monthly flights and passengers from each origin to each destination, with totals."""
    return transfers.origin_destination_table(reconstructed_flights(spark, source_dir, delivered))


def airline_passenger_forecast(
    spark: SparkSession, source_dir: str, root: str | None = None, delivered: str | None = None
) -> DataFrame:
    """Each airline's expected passengers for the next three months and, as a check, the last three."""
    lines = _lines(spark, source_dir, EXTRACT_LINES, delivered)
    flights = plan.delivered_flights(lines, one_per_file(plan.extract_deliveries(lines)))
    return forecast_passengers(flights, common.output_root(spark, root))


def published_figure_revisions(
    spark: SparkSession, source_dir: str, root: str | None = None, delivered: str | None = None
) -> DataFrame:
    """Bring the table of monthly airline figures up to date; return what redeliveries changed in it."""
    root = common.output_root(spark, root)
    changes = figure_revisions.stored_changes(_lines(spark, source_dir, EXTRACT_LINES, delivered))
    path = new_version(root, figure_revisions.FIGURES_TABLE)
    write_table(figure_revisions.monthly_figures(changes), path, figure_revisions.FIGURES_TABLE)
    register_table(spark, figure_revisions.FIGURES_TABLE, path, common.database_of(root))
    return figure_revisions.revisions(changes)


def rental_table_publication(
    spark: SparkSession, source_dir: str, root: str | None = None, delivered: str | None = None
) -> DataFrame:
    """Publish the rental table of the last successful midnight run; return all runs.

    Meant to run daily with a fixed ``root``, under which readers find the table by name.
    """
    root = common.output_root(spark, root)
    lines = _lines(spark, source_dir, LISTING_LINES, delivered)
    return rental_publication.publish_rentals(lines, common.us_states(spark, source_dir), root, common.database_of(root))
