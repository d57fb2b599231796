"""Source tables and warehouse locations shared by the jobs."""

from __future__ import annotations

import posixpath
import zlib

from pyspark.sql import DataFrame, SparkSession

from tablekit.session import fresh_path, warehouse_root
from tablekit.sources.files import read_table

FLIGHT_LINES = "flight_movements"
AIRPORT_REGISTRY = "airport_registry"
CAR_LISTINGS = "car_listings"
US_STATES = "us_states"


def flight_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, FLIGHT_LINES)


def airport_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, AIRPORT_REGISTRY)


def car_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CAR_LISTINGS)


def us_states(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, US_STATES)


def output_root(spark: SparkSession, root: str | None) -> str:
    """Folder for a job's tables, reports and raw zone: the given one, or a new one for this run.

    Runs that should replace each other's tables, such as a daily refresh, are given the
    same root.  All others get their own, so that jobs can run side by side and a returned
    table keeps its rows.
    """
    return root.rstrip("/") if root else fresh_path(posixpath.join(warehouse_root(spark), "runs"), "run")


def database_of(root: str) -> str:
    """Catalog database for the tables under a root."""
    return f"tablekit_{zlib.crc32(root.encode()):08x}"


def table_path(root: str, name: str) -> str:
    """Directory of a table."""
    return posixpath.join(root, name)


def report_path(root: str, name: str) -> str:
    """Directory of an exported report."""
    return posixpath.join(root, "reports", name)


def raw_root(root: str) -> str:
    """Root of the raw landing zone."""
    return posixpath.join(root, "raw")
