"""Full refreshes and raw landing as jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.jobs import common
from tablekit.plans.flights import FLIGHT_SOURCE_HEADERS
from tablekit.plans.loads import (
    AIRPORT_SOURCE_HEADERS,
    aviation_full_refresh,
    car_rental_full_refresh,
)
from tablekit.plans.rentals import LISTING_SOURCE_HEADERS, STATE_SOURCE_HEADERS
from tablekit.sources.landing import AIRPORTS, LISTINGS, STATES, land_file, land_flight_extracts


def aviation_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the aviation sources, rebuild and register both tables; return row counts."""
    root = common.output_root(spark, root)
    return aviation_full_refresh(
        spark,
        common.flight_lines(spark, source_dir),
        common.airport_registry(spark, source_dir),
        common.raw_root(root),
        root,
        common.database_of(root),
    )


def car_rental_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land listings and states, rebuild and register the rental table; return its row count."""
    root = common.output_root(spark, root)
    return car_rental_full_refresh(
        spark,
        common.car_listings(spark, source_dir),
        common.us_states(spark, source_dir),
        common.raw_root(root),
        root,
        common.database_of(root),
    )


def raw_landing(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land all four sources unchanged in the raw zone; return the flight-extract manifest."""
    root = common.output_root(spark, root)
    raw = common.raw_root(root)
    land_file(common.airport_registry(spark, source_dir), raw, AIRPORTS, AIRPORT_SOURCE_HEADERS, ";")
    land_file(common.car_listings(spark, source_dir), raw, LISTINGS, LISTING_SOURCE_HEADERS, ",")
    land_file(common.us_states(spark, source_dir), raw, STATES, STATE_SOURCE_HEADERS, ";")
    return land_flight_extracts(common.flight_lines(spark, source_dir), raw, FLIGHT_SOURCE_HEADERS)
