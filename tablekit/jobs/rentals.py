"""Car-rental jobs over the vehicle listings and the US state list."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tablekit.jobs import common
from tablekit.plans import comparable_listings, listing_places, modeling, rate_estimates
from tablekit.plans import rentals as plan
from tablekit.plans.loads import RENTALS_TABLE, load_car_rentals
from tablekit.sources.files import export_report, new_version, read_delimited, register_table, write_table
from tablekit.sources.landing import LISTINGS, land_file


def _rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.car_rentals(common.car_listings(spark, source_dir), common.us_states(spark, source_dir))


def car_rentals_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Build the rental analytics table and put it in the place of the old one; return the new table."""
    root = common.output_root(spark, root)
    path = new_version(root, RENTALS_TABLE)
    load_car_rentals(common.car_listings(spark, source_dir), common.us_states(spark, source_dir), path)
    return spark.table(register_table(spark, RENTALS_TABLE, path, common.database_of(root)))


def _loaded_rentals(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """The rental table under ``root`` as last loaded; it is loaded if there is none yet."""
    name = f"{common.database_of(root)}.{RENTALS_TABLE}"
    return spark.table(name) if spark.catalog.tableExists(name) else car_rentals_load(spark, source_dir, root)


def bottom_states_by_rentals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rank the five states with the fewest trips in the loaded rental table and export them."""
    root = common.output_root(spark, root)
    ranked = plan.bottom_states_by_rentals(_loaded_rentals(spark, source_dir, root))
    return export_report(ranked, common.report_path(root, "bottom_states_by_rentals"))


def top_models_by_rentals(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rank (model, make) pairs by trips in the loaded rental table and export the ranking."""
    root = common.output_root(spark, root)
    ranked = plan.top_models_by_rentals(_loaded_rentals(spark, source_dir, root))
    return export_report(ranked, common.report_path(root, "top_models_by_rentals"))


def rentals_by_fuel_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.rentals_by_fuel_type(_rentals(spark, source_dir))


def rate_and_rating_by_make(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.rate_and_rating_by_make(_rentals(spark, source_dir))


def owner_fleet_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.owner_fleet_sizes(common.car_listings(spark, source_dir))


def top_cities_by_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.top_cities_by_trips(_rentals(spark, source_dir))


def listings_unmatched_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.listings_unmatched_state(common.car_listings(spark, source_dir), common.us_states(spark, source_dir))


def rental_exclusion_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.rental_exclusion_counts(common.car_listings(spark, source_dir), common.us_states(spark, source_dir))


def revenue_proxy_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.revenue_proxy_by_state(_rentals(spark, source_dir))


def vehicle_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.vehicle_age_profile(_rentals(spark, source_dir))


def rate_outliers_by_make(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.rate_outliers_by_make(_rentals(spark, source_dir))


def model_share_within_make(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.model_share_within_make(_rentals(spark, source_dir))


def state_trips_per_listing_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.state_trips_per_listing_rank(_rentals(spark, source_dir))


def duplicate_listing_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.duplicate_listing_rows(common.car_listings(spark, source_dir))


def approx_rate_percentiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.approx_rate_percentiles_by_state(_rentals(spark, source_dir))


def approx_distinct_owners_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.approx_distinct_owners_by_state(common.car_listings(spark, source_dir))


def train_and_score(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Fit the daily-rate model on the rental table, keep it and its coefficients."""
    root = common.output_root(spark, root)
    return modeling.train_rate_model(
        _rentals(spark, source_dir),
        common.table_path(root, "rate_model"),
        common.table_path(root, "rate_model_coefficients"),
    )


def typed_listing_scan(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land the listing export, then read it back letting the reader infer column types."""
    root = common.output_root(spark, root)
    raw = common.raw_root(root)
    land_file(common.car_listings(spark, source_dir), raw, LISTINGS, plan.LISTING_SOURCE_HEADERS, ",")
    return read_delimited(spark, posixpath.join(raw, LISTINGS), sep=",", infer=True, multiLine=True)


def host_concentration_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return plan.host_concentration_by_state(_rentals(spark, source_dir))


def listing_location_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings by the state they name and the state whose shape they lie in."""
    return listing_places.listing_location_check(common.car_listings(spark, source_dir), common.us_states(spark, source_dir))


def comparable_listing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vehicle's daily rate beside that of the nearest similar vehicles of other hosts."""
    return comparable_listings.comparable_listing_rates(common.car_listings(spark, source_dir))


def listing_rate_estimates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Fit the model of fair daily rates, keep its table for scoring new listings, and judge every listing."""
    listings = common.car_listings(spark, source_dir)
    path = common.table_path(common.output_root(spark, root), rate_estimates.MODEL_TABLE)
    write_table(rate_estimates.fit_rate_factors(listings), path, rate_estimates.MODEL_TABLE)
    return rate_estimates.estimate_rates(listings, spark.read.parquet(path))
