"""Every exactly-defined query equals its reference SQL run in DuckDB.

Runs on sf0.01 and on the small table copy with NULLs, repeated rows and repeated
keys.  Rows are compared as multisets (floating values to 6 decimals); the ranked
reports are also compared in order.
"""

from __future__ import annotations

import os

import pytest

from tablekit.jobs import aviation, loads, rentals
from tablekit.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows, duck

JOBS = {
    "domestic_flights_load": aviation.domestic_flights_load,
    "airport_details_load": aviation.airport_details_load,
    "flights_with_airports": aviation.flights_with_airports_job,
    "top_airlines_by_passengers": aviation.top_airlines_by_passengers,
    "top_aircraft_by_flights": aviation.top_aircraft_by_flights,
    "catalog_top_airlines": aviation.catalog_top_airlines,
    "top_airports_by_passengers": aviation.top_airports_by_passengers,
    "passengers_by_province": aviation.passengers_by_province,
    "movements_by_class_and_type": aviation.movements_by_class_and_type,
    "airline_monthly_passengers": aviation.airline_monthly_passengers,
    "airline_market_share_by_month": aviation.airline_market_share_by_month,
    "airline_rank_by_month": aviation.airline_rank_by_month,
    "month_over_month_airline_growth": aviation.month_over_month_airline_growth,
    "daily_passengers_by_airport": aviation.daily_passengers_by_airport,
    "rolling_7day_airport_passengers": aviation.rolling_7day_airport_passengers,
    "weekday_passengers": aviation.weekday_passengers,
    "busiest_hours": aviation.busiest_hours,
    "airline_fleet_mix": aviation.airline_fleet_mix,
    "airline_name_variants": aviation.airline_name_variants,
    "route_passengers": aviation.route_passengers,
    "route_passenger_km": aviation.route_passenger_km,
    "route_month_over_month": aviation.route_month_over_month,
    "airline_route_share": aviation.airline_route_share,
    "airport_registry_duplicates": aviation.airport_registry_duplicates,
    "airports_by_province_and_type": aviation.airports_by_province_and_type,
    "flight_quality_report": aviation.flight_quality_report,
    "flight_bad_rows_quarantine": aviation.flight_bad_rows_quarantine,
    "copied_flight_lines": aviation.copied_flight_lines,
    "redelivered_extracts": aviation.redelivered_extracts,
    "late_flight_rows": aviation.late_flight_rows,
    "unmatched_airport_codes": aviation.unmatched_airport_codes,
    "airport_pair_balance": aviation.airport_pair_balance,
    "monthly_partition_refresh": aviation.monthly_partition_refresh,
    "domestic_share_by_airport": aviation.domestic_share_by_airport,
    "international_movements_by_foreign_end": aviation.international_movements_by_foreign_end,
    "car_rentals_load": rentals.car_rentals_load,
    "bottom_states_by_rentals": rentals.bottom_states_by_rentals,
    "top_models_by_rentals": rentals.top_models_by_rentals,
    "rentals_by_fuel_type": rentals.rentals_by_fuel_type,
    "rate_and_rating_by_make": rentals.rate_and_rating_by_make,
    "owner_fleet_sizes": rentals.owner_fleet_sizes,
    "top_cities_by_trips": rentals.top_cities_by_trips,
    "listings_unmatched_state": rentals.listings_unmatched_state,
    "rental_exclusion_counts": rentals.rental_exclusion_counts,
    "revenue_proxy_by_state": rentals.revenue_proxy_by_state,
    "vehicle_age_profile": rentals.vehicle_age_profile,
    "rate_outliers_by_make": rentals.rate_outliers_by_make,
    "model_share_within_make": rentals.model_share_within_make,
    "state_trips_per_listing_rank": rentals.state_trips_per_listing_rank,
    "duplicate_listing_rows": rentals.duplicate_listing_rows,
    "host_concentration_by_state": rentals.host_concentration_by_state,
    "raw_landing": loads.raw_landing,
    "aviation_full_refresh": loads.aviation_refresh,
    "car_rental_full_refresh": loads.car_rental_refresh,
}

RANKED = {
    "top_airlines_by_passengers",
    "catalog_top_airlines",
    "top_aircraft_by_flights",
    "top_airports_by_passengers",
    "bottom_states_by_rentals",
    "top_models_by_rentals",
    "owner_fleet_sizes",
    "top_cities_by_trips",
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    source = os.path.join(data_root, folder)
    df = JOBS[name](spark, source)
    cols, expected = duck(source, REFERENCE_SQL[name])
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    assert_same_rows(got, expected, ordered=name in RANKED)
