"""Car-rental table (car_rental_analytics) and its reports.

Listings are joined to the US state list on the exact postal code.  A listing is
kept only when its rounded rating exists and its state name exists and is not
'Texas'; because the comparison with 'Texas' is NULL for unmatched codes, the left
join behaves as an inner join, exactly as the filter reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import as_int, as_string, round_to_int
from tablekit.operators.contracts import Field, align, conform
from tablekit.operators.ranking import bottom_k, rank_desc, top_k
from tablekit.operators.relational import keep, lookup, small_side
from tablekit.operators.sketches import approx_distinct, approx_quantiles

EXCLUDED_STATE = "Texas"

# Listing columns as exported (dotted headers in the delivered file, underscores in
# the landed table) -> rental table column.
LISTING_SOURCE_HEADERS = {
    "fueltype": "fuelType",
    "rating": "rating",
    "rentertripstaken": "renterTripsTaken",
    "reviewcount": "reviewCount",
    "location_city": "location.city",
    "location_country": "location.country",
    "location_latitude": "location.latitude",
    "location_longitude": "location.longitude",
    "location_state": "location.state",
    "owner_id": "owner.id",
    "rate_daily": "rate.daily",
    "vehicle_make": "vehicle.make",
    "vehicle_model": "vehicle.model",
    "vehicle_type": "vehicle.type",
    "vehicle_year": "vehicle.year",
    "airportcity": "airportcity",
}
LISTING_COLUMNS = list(LISTING_SOURCE_HEADERS)

STATE_SOURCE_HEADERS = {
    "usps_state_abbreviation": "United States Postal Service state abbreviation",
    "official_name_state": "Official Name State",
    "fips_state_code": "fips_state_code",
    "state_type": "state_type",
    "year": "year",
    "geo_point_2d": "geo_point_2d",
    "geo_shape": "geo_shape",
}

LISTING_CONTRACT = [
    Field("fueltype", "fueltype", as_string),
    Field("rating", "rating", round_to_int),
    Field("rentertripstaken", "rentertripstaken", as_int),
    Field("reviewcount", "reviewcount", as_int),
    Field("location_city", "city", as_string),
    Field("location_state", "state_id1", as_string),
    Field("owner_id", "owner_id", as_int),
    Field("rate_daily", "rate_daily", as_int),
    Field("vehicle_make", "make", as_string),
    Field("vehicle_model", "model", as_string),
    Field("vehicle_year", "year", as_int),
]
STATE_CONTRACT = [
    Field("usps_state_abbreviation", "state_id2", as_string),
    Field("official_name_state", "state_name", as_string),
]
RENTAL_COLUMNS = [
    "fueltype",
    "rating",
    "rentertripstaken",
    "reviewcount",
    "city",
    "state_name",
    "owner_id",
    "rate_daily",
    "make",
    "model",
    "year",
]


def _rows() -> Column:
    return F.count(F.lit(1))


def listings_with_states(listings: DataFrame, states: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Conformed listings left-joined to state names, before any row is dropped.

    The state list is a small dimension; the planner broadcasts it by its size.
    """
    joined = lookup(conform(listings, LISTING_CONTRACT, carry), conform(states, STATE_CONTRACT), "state_id1", "state_id2")
    return align(joined, [*RENTAL_COLUMNS, *carry])


def car_rentals(
    listings: DataFrame, states: DataFrame, excluded_state: str = EXCLUDED_STATE, carry: tuple[str, ...] = ()
) -> DataFrame:
    """The rental analytics table: rated listings in known states other than the excluded one.

    Listing columns named in ``carry`` are kept after the table's own.
    """
    joined = listings_with_states(listings, states, carry)
    return keep(joined, F.col("rating").isNotNull(), F.col("state_name").isNotNull(), F.col("state_name") != excluded_state)


def rental_exclusion_counts(listings: DataFrame, states: DataFrame, excluded_state: str = EXCLUDED_STATE) -> DataFrame:
    """How many joined rows each rule removes, tested in order; 'cargada' rows are kept."""
    joined = listings_with_states(listings, states)
    motivo = (
        F.when(F.col("state_name").isNull(), "sin_estado")
        .when(F.col("state_name") == excluded_state, "texas")
        .when(F.col("rating").isNull(), "sin_rating")
        .otherwise("cargada")
    )
    return joined.groupBy(motivo.alias("motivo")).agg(_rows().alias("filas"))


def bottom_states_by_rentals(rentals: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the fewest trips, ascending, ties by name."""
    totals = rentals.groupBy("state_name").agg(F.sum("rentertripstaken").alias("bottom_5_cant_alquileres"))
    ranked = bottom_k(totals, "bottom_5_cant_alquileres", k, ties=["state_name"])
    return ranked.select(F.col("state_name").alias("estado"), "bottom_5_cant_alquileres")


def top_models_by_rentals(rentals: DataFrame, k: int = 10) -> DataFrame:
    """The k (model, make) pairs with the most trips, ties by model then make."""
    totals = rentals.groupBy("model", "make").agg(F.sum("rentertripstaken").alias("top_10_cantidad_alquileres"))
    ranked = top_k(totals, "top_10_cantidad_alquileres", k, ties=["model", "make"])
    return ranked.select(F.col("model").alias("modelo"), F.col("make").alias("marca"), "top_10_cantidad_alquileres")


def rentals_by_fuel_type(rentals: DataFrame) -> DataFrame:
    """Listings, trips and mean daily rate per fuel type as spelled."""
    return rentals.groupBy("fueltype").agg(
        _rows().alias("listings"),
        F.sum("rentertripstaken").alias("trips"),
        F.avg("rate_daily").alias("avg_rate_daily"),
    )


def rate_and_rating_by_make(rentals: DataFrame) -> DataFrame:
    """Mean daily rate, mean rounded rating and top daily rate per make."""
    return rentals.groupBy("make").agg(
        _rows().alias("listings"),
        F.avg("rate_daily").alias("avg_rate_daily"),
        F.avg("rating").alias("avg_rating"),
        F.max("rate_daily").alias("max_rate_daily"),
    )


def owner_fleet_sizes(listings: DataFrame, k: int = 20) -> DataFrame:
    """The k hosts with the most listing rows (all rows, repeats included)."""
    per_owner = listings.groupBy("owner_id").agg(
        _rows().alias("listings"),
        F.sum("rentertripstaken").alias("trips"),
        F.avg("rate_daily").alias("avg_rate_daily"),
        F.countDistinct("location_state").alias("states"),
    )
    return top_k(per_owner, "listings", k, ties=["owner_id"])


def top_cities_by_trips(rentals: DataFrame, k: int = 10) -> DataFrame:
    """The k (city, state) pairs with the most trips."""
    per_city = rentals.groupBy("city", "state_name").agg(
        F.sum("rentertripstaken").alias("trips"), _rows().alias("listings")
    )
    return top_k(per_city, "trips", k, ties=["city", "state_name"])


def listings_unmatched_state(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Listing state codes (NULL included) that equal no postal code exactly."""
    per_code = listings.groupBy("location_state").agg(
        _rows().alias("listings"), F.sum("rentertripstaken").alias("trips")
    )
    codes = states.select(F.col("usps_state_abbreviation").alias("_code")).distinct()
    return per_code.join(codes, per_code["location_state"] == codes["_code"], "left_anti")


def revenue_proxy_by_state(rentals: DataFrame) -> DataFrame:
    """Sum of daily rate times trips per state, in 64-bit integers."""
    value = F.col("rate_daily").cast("long") * F.col("rentertripstaken").cast("long")
    per_state = rentals.groupBy("state_name").agg(F.sum(value).alias("ingreso_estimado"), _rows().alias("listings"))
    return per_state.withColumn("ingreso_por_listing", F.col("ingreso_estimado") / F.col("listings"))


def vehicle_age_profile(rentals: DataFrame, origin: int = 1950, width: int = 5) -> DataFrame:
    """Listings, trips and mean rate per five-year model-year band counted from 1950."""
    band = (F.lit(origin) + F.floor((F.col("year") - origin) / width) * width).cast("int")
    return rentals.groupBy(band.alias("banda")).agg(
        _rows().alias("listings"),
        F.sum("rentertripstaken").alias("trips"),
        F.avg("rate_daily").alias("avg_rate_daily"),
    )


def rate_outliers_by_make(rentals: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rental rows more than ``sigmas`` sample standard deviations from their make's mean.

    Per-make statistics are one small aggregate; it is broadcast back to the rows
    after a size check, so a dominant make never lands in a single join task.
    """
    stats = rentals.groupBy("make").agg(
        _rows().alias("_n"), F.avg("rate_daily").alias("_mean"), F.stddev_samp("rate_daily").alias("_sd")
    )
    stats = stats.where((F.col("_n") >= 2) & (F.col("_sd") > 0)).withColumnRenamed("make", "_make")
    stats = small_side(stats)
    joined = rentals.join(stats, rentals["make"].eqNullSafe(stats["_make"]))
    z = (F.col("rate_daily") - F.col("_mean")) / F.col("_sd")
    return joined.where(F.abs(F.col("rate_daily") - F.col("_mean")) > sigmas * F.col("_sd")).select(
        "owner_id", "make", "model", "year", "rate_daily", z.alias("z")
    )


def model_share_within_make(rentals: DataFrame) -> DataFrame:
    """Each model's share of its make's trips and its place within the make."""
    per_model = rentals.groupBy("make", "model").agg(F.sum("rentertripstaken").alias("trips"))
    make_total = F.sum("trips").over(Window.partitionBy("make"))
    place = F.rank().over(Window.partitionBy("make").orderBy(F.col("trips").desc()))
    return per_model.select(
        "make",
        "model",
        "trips",
        F.when(make_total != 0, F.col("trips") / make_total).alias("cuota"),
        place.cast("int").alias("puesto"),
    )


def state_trips_per_listing_rank(rentals: DataFrame) -> DataFrame:
    """States ranked by trips per listing (ties share a place)."""
    per_state = rentals.groupBy("state_name").agg(_rows().alias("listings"), F.sum("rentertripstaken").alias("trips"))
    per_state = per_state.withColumn("viajes_por_listing", F.col("trips") / F.col("listings"))
    return rank_desc(per_state, "viajes_por_listing").select(
        "state_name", "listings", "trips", "viajes_por_listing", "puesto"
    )


def duplicate_listing_rows(listings: DataFrame) -> DataFrame:
    """Listing rows occurring two or more times verbatim (all columns equal, NULL = NULL)."""
    counted = listings.groupBy(*LISTING_COLUMNS).agg(_rows().alias("veces")).where(F.col("veces") >= 2)
    return counted.select("owner_id", "vehicle_make", "vehicle_model", "vehicle_year", "rate_daily", "veces")


def approx_rate_percentiles_by_state(rentals: DataFrame) -> DataFrame:
    """Approximate quartiles of the daily rate per state, with the exact row count."""
    q = approx_quantiles("rate_daily", [0.25, 0.5, 0.75])
    return rentals.groupBy("state_name").agg(q.alias("_q"), _rows().alias("listings")).select(
        "state_name",
        F.col("_q")[0].cast("int").alias("q1"),
        F.col("_q")[1].cast("int").alias("q2"),
        F.col("_q")[2].cast("int").alias("q3"),
        "listings",
    )


def approx_distinct_owners_by_state(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts per listing state code, with the exact row count."""
    return listings.groupBy("location_state").agg(
        approx_distinct("owner_id", rsd).alias("hosts_aprox"), _rows().alias("listings")
    )



def host_concentration_by_state(rentals: DataFrame, top: int = 5) -> DataFrame:
    """Share of each state's rental rows held by its ``top`` largest hosts.

    Hosts are ranked per state by rows (ties: smaller owner_id).  The filter on the row
    number lets Spark keep only the best ``top`` hosts per state inside each task before
    the shuffle, so a large state never sends all of its hosts to one task.
    """
    per_host = rentals.groupBy("state_name", "owner_id").agg(_rows().alias("n"))
    order = Window.partitionBy("state_name").orderBy(F.col("n").desc(), F.col("owner_id").asc_nulls_last())
    leaders = (
        per_host.withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") <= top)
        .groupBy("state_name")
        .agg(F.sum("n").alias("listings_top"))
    )
    totals = per_host.groupBy("state_name").agg(F.sum("n").alias("listings"), _rows().alias("hosts"))
    return totals.join(leaders, "state_name").select(
        "state_name", "listings", "hosts", "listings_top", (F.col("listings_top") / F.col("listings")).alias("cuota_top")
    )
