"""Reports over the domestic-flights table and the airport details.

Every report is a grouped aggregate: Spark combines partial sums inside each task
before the shuffle, so a hot airport, airline or aircraft only ever contributes one
partial row per task.  Windows run only over already-aggregated rows (one row per
airline and month, or per airport and day), never over raw flight rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.functions.columns import decimal_value, first_of_month, hour_of_day, name_key
from tablekit.operators.ranking import rank_within, top_k
from tablekit.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from tablekit.plans.flights import flights_with_airports

EARTH_RADIUS_KM = 6371.0


def rows():
    """Number of rows in the group."""
    return F.count(F.lit(1))


def top_airlines_by_passengers(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k airlines (names as spelled, NULL one group) with the most passengers."""
    totals = flights.groupBy("aerolinea_nombre").agg(F.sum("pasajeros").alias("cantidad_pasajeros"))
    ranked = top_k(totals, "cantidad_pasajeros", k, ties=["aerolinea_nombre"])
    return ranked.select(F.col("aerolinea_nombre").alias("nombre_aerolinea"), "cantidad_pasajeros")


def top_aircraft_by_flights(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k aircraft types that appear on the most flight rows."""
    totals = flights.groupBy("aeronave").agg(rows().alias("cantidad_vuelos"))
    ranked = top_k(totals, "cantidad_vuelos", k, ties=["aeronave"])
    return ranked.select(F.col("aeronave").alias("nombre_aeronave"), "cantidad_vuelos")


def top_airports_by_passengers(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k reporting airports with the most passengers."""
    totals = flights.groupBy("aeropuerto").agg(F.sum("pasajeros").alias("pasajeros"), rows().alias("movimientos"))
    return top_k(totals, "pasajeros", k, ties=["aeropuerto"])


def movements_by_class_and_type(flights: DataFrame) -> DataFrame:
    """Movements and passengers per (flight class, movement type)."""
    return flights.groupBy("clase_de_vuelo", "tipo_de_movimiento").agg(
        rows().alias("movimientos"), F.sum("pasajeros").alias("pasajeros")
    )


def airline_monthly_passengers(flights: DataFrame) -> DataFrame:
    """Passengers and movements per airline and calendar month of ``fecha``."""
    dated = flights.where(F.col("fecha").isNotNull()).withColumn("mes", first_of_month("fecha"))
    return dated.groupBy("aerolinea_nombre", "mes").agg(
        F.sum("pasajeros").alias("pasajeros"), rows().alias("movimientos")
    )


def airline_market_share_by_month(monthly: DataFrame) -> DataFrame:
    """Each airline's share of its month's passengers; NULL when the month's total is 0."""
    month_total = F.sum("pasajeros").over(Window.partitionBy("mes"))
    return monthly.select(
        "aerolinea_nombre",
        "mes",
        "pasajeros",
        F.when(month_total != 0, F.col("pasajeros") / month_total).alias("cuota"),
    )


def airline_rank_by_month(monthly: DataFrame, k: int = 3) -> DataFrame:
    """The airlines placed 1..k by passengers in each month; ties share a place."""
    ranked = rank_within(monthly, ["mes"], "pasajeros")
    return ranked.where(F.col("puesto") <= k).select("mes", "aerolinea_nombre", "pasajeros", "puesto")


def month_over_month_airline_growth(monthly: DataFrame) -> DataFrame:
    """Change of each airline's passengers against the immediately preceding month."""
    by_airline = Window.partitionBy("aerolinea_nombre").orderBy("mes")
    prev_mes = F.lag("mes").over(by_airline)
    prev_pax = F.lag("pasajeros").over(by_airline)
    staged = monthly.select(
        "aerolinea_nombre",
        "mes",
        "pasajeros",
        F.when(prev_mes == F.add_months("mes", -1), prev_pax).alias("pasajeros_mes_anterior"),
    )
    prev = F.col("pasajeros_mes_anterior")
    return staged.withColumn(
        "variacion", F.when(prev.isNotNull() & (prev != 0), (F.col("pasajeros") - prev) / prev)
    )


def daily_passengers_by_airport(flights: DataFrame) -> DataFrame:
    """Passengers, movements and take-offs per airport and day."""
    return (
        flights.where(F.col("fecha").isNotNull())
        .groupBy("aeropuerto", "fecha")
        .agg(
            F.sum("pasajeros").alias("pasajeros"),
            rows().alias("movimientos"),
            F.count(F.when(F.col("tipo_de_movimiento") == "Despegue", 1)).alias("despegues"),
        )
    )


def rolling_7day_airport_passengers(daily: DataFrame) -> DataFrame:
    """Passengers of each airport over the day and the six calendar days before it."""
    day_number = F.unix_date("fecha")
    last_7 = Window.partitionBy("aeropuerto").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select(
        "aeropuerto",
        "fecha",
        F.sum("pasajeros").over(last_7).alias("pasajeros_7d"),
        F.count(F.lit(1)).over(last_7).cast("int").alias("dias_con_datos"),
    )


def weekday_passengers(flights: DataFrame) -> DataFrame:
    """Movements, passengers and distinct dates per ISO day of week (1 = Monday)."""
    dated = flights.where(F.col("fecha").isNotNull())
    return dated.groupBy((F.weekday("fecha") + 1).alias("dia")).agg(
        rows().alias("movimientos"),
        F.sum("pasajeros").alias("pasajeros"),
        F.countDistinct("fecha").alias("dias_distintos"),
    )


def busiest_hours(flights: DataFrame) -> DataFrame:
    """Movements and passengers per UTC hour; malformed times form the NULL hour."""
    return flights.groupBy(hour_of_day("horaUTC").alias("hora")).agg(
        rows().alias("movimientos"), F.sum("pasajeros").alias("pasajeros")
    )


def passengers_by_province(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Passengers and movements per province of the reporting airport (NULL: unknown)."""
    enriched = flights_with_airports(flights, airports)
    return enriched.groupBy("provincia").agg(F.sum("pasajeros").alias("pasajeros"), rows().alias("movimientos"))


def airline_fleet_mix(flights: DataFrame) -> DataFrame:
    """Distinct aircraft types per airline and its most used type (ties: smallest code)."""
    pairs = flights.groupBy("aerolinea_nombre", "aeronave").agg(rows().alias("n"))
    # The smallest (-rows, code) pair is the most used type, ties to the smallest code.
    best = F.min(
        F.when(F.col("aeronave").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("aeronave").alias("code")))
    )
    mix = pairs.groupBy("aerolinea_nombre").agg(F.count("aeronave").alias("tipos"), best.alias("_best"))
    return mix.select(
        "aerolinea_nombre",
        "tipos",
        F.col("_best.code").alias("tipo_principal"),
        (-F.col("_best.neg_n")).alias("movimientos_principal"),
    )


def airline_name_variants(flights: DataFrame) -> DataFrame:
    """Spellings of airline names that share a key once case, accents, punctuation
    and spacing are ignored.  The key is computed once per distinct spelling."""
    spellings = (
        flights.where(F.col("aerolinea_nombre").isNotNull())
        .groupBy("aerolinea_nombre")
        .agg(rows().alias("movimientos"), F.sum("pasajeros").alias("pasajeros"))
        .withColumn("clave", name_key("aerolinea_nombre"))
    )
    shared = Window.partitionBy("clave")
    return (
        spellings.withColumn("_spellings", F.count(F.lit(1)).over(shared))
        .where(F.col("_spellings") >= 2)
        .select("clave", "aerolinea_nombre", "movimientos", "pasajeros")
    )


def route_passengers(flights: DataFrame) -> DataFrame:
    """Movements and passengers per unordered airport pair (smaller code first)."""
    routed = flights.where(F.col("aeropuerto").isNotNull() & F.col("origen_destino").isNotNull())
    return routed.groupBy(
        F.least("aeropuerto", "origen_destino").alias("extremo_a"),
        F.greatest("aeropuerto", "origen_destino").alias("extremo_b"),
    ).agg(rows().alias("movimientos"), F.sum("pasajeros").alias("pasajeros"))


def airport_positions(registry: DataFrame) -> DataFrame:
    """Decimal latitude and longitude of codes listed exactly once with both readable."""
    per_code = registry.groupBy("local").agg(
        rows().alias("_n"),
        F.first(decimal_value("latitud")).alias("lat"),
        F.first(decimal_value("longitud")).alias("lon"),
    )
    return per_code.where((F.col("_n") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("local").alias("code"), "lat", "lon"
    )


def great_circle_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM):
    """Haversine distance between two points given in decimal degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def route_passenger_km(routes: DataFrame, registry: DataFrame) -> DataFrame:
    """Great-circle length of each route whose two ends have a known position."""
    pos = registry.transform(airport_positions)
    a = pos.select(F.col("code").alias("extremo_a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    b = pos.select(F.col("code").alias("extremo_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    placed = routes.join(a, "extremo_a").join(b, "extremo_b")
    km = great_circle_km(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return placed.select("extremo_a", "extremo_b", "pasajeros", km.alias("km")).withColumn(
        "pasajero_km", F.col("pasajeros") * F.col("km")
    )


def approx_distinct_routes_per_airline(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct far-end airports per airline (HyperLogLog++), exact row count."""
    return flights.groupBy("aerolinea_nombre").agg(
        approx_distinct("origen_destino", rsd).alias("destinos_aprox"), rows().alias("movimientos")
    )


def approx_passenger_quantiles_by_airline(flights: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of passengers per movement, per airline."""
    q = approx_quantiles("pasajeros", [0.5, 0.9])
    return flights.groupBy("aerolinea_nombre").agg(q.alias("_q"), rows().alias("movimientos")).select(
        "aerolinea_nombre",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        "movimientos",
    )


def approx_heavy_aircraft(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Aircraft types above ``share`` of all movements, from a frequent-items sketch."""
    return heavy_hitters(flights, "aeronave", share).select(
        F.col("item").alias("aeronave"), F.col("estimate").alias("cuenta_aprox")
    )


def airport_registry_duplicates(registry: DataFrame) -> DataFrame:
    """Codes listed on two or more registry rows, with their number of distinct types."""
    return (
        registry.groupBy("local")
        .agg(rows().alias("veces"), F.countDistinct("tipo").alias("tipos"))
        .where(F.col("veces") >= 2)
    )


def airports_by_province_and_type(airports: DataFrame) -> DataFrame:
    """Aerodromes per (province, type) with mean elevation and rows lacking one."""
    return airports.groupBy("provincia", "tipo").agg(
        rows().alias("aerodromos"),
        F.avg(F.col("elev").cast("double")).alias("elev_media"),
        F.count(F.when(F.col("elev").isNull(), 1)).alias("sin_elev"),
    )



def route_month_over_month(flights: DataFrame) -> DataFrame:
    """Passengers per unordered route and calendar month, with the change against the
    route's immediately preceding month (NULL when it has no row there or it was 0)."""
    dated = flights.where(
        F.col("fecha").isNotNull() & F.col("aeropuerto").isNotNull() & F.col("origen_destino").isNotNull()
    )
    monthly = dated.groupBy(
        F.least("aeropuerto", "origen_destino").alias("extremo_a"),
        F.greatest("aeropuerto", "origen_destino").alias("extremo_b"),
        first_of_month("fecha").alias("mes"),
    ).agg(F.sum("pasajeros").alias("pasajeros"), rows().alias("movimientos"))
    by_route = Window.partitionBy("extremo_a", "extremo_b").orderBy("mes")
    prev = F.when(F.lag("mes").over(by_route) == F.add_months("mes", -1), F.lag("pasajeros").over(by_route))
    staged = monthly.withColumn("pasajeros_mes_anterior", prev)
    before = F.col("pasajeros_mes_anterior")
    return staged.withColumn(
        "variacion", F.when(before.isNotNull() & (before != 0), (F.col("pasajeros") - before) / before)
    )


def airline_route_share(flights: DataFrame) -> DataFrame:
    """Each airline's passengers and share on every unordered route, with its place on
    the route (ties share a place); the share is NULL when the route carried nobody."""
    routed = flights.where(F.col("aeropuerto").isNotNull() & F.col("origen_destino").isNotNull())
    per_airline = routed.groupBy(
        F.least("aeropuerto", "origen_destino").alias("extremo_a"),
        F.greatest("aeropuerto", "origen_destino").alias("extremo_b"),
        "aerolinea_nombre",
    ).agg(F.sum("pasajeros").alias("pasajeros"), rows().alias("movimientos"))
    route = Window.partitionBy("extremo_a", "extremo_b")
    route_total = F.sum("pasajeros").over(route)
    place = F.rank().over(route.orderBy(F.col("pasajeros").desc()))
    return per_airline.select(
        "extremo_a",
        "extremo_b",
        "aerolinea_nombre",
        "pasajeros",
        "movimientos",
        F.when(route_total != 0, F.col("pasajeros") / route_total).alias("cuota"),
        place.cast("int").alias("puesto"),
    )
