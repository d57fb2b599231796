"""Reference SQL (DuckDB dialect) for the exactly-defined queries.

Each constant states, in plain SQL over the raw source tables (``flight_movements``,
``airport_registry``, ``car_listings``, ``us_states``), what the Spark query of the
same name returns.  The test suite runs both and compares the rows.  Approximate,
streaming and graph queries are checked against bounds and brute force instead.
"""

from __future__ import annotations

# Typed-value rules shared by the statements below.
_DECIMAL = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _whole_number(col: str) -> str:
    value = f"TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
    return (
        f"CASE WHEN regexp_matches({col}, {_DECIMAL}) AND trunc({value}) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(trunc({value}) AS INTEGER) END"
    )


def _day_month_year(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$') "
        f"THEN CAST(try_strptime({col}, '%d/%m/%Y') AS DATE) END"
    )


def _float(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_DECIMAL}) THEN TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS FLOAT) END"


LINES_CTE = """
lines AS (
    SELECT * EXCLUDE (_pick) FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, source_line ORDER BY landed_at) AS _pick
        FROM flight_movements
    ) WHERE _pick = 1
)"""

FIRST_DELIVERIES_CTE = """
lines AS (SELECT * FROM flight_movements QUALIFY landed_at = min(landed_at) OVER (PARTITION BY source_file))"""

FLIGHTS_CTE = FIRST_DELIVERIES_CTE + f""",
flights AS (
    SELECT
        {_day_month_year('fecha')} AS fecha,
        hora_utc AS horaUTC,
        clase_vuelo AS clase_de_vuelo,
        clasificacion_vuelo AS clasificacion_de_vuelo,
        tipo_movimiento AS tipo_de_movimiento,
        aeropuerto,
        origen_destino,
        aerolinea_nombre,
        aeronave,
        COALESCE({_whole_number('pasajeros')}, 0) AS pasajeros
    FROM lines
    WHERE lower(clasificacion_vuelo) IN ('doméstico', 'domestico')
)"""

AIRPORTS_CTE = f"""
airports AS (
    SELECT local AS aeropuerto, oaci AS oac, iata, tipo, denominacion, coordenadas, latitud, longitud,
        {_float('elev')} AS elev, uom_elev, ref,
        COALESCE({_float('distancia_ref')}, CAST(0 AS FLOAT)) AS distancia_ref,
        direccion_ref, condicion, control, region, uso, trafico, sna, concesionado, provincia
    FROM airport_registry
)"""

MONTHLY_CTE = FLIGHTS_CTE + """,
monthly AS (
    SELECT aerolinea_nombre, CAST(date_trunc('month', fecha) AS DATE) AS mes,
        CAST(SUM(pasajeros) AS BIGINT) AS pasajeros, COUNT(*) AS movimientos
    FROM flights WHERE fecha IS NOT NULL GROUP BY ALL
)"""

RENTALS_CTE = f"""
joined AS (
    SELECT l.fueltype,
        CASE WHEN regexp_matches(l.rating, {_DECIMAL})
             THEN CAST(round(TRY_CAST(regexp_replace(l.rating, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) AS INTEGER) END AS rating,
        l.rentertripstaken, l.reviewcount, l.location_city AS city, s.official_name_state AS state_name,
        CAST(l.owner_id AS INTEGER) AS owner_id, l.rate_daily, l.vehicle_make AS make, l.vehicle_model AS model,
        l.vehicle_year AS year
    FROM car_listings l LEFT JOIN us_states s ON l.location_state = s.usps_state_abbreviation
),
rentals AS (
    SELECT * FROM joined WHERE rating IS NOT NULL AND state_name IS NOT NULL AND state_name <> 'Texas'
)"""

DOMESTIC_FLIGHTS_LOAD_SQL = f"WITH {FLIGHTS_CTE} SELECT * FROM flights"

AIRPORT_DETAILS_LOAD_SQL = f"WITH {AIRPORTS_CTE} SELECT * FROM airports"

FLIGHTS_WITH_AIRPORTS_SQL = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE}
SELECT f.*, a.oac, a.denominacion, a.region, a.trafico, a.provincia
FROM flights f LEFT JOIN airports a ON f.aeropuerto = a.aeropuerto"""

TOP_AIRLINES_BY_PASSENGERS_SQL = f"""WITH {FLIGHTS_CTE}
SELECT aerolinea_nombre AS nombre_aerolinea, CAST(SUM(pasajeros) AS BIGINT) AS cantidad_pasajeros
FROM flights GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10"""

TOP_AIRCRAFT_BY_FLIGHTS_SQL = f"""WITH {FLIGHTS_CTE}
SELECT aeronave AS nombre_aeronave, COUNT(*) AS cantidad_vuelos
FROM flights GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10"""

TOP_AIRPORTS_BY_PASSENGERS_SQL = f"""WITH {FLIGHTS_CTE}
SELECT aeropuerto, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros, COUNT(*) AS movimientos
FROM flights GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 10"""

PASSENGERS_BY_PROVINCE_SQL = f"""WITH {FLIGHTS_CTE}, {AIRPORTS_CTE}
SELECT a.provincia, CAST(SUM(f.pasajeros) AS BIGINT) AS pasajeros, COUNT(*) AS movimientos
FROM flights f LEFT JOIN airports a ON f.aeropuerto = a.aeropuerto GROUP BY 1"""

MOVEMENTS_BY_CLASS_AND_TYPE_SQL = f"""WITH {FLIGHTS_CTE}
SELECT clase_de_vuelo, tipo_de_movimiento, COUNT(*) AS movimientos, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flights GROUP BY 1, 2"""

AIRLINE_MONTHLY_PASSENGERS_SQL = f"WITH {MONTHLY_CTE} SELECT * FROM monthly"

AIRLINE_MARKET_SHARE_BY_MONTH_SQL = f"""WITH {MONTHLY_CTE}
SELECT aerolinea_nombre, mes, pasajeros,
    CASE WHEN SUM(pasajeros) OVER (PARTITION BY mes) <> 0
         THEN pasajeros / SUM(pasajeros) OVER (PARTITION BY mes) END AS cuota
FROM monthly"""

AIRLINE_RANK_BY_MONTH_SQL = f"""WITH {MONTHLY_CTE},
ranked AS (SELECT mes, aerolinea_nombre, pasajeros,
    CAST(rank() OVER (PARTITION BY mes ORDER BY pasajeros DESC) AS INTEGER) AS puesto FROM monthly)
SELECT * FROM ranked WHERE puesto <= 3"""

MONTH_OVER_MONTH_AIRLINE_GROWTH_SQL = f"""WITH {MONTHLY_CTE}
SELECT m.aerolinea_nombre, m.mes, m.pasajeros, p.pasajeros AS pasajeros_mes_anterior,
    CASE WHEN p.pasajeros <> 0 THEN (m.pasajeros - p.pasajeros) / p.pasajeros END AS variacion
FROM monthly m LEFT JOIN monthly p
  ON m.aerolinea_nombre IS NOT DISTINCT FROM p.aerolinea_nombre AND p.mes = m.mes - INTERVAL 1 MONTH"""

DAILY_PASSENGERS_BY_AIRPORT_SQL = f"""WITH {FLIGHTS_CTE}
SELECT aeropuerto, fecha, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros, COUNT(*) AS movimientos,
    COUNT(*) FILTER (WHERE tipo_de_movimiento = 'Despegue') AS despegues
FROM flights WHERE fecha IS NOT NULL GROUP BY 1, 2"""

ROLLING_7DAY_AIRPORT_PASSENGERS_SQL = f"""WITH {FLIGHTS_CTE},
daily AS (SELECT aeropuerto, fecha, SUM(pasajeros) AS pasajeros FROM flights WHERE fecha IS NOT NULL GROUP BY 1, 2)
SELECT d.aeropuerto, d.fecha, CAST(SUM(w.pasajeros) AS BIGINT) AS pasajeros_7d, CAST(COUNT(*) AS INTEGER) AS dias_con_datos
FROM daily d JOIN daily w
  ON d.aeropuerto IS NOT DISTINCT FROM w.aeropuerto AND w.fecha BETWEEN d.fecha - 6 AND d.fecha
GROUP BY 1, 2"""

WEEKDAY_PASSENGERS_SQL = f"""WITH {FLIGHTS_CTE}
SELECT CAST(isodow(fecha) AS INTEGER) AS dia, COUNT(*) AS movimientos, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros,
    COUNT(DISTINCT fecha) AS dias_distintos
FROM flights WHERE fecha IS NOT NULL GROUP BY 1"""

BUSIEST_HOURS_SQL = f"""WITH {FLIGHTS_CTE}
SELECT CASE WHEN regexp_matches(horaUTC, '^[0-9]{{2}}:[0-9]{{2}}$')
             AND CAST(substr(horaUTC, 1, 2) AS INTEGER) <= 23 AND CAST(substr(horaUTC, 4, 2) AS INTEGER) <= 59
            THEN CAST(substr(horaUTC, 1, 2) AS INTEGER) END AS hora,
    COUNT(*) AS movimientos, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
FROM flights GROUP BY 1"""

AIRLINE_FLEET_MIX_SQL = f"""WITH {FLIGHTS_CTE},
pairs AS (SELECT aerolinea_nombre, aeronave, COUNT(*) AS n FROM flights GROUP BY 1, 2),
best AS (
    SELECT aerolinea_nombre, aeronave, n FROM (
        SELECT *, row_number() OVER (PARTITION BY aerolinea_nombre ORDER BY n DESC, aeronave ASC) AS r
        FROM pairs WHERE aeronave IS NOT NULL) WHERE r = 1)
SELECT a.aerolinea_nombre, COUNT(p.aeronave) AS tipos, b.aeronave AS tipo_principal, b.n AS movimientos_principal
FROM (SELECT DISTINCT aerolinea_nombre FROM pairs) a
LEFT JOIN pairs p ON a.aerolinea_nombre IS NOT DISTINCT FROM p.aerolinea_nombre
LEFT JOIN best b ON a.aerolinea_nombre IS NOT DISTINCT FROM b.aerolinea_nombre
GROUP BY a.aerolinea_nombre, b.aeronave, b.n"""

ROUTES_CTE = FLIGHTS_CTE + """,
routes AS (
    SELECT least(aeropuerto, origen_destino) AS extremo_a, greatest(aeropuerto, origen_destino) AS extremo_b,
        COUNT(*) AS movimientos, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
    FROM flights WHERE aeropuerto IS NOT NULL AND origen_destino IS NOT NULL GROUP BY 1, 2
)"""

ROUTE_PASSENGERS_SQL = f"WITH {ROUTES_CTE} SELECT * FROM routes"

ROUTE_PASSENGER_KM_SQL = f"""WITH {ROUTES_CTE},
pos AS (
    SELECT local AS code,
        any_value(TRY_CAST(CASE WHEN regexp_matches(latitud, {_DECIMAL}) THEN trim(latitud) END AS DOUBLE)) AS lat,
        any_value(TRY_CAST(CASE WHEN regexp_matches(longitud, {_DECIMAL}) THEN trim(longitud) END AS DOUBLE)) AS lon
    FROM airport_registry GROUP BY local HAVING COUNT(*) = 1),
placed AS (
    SELECT r.extremo_a, r.extremo_b, r.pasajeros, a.lat AS la, a.lon AS oa, b.lat AS lb, b.lon AS ob
    FROM routes r JOIN pos a ON r.extremo_a = a.code JOIN pos b ON r.extremo_b = b.code
    WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL)
SELECT extremo_a, extremo_b, pasajeros,
    2 * 6371.0 * asin(sqrt(pow(sin(radians(lb - la) / 2), 2)
        + cos(radians(la)) * cos(radians(lb)) * pow(sin(radians(ob - oa) / 2), 2))) AS km,
    pasajeros * 2 * 6371.0 * asin(sqrt(pow(sin(radians(lb - la) / 2), 2)
        + cos(radians(la)) * cos(radians(lb)) * pow(sin(radians(ob - oa) / 2), 2))) AS pasajero_km
FROM placed"""

AIRLINE_NAME_VARIANTS_SQL = f"""WITH {FLIGHTS_CTE},
spellings AS (
    SELECT regexp_replace(upper(strip_accents(aerolinea_nombre)), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS clave,
        aerolinea_nombre, COUNT(*) AS movimientos, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros
    FROM flights WHERE aerolinea_nombre IS NOT NULL GROUP BY 2)
SELECT * FROM spellings WHERE clave IN (SELECT clave FROM spellings GROUP BY 1 HAVING COUNT(*) >= 2)"""

AIRPORT_REGISTRY_DUPLICATES_SQL = """
SELECT local, COUNT(*) AS veces, COUNT(DISTINCT tipo) AS tipos
FROM airport_registry GROUP BY 1 HAVING COUNT(*) >= 2"""

AIRPORTS_BY_PROVINCE_AND_TYPE_SQL = f"""WITH {AIRPORTS_CTE}
SELECT provincia, tipo, COUNT(*) AS aerodromos, AVG(CAST(elev AS DOUBLE)) AS elev_media,
    COUNT(*) FILTER (WHERE elev IS NULL) AS sin_elev
FROM airports GROUP BY 1, 2"""

FLIGHT_QUALITY_REPORT_SQL = f"""WITH {LINES_CTE}
SELECT source_file, COUNT(*) AS lineas,
    COUNT(*) FILTER (WHERE ({_day_month_year('fecha')}) IS NULL) AS fecha_invalida,
    COUNT(*) FILTER (WHERE pasajeros IS NOT NULL AND ({_whole_number('pasajeros')}) IS NULL) AS pasajeros_invalidos,
    COUNT(*) FILTER (WHERE pasajeros IS NULL) AS pasajeros_nulos,
    COUNT(*) FILTER (WHERE lower(clasificacion_vuelo) IS NULL
        OR lower(clasificacion_vuelo) NOT IN ('doméstico', 'domestico', 'internacional')) AS clasificacion_desconocida,
    COUNT(*) FILTER (WHERE aeropuerto IS NULL) AS aeropuerto_nulo
FROM lines GROUP BY 1"""

FLIGHT_BAD_ROWS_QUARANTINE_SQL = f"""WITH {LINES_CTE},
flagged AS (
    SELECT source_file, source_line, fecha, pasajeros,
        ({_day_month_year('fecha')}) IS NULL AS d,
        pasajeros IS NOT NULL AND ({_whole_number('pasajeros')}) IS NULL AS p
    FROM lines WHERE lower(clasificacion_vuelo) IN ('doméstico', 'domestico'))
SELECT source_file, source_line, fecha, pasajeros,
    CASE WHEN d AND p THEN 'ambos' WHEN d THEN 'fecha' ELSE 'pasajeros' END AS motivo
FROM flagged WHERE d OR p"""

COPIED_FLIGHT_LINES_SQL = f"""WITH {LINES_CTE}
SELECT source_file, MIN(source_line) AS primera_linea, COUNT(*) AS copias
FROM lines
GROUP BY source_file, fecha, hora_utc, clase_vuelo, clasificacion_vuelo, tipo_movimiento, aeropuerto,
    origen_destino, aerolinea_nombre, aeronave, pasajeros, calidad_dato
HAVING COUNT(*) >= 2"""

REDELIVERED_EXTRACTS_SQL = """
WITH d AS (
    SELECT source_file, COUNT(DISTINCT landed_at) AS entregas, MIN(landed_at) AS primera, MAX(landed_at) AS ultima
    FROM flight_movements GROUP BY 1 HAVING COUNT(DISTINCT landed_at) >= 2),
v AS (
    SELECT m.source_file, d.entregas, COUNT(*) AS n
    FROM flight_movements m JOIN d USING (source_file)
    GROUP BY m.source_file, d.entregas, source_line, fecha, hora_utc, clase_vuelo, clasificacion_vuelo,
        tipo_movimiento, aeropuerto, origen_destino, aerolinea_nombre, aeronave, pasajeros, calidad_dato)
SELECT d.source_file, d.entregas, d.primera, d.ultima, bool_and(v.n = v.entregas) AS identicas
FROM d JOIN v USING (source_file) GROUP BY ALL"""

LATE_FLIGHT_ROWS_SQL = f"""WITH {LINES_CTE},
dated AS (
    SELECT source_file,
        CAST(try_strptime(regexp_extract(source_file, 'informe_([0-9]{{6}})', 1) || '01', '%Y%m%d') AS DATE) AS mes_archivo,
        {_day_month_year('fecha')} AS f
    FROM lines)
SELECT source_file, any_value(mes_archivo) AS mes_archivo,
    COUNT(*) FILTER (WHERE f < mes_archivo) AS tardias,
    CAST(MAX(CASE WHEN f < mes_archivo THEN mes_archivo - f END) AS INTEGER) AS max_retraso_dias
FROM dated GROUP BY 1"""

UNMATCHED_AIRPORT_CODES_SQL = f"""WITH {LINES_CTE}
SELECT aeropuerto, COUNT(*) AS lineas, MIN(landed_at) AS primera_fecha_carga
FROM lines
WHERE aeropuerto IS NOT NULL AND aeropuerto NOT IN (SELECT local FROM airport_registry WHERE local IS NOT NULL)
GROUP BY 1"""

DOMESTIC_SHARE_BY_AIRPORT_SQL = f"""WITH {LINES_CTE}
SELECT aeropuerto, COUNT(*) AS total,
    COUNT(*) FILTER (WHERE lower(clasificacion_vuelo) IN ('doméstico', 'domestico')) AS domesticas,
    COUNT(*) FILTER (WHERE lower(clasificacion_vuelo) = 'internacional') AS internacionales,
    COUNT(*) FILTER (WHERE lower(clasificacion_vuelo) IN ('doméstico', 'domestico')) / COUNT(*) AS cuota_domestica
FROM lines GROUP BY 1"""

AIRPORT_PAIR_BALANCE_SQL = f"""WITH {FLIGHTS_CTE}, directed AS (
    SELECT lower(tipo_de_movimiento) = 'despegue' AS leaves, aeropuerto, origen_destino FROM flights
    WHERE lower(tipo_de_movimiento) IN ('despegue', 'aterrizaje') AND aeropuerto IS NOT NULL AND origen_destino IS NOT NULL
)
SELECT CASE WHEN leaves THEN aeropuerto ELSE origen_destino END AS origen,
    CASE WHEN leaves THEN origen_destino ELSE aeropuerto END AS destino,
    COUNT(*) FILTER (WHERE leaves) AS despegues, COUNT(*) FILTER (WHERE NOT leaves) AS aterrizajes,
    COUNT(*) FILTER (WHERE leaves) - COUNT(*) FILTER (WHERE NOT leaves) AS diferencia
FROM directed GROUP BY 1, 2"""

MONTHLY_PARTITION_REFRESH_SQL = f"""WITH {FIRST_DELIVERIES_CTE}, landed AS (
    SELECT source_file, CAST(MIN(landed_at) AS DATE) AS day FROM flight_movements GROUP BY 1
)
SELECT CAST(date_trunc('month', {_day_month_year('fecha')}) AS DATE) AS mes, COUNT(*) AS filas,
    COUNT(*) FILTER (WHERE day = (SELECT MAX(day) FROM landed)) AS filas_nuevas
FROM lines JOIN landed USING (source_file)
WHERE lower(clasificacion_vuelo) IN ('doméstico', 'domestico') GROUP BY 1"""

INTERNATIONAL_MOVEMENTS_BY_FOREIGN_END_SQL = f"""WITH {LINES_CTE}
SELECT origen_destino, COUNT(*) AS movimientos,
    CAST(SUM(COALESCE({_whole_number('pasajeros')}, 0)) AS BIGINT) AS pasajeros,
    COUNT(DISTINCT aeropuerto) AS aeropuertos_locales
FROM lines WHERE lower(clasificacion_vuelo) = 'internacional' GROUP BY 1"""

CAR_RENTALS_LOAD_SQL = f"WITH {RENTALS_CTE} SELECT * FROM rentals"

BOTTOM_STATES_BY_RENTALS_SQL = f"""WITH {RENTALS_CTE}
SELECT state_name AS estado, CAST(SUM(rentertripstaken) AS BIGINT) AS bottom_5_cant_alquileres
FROM rentals GROUP BY 1 ORDER BY 2 ASC, 1 ASC NULLS LAST LIMIT 5"""

TOP_MODELS_BY_RENTALS_SQL = f"""WITH {RENTALS_CTE}
SELECT model AS modelo, make AS marca, CAST(SUM(rentertripstaken) AS BIGINT) AS top_10_cantidad_alquileres
FROM rentals GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 10"""

RENTALS_BY_FUEL_TYPE_SQL = f"""WITH {RENTALS_CTE}
SELECT fueltype, COUNT(*) AS listings, CAST(SUM(rentertripstaken) AS BIGINT) AS trips, AVG(rate_daily) AS avg_rate_daily
FROM rentals GROUP BY 1"""

RATE_AND_RATING_BY_MAKE_SQL = f"""WITH {RENTALS_CTE}
SELECT make, COUNT(*) AS listings, AVG(rate_daily) AS avg_rate_daily, AVG(rating) AS avg_rating,
    MAX(rate_daily) AS max_rate_daily
FROM rentals GROUP BY 1"""

OWNER_FLEET_SIZES_SQL = """
SELECT owner_id, COUNT(*) AS listings, CAST(SUM(rentertripstaken) AS BIGINT) AS trips,
    AVG(rate_daily) AS avg_rate_daily, COUNT(DISTINCT location_state) AS states
FROM car_listings GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 20"""

TOP_CITIES_BY_TRIPS_SQL = f"""WITH {RENTALS_CTE}
SELECT city, state_name, CAST(SUM(rentertripstaken) AS BIGINT) AS trips, COUNT(*) AS listings
FROM rentals GROUP BY 1, 2 ORDER BY 3 DESC, 1 ASC NULLS LAST, 2 ASC NULLS LAST LIMIT 10"""

LISTINGS_UNMATCHED_STATE_SQL = """
SELECT location_state, COUNT(*) AS listings, CAST(SUM(rentertripstaken) AS BIGINT) AS trips
FROM car_listings l
WHERE NOT EXISTS (SELECT 1 FROM us_states s WHERE s.usps_state_abbreviation = l.location_state)
GROUP BY 1"""

RENTAL_EXCLUSION_COUNTS_SQL = f"""WITH {RENTALS_CTE}
SELECT CASE WHEN state_name IS NULL THEN 'sin_estado' WHEN state_name = 'Texas' THEN 'texas'
            WHEN rating IS NULL THEN 'sin_rating' ELSE 'cargada' END AS motivo,
    COUNT(*) AS filas
FROM joined GROUP BY 1"""

REVENUE_PROXY_BY_STATE_SQL = f"""WITH {RENTALS_CTE}
SELECT state_name, CAST(SUM(CAST(rate_daily AS BIGINT) * rentertripstaken) AS BIGINT) AS ingreso_estimado,
    COUNT(*) AS listings, SUM(CAST(rate_daily AS BIGINT) * rentertripstaken) / COUNT(*) AS ingreso_por_listing
FROM rentals GROUP BY 1"""

VEHICLE_AGE_PROFILE_SQL = f"""WITH {RENTALS_CTE}
SELECT CAST(1950 + 5 * floor((year - 1950) / 5) AS INTEGER) AS banda, COUNT(*) AS listings,
    CAST(SUM(rentertripstaken) AS BIGINT) AS trips, AVG(rate_daily) AS avg_rate_daily
FROM rentals GROUP BY 1"""

RATE_OUTLIERS_BY_MAKE_SQL = f"""WITH {RENTALS_CTE},
stats AS (SELECT make, COUNT(*) AS n, AVG(rate_daily) AS m, stddev_samp(rate_daily) AS sd FROM rentals GROUP BY 1)
SELECT r.owner_id, r.make, r.model, r.year, r.rate_daily, (r.rate_daily - s.m) / s.sd AS z
FROM rentals r JOIN stats s ON r.make IS NOT DISTINCT FROM s.make
WHERE s.n >= 2 AND s.sd > 0 AND abs(r.rate_daily - s.m) > 3 * s.sd"""

MODEL_SHARE_WITHIN_MAKE_SQL = f"""WITH {RENTALS_CTE},
per_model AS (SELECT make, model, CAST(SUM(rentertripstaken) AS BIGINT) AS trips FROM rentals GROUP BY 1, 2)
SELECT make, model, trips,
    CASE WHEN SUM(trips) OVER (PARTITION BY make) <> 0 THEN trips / SUM(trips) OVER (PARTITION BY make) END AS cuota,
    CAST(rank() OVER (PARTITION BY make ORDER BY trips DESC) AS INTEGER) AS puesto
FROM per_model"""

STATE_TRIPS_PER_LISTING_RANK_SQL = f"""WITH {RENTALS_CTE},
per_state AS (SELECT state_name, COUNT(*) AS listings, CAST(SUM(rentertripstaken) AS BIGINT) AS trips,
    SUM(rentertripstaken) / COUNT(*) AS viajes_por_listing FROM rentals GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY viajes_por_listing DESC) AS INTEGER) AS puesto FROM per_state"""

DUPLICATE_LISTING_ROWS_SQL = """
SELECT owner_id, vehicle_make, vehicle_model, vehicle_year, rate_daily, COUNT(*) AS veces
FROM car_listings
GROUP BY fueltype, rating, rentertripstaken, reviewcount, location_city, location_country, location_latitude,
    location_longitude, location_state, owner_id, rate_daily, vehicle_make, vehicle_model, vehicle_type,
    vehicle_year, airportcity
HAVING COUNT(*) >= 2"""

ROUTE_MONTH_OVER_MONTH_SQL = f"""WITH {FLIGHTS_CTE},
monthly AS (
    SELECT least(aeropuerto, origen_destino) AS extremo_a, greatest(aeropuerto, origen_destino) AS extremo_b,
        CAST(date_trunc('month', fecha) AS DATE) AS mes, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros,
        COUNT(*) AS movimientos
    FROM flights WHERE fecha IS NOT NULL AND aeropuerto IS NOT NULL AND origen_destino IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT m.*, p.pasajeros AS pasajeros_mes_anterior,
    CASE WHEN p.pasajeros <> 0 THEN (m.pasajeros - p.pasajeros) / p.pasajeros END AS variacion
FROM monthly m LEFT JOIN monthly p
  ON m.extremo_a = p.extremo_a AND m.extremo_b = p.extremo_b AND p.mes = m.mes - INTERVAL 1 MONTH"""

AIRLINE_ROUTE_SHARE_SQL = f"""WITH {FLIGHTS_CTE},
per_airline AS (
    SELECT least(aeropuerto, origen_destino) AS extremo_a, greatest(aeropuerto, origen_destino) AS extremo_b,
        aerolinea_nombre, CAST(SUM(pasajeros) AS BIGINT) AS pasajeros, COUNT(*) AS movimientos
    FROM flights WHERE aeropuerto IS NOT NULL AND origen_destino IS NOT NULL GROUP BY 1, 2, 3)
SELECT *,
    CASE WHEN SUM(pasajeros) OVER (PARTITION BY extremo_a, extremo_b) <> 0
         THEN pasajeros / SUM(pasajeros) OVER (PARTITION BY extremo_a, extremo_b) END AS cuota,
    CAST(rank() OVER (PARTITION BY extremo_a, extremo_b ORDER BY pasajeros DESC) AS INTEGER) AS puesto
FROM per_airline"""

HOST_CONCENTRATION_BY_STATE_SQL = f"""WITH {RENTALS_CTE},
per_host AS (SELECT state_name, owner_id, COUNT(*) AS n FROM rentals GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY state_name ORDER BY n DESC, owner_id ASC) AS r FROM per_host)
SELECT state_name, CAST(SUM(n) AS BIGINT) AS listings, COUNT(*) AS hosts,
    CAST(SUM(n) FILTER (WHERE r <= 5) AS BIGINT) AS listings_top,
    SUM(n) FILTER (WHERE r <= 5) / SUM(n) AS cuota_top
FROM ranked GROUP BY 1"""

RAW_LANDING_SQL = """
WITH d AS (SELECT source_file, landed_at, COUNT(*) AS data_lines FROM flight_movements GROUP BY 1, 2)
SELECT source_file, arg_max(data_lines, landed_at) AS data_lines, MAX(landed_at) AS landed_at
FROM d GROUP BY 1"""

AVIATION_FULL_REFRESH_SQL = f"""WITH {FLIGHTS_CTE}
SELECT 'aeropuerto_tabla' AS table_name, COUNT(*) AS row_count FROM flights
UNION ALL SELECT 'aeropuerto_detalles_tabla', COUNT(*) FROM airport_registry"""

CAR_RENTAL_FULL_REFRESH_SQL = f"""WITH {RENTALS_CTE}
SELECT 'car_rental_analytics' AS table_name, COUNT(*) AS row_count FROM rentals"""

# Query name -> reference statement.
REFERENCE_SQL = {
    "domestic_flights_load": DOMESTIC_FLIGHTS_LOAD_SQL,
    "airport_details_load": AIRPORT_DETAILS_LOAD_SQL,
    "flights_with_airports": FLIGHTS_WITH_AIRPORTS_SQL,
    "top_airlines_by_passengers": TOP_AIRLINES_BY_PASSENGERS_SQL,
    "catalog_top_airlines": TOP_AIRLINES_BY_PASSENGERS_SQL,
    "top_aircraft_by_flights": TOP_AIRCRAFT_BY_FLIGHTS_SQL,
    "top_airports_by_passengers": TOP_AIRPORTS_BY_PASSENGERS_SQL,
    "passengers_by_province": PASSENGERS_BY_PROVINCE_SQL,
    "movements_by_class_and_type": MOVEMENTS_BY_CLASS_AND_TYPE_SQL,
    "airline_monthly_passengers": AIRLINE_MONTHLY_PASSENGERS_SQL,
    "airline_market_share_by_month": AIRLINE_MARKET_SHARE_BY_MONTH_SQL,
    "airline_rank_by_month": AIRLINE_RANK_BY_MONTH_SQL,
    "month_over_month_airline_growth": MONTH_OVER_MONTH_AIRLINE_GROWTH_SQL,
    "daily_passengers_by_airport": DAILY_PASSENGERS_BY_AIRPORT_SQL,
    "rolling_7day_airport_passengers": ROLLING_7DAY_AIRPORT_PASSENGERS_SQL,
    "weekday_passengers": WEEKDAY_PASSENGERS_SQL,
    "busiest_hours": BUSIEST_HOURS_SQL,
    "airline_fleet_mix": AIRLINE_FLEET_MIX_SQL,
    "airline_name_variants": AIRLINE_NAME_VARIANTS_SQL,
    "route_passengers": ROUTE_PASSENGERS_SQL,
    "route_passenger_km": ROUTE_PASSENGER_KM_SQL,
    "airport_registry_duplicates": AIRPORT_REGISTRY_DUPLICATES_SQL,
    "airports_by_province_and_type": AIRPORTS_BY_PROVINCE_AND_TYPE_SQL,
    "flight_quality_report": FLIGHT_QUALITY_REPORT_SQL,
    "flight_bad_rows_quarantine": FLIGHT_BAD_ROWS_QUARANTINE_SQL,
    "copied_flight_lines": COPIED_FLIGHT_LINES_SQL,
    "redelivered_extracts": REDELIVERED_EXTRACTS_SQL,
    "late_flight_rows": LATE_FLIGHT_ROWS_SQL,
    "unmatched_airport_codes": UNMATCHED_AIRPORT_CODES_SQL,
    "domestic_share_by_airport": DOMESTIC_SHARE_BY_AIRPORT_SQL,
    "international_movements_by_foreign_end": INTERNATIONAL_MOVEMENTS_BY_FOREIGN_END_SQL,
    "car_rentals_load": CAR_RENTALS_LOAD_SQL,
    "bottom_states_by_rentals": BOTTOM_STATES_BY_RENTALS_SQL,
    "top_models_by_rentals": TOP_MODELS_BY_RENTALS_SQL,
    "rentals_by_fuel_type": RENTALS_BY_FUEL_TYPE_SQL,
    "rate_and_rating_by_make": RATE_AND_RATING_BY_MAKE_SQL,
    "owner_fleet_sizes": OWNER_FLEET_SIZES_SQL,
    "top_cities_by_trips": TOP_CITIES_BY_TRIPS_SQL,
    "listings_unmatched_state": LISTINGS_UNMATCHED_STATE_SQL,
    "rental_exclusion_counts": RENTAL_EXCLUSION_COUNTS_SQL,
    "revenue_proxy_by_state": REVENUE_PROXY_BY_STATE_SQL,
    "vehicle_age_profile": VEHICLE_AGE_PROFILE_SQL,
    "rate_outliers_by_make": RATE_OUTLIERS_BY_MAKE_SQL,
    "model_share_within_make": MODEL_SHARE_WITHIN_MAKE_SQL,
    "state_trips_per_listing_rank": STATE_TRIPS_PER_LISTING_RANK_SQL,
    "duplicate_listing_rows": DUPLICATE_LISTING_ROWS_SQL,
    "route_month_over_month": ROUTE_MONTH_OVER_MONTH_SQL,
    "airline_route_share": AIRLINE_ROUTE_SHARE_SQL,
    "host_concentration_by_state": HOST_CONCENTRATION_BY_STATE_SQL,
    "airport_pair_balance": AIRPORT_PAIR_BALANCE_SQL,
    "monthly_partition_refresh": MONTHLY_PARTITION_REFRESH_SQL,
    "raw_landing": RAW_LANDING_SQL,
    "aviation_full_refresh": AVIATION_FULL_REFRESH_SQL,
    "car_rental_full_refresh": CAR_RENTAL_FULL_REFRESH_SQL,
}
