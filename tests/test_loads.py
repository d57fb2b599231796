"""Loads, landing, refreshes, model training and JDBC reads: reruns and round trips."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.jobs import aviation, common
from tablekit.jobs import rentals as rentals_jobs
from tablekit.plans import aviation_reports, modeling
from tablekit.plans import rentals as rental_plan
from tablekit.plans.flights import FLIGHT_SOURCE_HEADERS, domestic_flights
from tablekit.plans.loads import aviation_full_refresh, car_rental_full_refresh, write_newest_first
from tablekit.plans.rentals import car_rentals
from tablekit.sources.files import export_report, read_delimited, register_table, run_sql, write_table
from tablekit.sources.landing import land_flight_extracts, landed_deliveries, read_landed_extracts


def _fresh(scratch: str, name: str) -> str:
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_write_table_replaces_and_counts(spark, scratch):
    path = _fresh(scratch, "table")
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    assert write_table(df, path) == 10
    assert write_table(df.limit(3), path) == 3
    assert spark.read.parquet(path).count() == 3


def test_register_table_and_sql(spark, scratch):
    path = _fresh(scratch, "registered")
    write_table(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), path)
    name = register_table(spark, "registered_probe", path, database="probe_db")
    assert spark.sql(f"SELECT SUM(v) FROM {name}").first()[0] == 3
    write_table(spark.createDataFrame([("c", 5)], "k string, v int"), path)
    register_table(spark, "registered_probe", path, database="probe_db")
    assert spark.sql(f"SELECT SUM(v) FROM {name}").first()[0] == 5


def test_report_export_is_one_ordered_file(spark, scratch):
    # Made-up names, one with non-ASCII letters to check the UTF-8 output.
    path = _fresh(scratch, "report")
    ranked = spark.createDataFrame([("Línea Ñ", 9), ("b", 5), ("a", 5)], "name string, n long").orderBy(
        F.desc("n"), "name"
    )
    export_report(ranked, path)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0]), encoding="utf-8") as f:
        assert f.read().splitlines() == ["name,n", "Línea Ñ,9", "a,5", "b,5"]


def test_landing_rerun_and_redelivery(spark, scratch, sf001):
    lines = common.flight_lines(spark, sf001)
    raw = _fresh(scratch, "raw")
    first = _bag(land_flight_extracts(lines, raw, FLIGHT_SOURCE_HEADERS))
    again = _bag(land_flight_extracts(lines, raw, FLIGHT_SOURCE_HEADERS))
    assert first == again
    landed = read_landed_extracts(spark, raw, FLIGHT_SOURCE_HEADERS)
    direct = domestic_flights(lines)
    assert _bag(domestic_flights(landed, deduplicate=False)) == _bag(direct)
    # Every field lands unchanged, spaces and empty strings included.
    raw_values = lines.select("clasificacion_vuelo", "aeronave").distinct()
    landed_values = landed.select("clasificacion_vuelo", "aeronave").distinct()
    assert raw_values.exceptAll(landed_values).count() == 0


def test_aviation_refresh_is_idempotent_and_follows_changes(spark, scratch, data_root):
    raw, warehouse = _fresh(scratch, "raw"), _fresh(scratch, "wh")
    sf = os.path.join(data_root, "sf0.001")
    lines = common.flight_lines(spark, sf)
    registry = common.airport_registry(spark, sf)
    once = _bag(aviation_full_refresh(spark, lines, registry, raw, warehouse))
    twice = _bag(aviation_full_refresh(spark, lines, registry, raw, warehouse))
    assert once == twice
    table = spark.table("aeropuerto_tabla")
    assert table.count() == dict(once)["aeropuerto_tabla"]
    # A changed airport list replaces the earlier one; nothing of it is left.
    smaller = registry.limit(5)
    counts = dict(_bag(aviation_full_refresh(spark, lines, smaller, raw, warehouse)))
    assert counts["aeropuerto_detalles_tabla"] == 5
    assert spark.table("aeropuerto_detalles_tabla").count() == 5


def test_rental_refresh_counts(spark, scratch, data_root):
    sf = os.path.join(data_root, "sf0.001")
    listings, states = common.car_listings(spark, sf), common.us_states(spark, sf)
    raw, warehouse = _fresh(scratch, "raw"), _fresh(scratch, "wh")
    counts = dict(_bag(car_rental_full_refresh(spark, listings, states, raw, warehouse)))
    assert counts == {"car_rental_analytics": car_rentals(listings, states).count()}
    assert _bag(spark.table("car_rental_analytics")) == _bag(car_rentals(listings, states))


def test_typed_scan_infers_numbers(spark, scratch):
    path = _fresh(scratch, "typed")
    os.makedirs(path)
    with open(os.path.join(path, "x.csv"), "w", encoding="utf-8") as f:
        f.write("a,b,c\n1,2.5,x\n3,,y\n")
    df = read_delimited(spark, path, infer=True)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]


def test_rate_model_matches_least_squares(spark, scratch, sf001):
    rentals = car_rentals(common.car_listings(spark, sf001), common.us_states(spark, sf001))
    got = dict(
        _bag(modeling.train_rate_model(rentals, _fresh(scratch, "model"), _fresh(scratch, "coef")))
    )
    rows = rentals.select(*modeling.RATE_FEATURES, modeling.RATE_LABEL).collect()
    x = np.array([[1.0] + [float(r[c]) for c in modeling.RATE_FEATURES] for r in rows])
    y = np.array([float(r[modeling.RATE_LABEL]) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    residual = y - x @ beta
    r2 = 1 - residual @ residual / ((y - y.mean()) @ (y - y.mean()))
    for term, value in zip(["intercept", *modeling.RATE_FEATURES], beta):
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-8)
    assert got["r2"] == pytest.approx(r2, rel=1e-9)


def test_typed_listing_scan_round_trip(spark, sf001):
    from tablekit.jobs import rentals as rental_jobs

    typed = rental_jobs.typed_listing_scan(spark, sf001)
    types = {f.name: f.dataType.simpleString() for f in typed.schema.fields}
    assert types["renterTripsTaken"] == "int" and types["rate.daily"] == "int"
    assert types["location.latitude"] == "double"
    source = common.car_listings(spark, sf001)
    got = typed.selectExpr("`owner.id` AS o", "`renterTripsTaken` AS t", "`rate.daily` AS r")
    want = source.selectExpr("owner_id AS o", "rentertripstaken AS t", "rate_daily AS r")
    assert _bag(got) == _bag(want)


def test_ranked_report_jobs_export_what_they_return(spark, sf001):
    import csv
    import glob

    from tablekit.jobs import aviation as aviation_jobs
    from tablekit.jobs import rentals as rental_jobs

    root = common.output_root(spark, None)
    for job, name in [
        (aviation_jobs.top_airlines_by_passengers, "top_airlines_by_passengers"),
        (rental_jobs.top_models_by_rentals, "top_models_by_rentals"),
    ]:
        ranked = [tuple("" if v is None else str(v) for v in r) for r in job(spark, sf001, root).collect()]
        files = glob.glob(os.path.join(common.report_path(root, name).replace("file:", ""), "*.csv"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8", newline="") as f:
            rows = list(csv.reader(f))
        assert [tuple(r) for r in rows[1:]] == ranked


def test_refresh_in_one_root_keeps_nothing_of_the_run_before(spark, data_root, sf001):
    from tablekit.jobs import aviation as aviation_jobs
    from tablekit.jobs import loads as load_jobs

    root = common.output_root(spark, None)
    load_jobs.aviation_refresh(spark, os.path.join(data_root, "sf0.001"), root)
    load_jobs.aviation_refresh(spark, sf001, root)
    table = spark.table(f"{common.database_of(root)}.aeropuerto_tabla")
    assert _bag(table) == _bag(aviation_jobs.domestic_flights_load(spark, sf001))


def test_loads_side_by_side_keep_their_own_rows(spark, data_root, sf001):
    from concurrent.futures import ThreadPoolExecutor

    from tablekit.jobs import aviation as aviation_jobs

    sources = [os.path.join(data_root, "sf0.001"), sf001]
    with ThreadPoolExecutor(2) as pool:
        loaded = list(pool.map(lambda source: aviation_jobs.domestic_flights_load(spark, source), sources))
    for source, table in zip(sources, loaded):
        assert table.count() == aviation_jobs._flights(spark, source).count()


def test_rows_without_a_date_are_spread_and_come_last(spark):
    from tablekit.plans.loads import write_newest_first

    rows = spark.range(40_000).selectExpr("IF(id % 10 = 0, date_add(DATE'2022-01-01', CAST(id % 300 AS INT)), NULL) AS fecha", "id AS n")
    path = common.table_path(common.output_root(spark, None), "spread")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_newest_first(rows, "fecha", path, "spread")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(path).selectExpr("_metadata.file_name AS f", "fecha").groupBy("f").agg(
        F.min("fecha").alias("low"), F.max("fecha").alias("high"), F.count_if(F.col("fecha").isNull()).alias("none")
    ).orderBy("f").collect()
    assert sum(r["none"] > 0 for r in files) >= 3
    dated = [r for r in files if r["high"]]
    assert all(a["low"] >= b["high"] for a, b in zip(dated, dated[1:]))


def test_a_failed_load_leaves_the_old_table(spark, scratch, data_root):
    sf, root = os.path.join(data_root, "sf0.001"), _fresh(scratch, "wh")
    before = _bag(rentals_jobs.car_rentals_load(spark, sf, root))
    broken = common.car_listings(spark, sf).withColumn("rating", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        car_rental_full_refresh(spark, broken, common.us_states(spark, sf), _fresh(scratch, "raw"), root, common.database_of(root))
    assert _bag(spark.table(f"{common.database_of(root)}.car_rental_analytics")) == before


def test_reports_rank_a_loaded_table_without_its_sources(spark, scratch, data_root):
    sf, root = os.path.join(data_root, "sf0.001"), _fresh(scratch, "wh")
    flights, rentals = aviation.domestic_flights_load(spark, sf, root), rentals_jobs.car_rentals_load(spark, sf, root)
    nowhere = _fresh(scratch, "no-sources")
    top = aviation.top_airlines_by_passengers(spark, nowhere, root).collect()
    assert top == aviation.catalog_top_airlines(spark, nowhere, root).collect()
    assert top == aviation_reports.top_airlines_by_passengers(flights).collect()
    assert aviation.top_aircraft_by_flights(spark, nowhere, root).first()[1] == flights.groupBy("aeronave").count().agg(F.max("count")).first()[0]
    assert rentals_jobs.top_models_by_rentals(spark, nowhere, root).collect() == rental_plan.top_models_by_rentals(rentals).collect()
    assert rentals_jobs.bottom_states_by_rentals(spark, nowhere, root).collect() == rental_plan.bottom_states_by_rentals(rentals).collect()


def test_sql_over_a_named_frame(spark):
    frame = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    assert run_sql(spark, "SELECT max(v) FROM {numbers} WHERE k < {limit}", numbers=frame, limit="b").first()[0] == 1


def test_written_flights_are_in_order_and_spread_evenly(spark, scratch):
    # Made-up rows: most share one date, some have none.
    rows = spark.range(4000).select(F.when(F.col("id") % 10 > 0, F.date_add(F.lit("2022-01-01"), F.when(F.col("id") % 3 == 0, F.col("id") % 7).otherwise(3).cast("int"))).alias("day"), "id")
    path = _fresh(scratch, "ordered")
    assert write_newest_first(rows, "day", path, "ordered") == 4000
    parts = [[r.day for r in spark.read.parquet(os.path.join(path, f)).collect()] for f in sorted(os.listdir(path)) if f.endswith(".parquet")]
    days = [str(day or "") for part in parts for day in part]
    assert days == sorted(days, reverse=True)
    assert len(parts) == 8 and max(map(len, parts)) < 700


def test_extracts_with_the_same_header_are_read_in_one_scan(spark, scratch):
    # Made-up lines in five files, two of which have their columns the other way round.
    lines = spark.createDataFrame(
        [(f"f{i}", 2, datetime(2022, 1, 1 + i), f"a;{i}", '"q"' if i else "") for i in range(5)],
        "source_file string, source_line long, landed_at timestamp_ntz, fecha string, aeronave string",
    )
    raw, headers = _fresh(scratch, "raw"), {"fecha": "Fecha", "aeronave": "Aeronave"}
    land_flight_extracts(lines.where("source_file < 'f3'"), raw, headers)
    land_flight_extracts(lines.where("source_file >= 'f3'"), raw, dict(reversed(headers.items())))
    landed = read_landed_extracts(spark, raw, headers)
    assert _bag(landed.select("source_file", "landed_at", "fecha", "aeronave")) == _bag(lines.drop("source_line"))
    assert landed._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 2


def test_long_deliveries_are_landed_in_stretches_and_compressed(spark, scratch):
    raw = _fresh(scratch, "stretches")
    texts = [f"'{name}; \"é\"' AS {name}" for name in FLIGHT_SOURCE_HEADERS]
    texts[0], texts[1], texts[2] = "NULL AS fecha", "'' AS hora_utc", "concat(' ', id, ' ') AS clase_vuelo"
    lines = spark.range(0, 2_000_000, 50_000, 1).selectExpr("'f' AS source_file", "id AS source_line", "timestamp_ntz'2022-01-01 00:00:00' AS landed_at", *texts)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would join such small stretches again
    try:
        land_flight_extracts(lines, raw, FLIGHT_SOURCE_HEADERS)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    files = [file for found in landed_deliveries(spark, raw).values() for file in found]
    assert len(files) > 1 and all(file.endswith(".gz") for file in files)
    landed = read_landed_extracts(spark, raw, FLIGHT_SOURCE_HEADERS)
    assert sorted(map(str, landed.select(*FLIGHT_SOURCE_HEADERS).collect())) == sorted(map(str, lines.select(*FLIGHT_SOURCE_HEADERS).collect()))
