"""Operators on paths that small inputs do not reach by themselves: the de-duplication
fallback for many redelivered files, the distributed rank, unbounded small sides."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tablekit.jobs import common
from tablekit.operators import relational
from tablekit.operators.ranking import rank_desc
from tablekit.plans import flights as flight_plan
from tablekit.sources.landing import land_flight_extracts, read_landed_extracts


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedupe_by_join_equals_dedupe_by_names(spark, data_root, monkeypatch):
    lines = common.flight_lines(spark, f"{data_root}/odd")
    by_names = _bag(flight_plan.distinct_lines(lines))
    # More redelivered files than the name filter takes: the summary join is used.
    monkeypatch.setattr(flight_plan, "redelivered_files", lambda df, limit=0: None)
    by_join = _bag(flight_plan.distinct_lines(lines))
    assert by_join == by_names
    assert sum(by_names.values()) == lines.select("source_file", "source_line").distinct().count()


def test_rank_desc_matches_brute_force(spark):
    # Made-up values with many ties and NULLs, spread over several range partitions.
    rng = random.Random(7)
    values = [(i, rng.choice([None, 1.0, 2.5, 2.5, 3.0, 7.0, 7.0, 7.0, 10.0]) if i % 3 else float(i % 11)) for i in range(500)]
    df = spark.createDataFrame(values, "id int, v double")
    got = {r.id: r.puesto for r in rank_desc(df, "v", partitions=6).collect()}
    for i, v in values:
        if v is None:
            assert got[i] is None
        else:
            assert got[i] == 1 + sum(1 for _, w in values if w is not None and w > v)


def test_long_values_count_in_full_for_a_broadcast(spark):
    """Ten rows are few, but their arrays and texts are long."""
    rows = spark.range(10).withColumns({"spans": F.expr("transform(sequence(1, 1000), i -> struct(i, 'four'))"), "note": F.repeat(F.lit("x"), 5000)})
    hinted = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert not hinted(relational.small_side(rows, max_bytes=100_000)) and hinted(relational.small_side(rows, max_bytes=1_000_000))
    assert not hinted(relational.small_side(rows.select("note"), max_bytes=40_000))
    assert hinted(relational.small_side(rows.where("false"), max_bytes=0)) and hinted(relational.small_side(rows.select("id"), max_bytes=400))


def test_small_side_beyond_its_bound_is_not_broadcast(spark):
    facts = spark.range(1000).withColumn("k", F.col("id") % 10)
    dim = spark.range(10).withColumnRenamed("id", "k").withColumn("name", F.concat(F.lit("n"), F.col("k")))
    side = relational.small_side(dim, max_bytes=5)
    joined = facts.join(side, "k")
    assert joined.count() == 1000
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
    bounded = facts.join(relational.small_side(dim, max_bytes=50_000), "k")
    assert "broadcast" in bounded._jdf.queryExecution().optimizedPlan().toString().lower()


def test_flights_come_from_the_first_delivery_only(spark, scratch):
    # Made-up lines: the second delivery of a file corrects one line and adds another.
    line = lambda file, number, landed, people, kind="Doméstico": (file, number, landed, "01/02/2022", kind, people)
    early, late = datetime(2022, 3, 1), datetime(2022, 3, 5)
    rows = [line("a", 2, early, "10"), line("a", 3, early, "20"), line("a", 4, early, "5", "Internacional")]
    rows += [line("a", 2, late, "11"), line("a", 5, late, "40"), line("b", 2, late, "7")]
    given = ["source_file string", "source_line long", "landed_at timestamp_ntz", "fecha string", "clasificacion_vuelo string", "pasajeros string"]
    lines = spark.createDataFrame(rows, ", ".join(given))
    for name in set(flight_plan.FLIGHT_BUSINESS_COLUMNS) - set(lines.columns):
        lines = lines.withColumn(name, F.lit("x"))
    assert sorted(r.pasajeros for r in flight_plan.domestic_flights(lines).collect()) == [7, 10, 20]
    landed = f"{scratch}/first-deliveries"
    land_flight_extracts(lines, landed, flight_plan.FLIGHT_SOURCE_HEADERS)
    again = read_landed_extracts(spark, landed, flight_plan.FLIGHT_SOURCE_HEADERS)
    assert sorted(r.pasajeros for r in flight_plan.domestic_flights(again, deduplicate=False).collect()) == [7, 10, 20]
