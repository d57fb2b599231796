"""Published versions of the rental table, on made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from tablekit.plans.rental_publication import FAULTS_TABLE, RENTALS_TABLE, publish_rentals

HEADER = "rating,fuelType,renterTripsTaken,reviewCount,location.city,location.state,owner.id,rate.daily,vehicle.make,vehicle.model,vehicle.year"
ROW = "5,GAS,1,1,Town,{},1,{},Make,Model,2020"
BROKEN = [HEADER.replace("rating,", "")]


def export(*rates: int) -> list[str]:
    return [HEADER, *[ROW.format("AK", rate) for rate in rates], ROW.format("TX", 1)]


# By file, day and hour of landing.
DELIVERIES = {
    ("a.csv", 1, 9): BROKEN,
    ("a.csv", 2, 9): export(10),
    ("b.csv", 2, 9): BROKEN,
    ("b.csv", 2, 23): export(20, 21),
    ("a.csv", 4, 0): export(11, 12, 13),
    ("b.csv", 5, 0): BROKEN,
    ("a.csv", 7, 0): export(14),
    ("b.csv", 8, 0): export(22),
}


def test_readers_find_the_last_whole_version(spark, scratch):
    lines = spark.createDataFrame(
        [(f, dt.datetime(2022, 3, day, hour), n, text) for (f, day, hour), rows in DELIVERIES.items() for n, text in enumerate(rows, 1)],
        "source_file string, landed_at timestamp_ntz, source_line long, line string",
    )
    states = spark.createDataFrame([("AK", "Alaska"), ("TX", "Texas")], "usps_state_abbreviation string, official_name_state string")
    database = f"publications_{uuid.uuid4().hex[:8]}"
    root = os.path.join(scratch, database)
    day = lambda n: dt.date(2022, 3, n)
    want = [(day(2), False, 0), (day(3), True, 3), (day(5), True, 5), (day(6), False, 5), (day(8), False, 5), (day(9), True, 2)]
    table = f"{database}.{RENTALS_TABLE}"
    rates = lambda: sorted(r.rate_daily for r in spark.table(table).collect())
    runs = lambda until: sorted(map(tuple, publish_rentals(lines, states, root, database, until).collect()))

    assert runs(day(1)) == [] and runs(day(2)) == want[:1] and not spark.catalog.tableExists(table)
    assert runs(day(3)) == want[:2] and rates() == [10, 20, 21]
    assert runs(day(8)) == want[:5] and rates() == [11, 12, 13, 20, 21]
    faults = spark.read.parquet(os.path.join(root, FAULTS_TABLE)).collect()
    assert {(r.corrida, r.source_file, r.landed_at.day, *r.missing) for r in faults} == {
        (day(2), "a.csv", 1, "rating"),
        (day(6), "b.csv", 5, "rating"),
        (day(8), "b.csv", 5, "rating"),
    }
    files = spark.table(table).inputFiles()
    assert runs(day(8)) == want[:5] and spark.table(table).inputFiles() == files
    assert runs(None) == want and rates() == [14, 22]
