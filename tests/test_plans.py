"""Physical plans: pruning, pushdown, join strategy, top-k and no row-at-a-time Python."""

from __future__ import annotations

import os

import pytest

from tablekit.jobs import common
from tablekit.plans import aviation_reports as reports
from tablekit.plans import rentals as rental_plan
from tablekit.plans.flight_quality import copied_flight_lines
from tablekit.plans.flights import FLIGHT_BUSINESS_COLUMNS, domestic_flights


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sources(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    return {
        "lines": common.flight_lines(spark, sf),
        "listings": common.car_listings(spark, sf),
        "states": common.us_states(spark, sf),
    }


def test_report_is_a_take_ordered_top_k(sources):
    plan = plan_text(reports.top_airlines_by_passengers(domestic_flights(sources["lines"])))
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(sources):
    df = reports.top_airlines_by_passengers(domestic_flights(sources["lines"]))
    df.collect()
    plan = plan_text(df)
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read_schemas
    assert not any("aeronave" in line or "hora_utc" in line for line in read_schemas)


def test_rental_lookup_is_broadcast_and_inner(sources):
    df = rental_plan.car_rentals(sources["listings"], sources["states"])
    df.collect()
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan
    assert "LeftOuter" not in plan


def test_filters_reach_the_scan(spark, sources):
    df = sources["listings"].where("rate_daily > 100").select("owner_id")
    df.collect()
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(rate_daily), GreaterThan(rate_daily,100)]" in plan


def test_first_deliveries_are_picked_without_a_shuffle(sources):
    df = domestic_flights(sources["lines"])
    df.collect()
    plan = plan_text(df)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "Exchange hashpartitioning" not in plan and "SortMergeJoin" not in plan


def test_top_hosts_are_limited_before_the_shuffle(sources):
    df = rental_plan.host_concentration_by_state(rental_plan.car_rentals(sources["listings"], sources["states"]))
    df.collect()
    plan = plan_text(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_copied_lines_are_found_without_moving_their_texts(spark):
    texts = {2: ["a", "b", None], 3: ["ab", "", None], 4: ["a", "b", ""], 5: ["a", "b", None], 6: [None, "a", "b"]}
    rows = [("f", n, *some, *["x"] * 8) for n, some in texts.items()] + [("g", 2, *texts[2], *["x"] * 8)]
    schema = ", ".join(["source_file string", "source_line long", *[f"{name} string" for name in FLIGHT_BUSINESS_COLUMNS]])
    lines = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_ntz'2022-01-01 00:00:00' AS landed_at")
    found = copied_flight_lines(lines)
    assert [tuple(r) for r in found.collect()] == [("f", 2, 2)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "aerolinea_nombre" in line]
