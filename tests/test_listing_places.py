"""Listings placed in state shapes, on made-up squares."""

from __future__ import annotations

from tablekit.plans.listing_places import listing_location_check


def square(low: float, high: float) -> str:
    corners = [(low, low), (high, low), (high, high), (low, high), (low, low)]
    return "[" + ", ".join(f"[{x}, {y}]" for x, y in corners) + "]"


def test_listings_count_under_every_shape_that_holds_them(spark):
    shape = '{{"type": "Polygon"; "coordinates": [{}]}}'
    states = [
        ("AA", shape.format(square(0, 10) + ", " + square(4, 6))),
        ("BB", shape.format(square(-3.5, 2)).replace("],", "];")),
        ("BB", shape.format(square(-3.5, 2))),
        ("CC", None),
        ("DD", "no shape"),
    ]
    listings = [
        ("AA", 8.0, 8.0),
        ("AA", 8.0, 8.0),
        ("aa", 8.0, 7.0),
        ("AA", 5.0, 5.0),
        (None, 1.0, 1.0),
        ("BB", -3.0, 0.1),
        ("BB", None, 1.0),
        ("BB", 1.0, float("nan")),
    ]
    got = listing_location_check(
        spark.createDataFrame(listings, "location_state string, location_longitude double, location_latitude double"),
        spark.createDataFrame(states, "usps_state_abbreviation string, geo_shape string"),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("AA", "AA", 2, True),
        ("aa", "AA", 1, False),
        ("AA", None, 1, False),
        (None, "AA", 1, False),
        (None, "BB", 1, False),
        ("BB", "BB", 1, True),
        ("BB", None, 2, False),
    }
