"""Which state's shape vehicle listings lie in, held against the state they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import stored

# Latitude is cut into bands of a quarter degree, so a point meets only the borders near it.
BANDS_PER_DEGREE = 4
NUMBER = r"([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)"
POINT = rf"\[\s*{NUMBER}\s*[,;]\s*{NUMBER}"
RING_END = r"\]\s*\]"


def _band(latitude):
    return F.floor(latitude * BANDS_PER_DEGREE)


def state_borders(states: DataFrame) -> DataFrame:
    """Border lines by latitude band: ``band`` and ``shapes``, an array of a state's code and
    its lines in that band.

    ``geo_shape`` is read as rings of [longitude, latitude] points, with commas or semicolons
    between them; text without points has no lines.  Level lines are left out, since a
    level ray never crosses them.
    """
    # Numbered before the rings are split off, so that all rings of a shape share its number.
    shapes = states.select(F.monotonically_increasing_id().alias("shape"), F.col("usps_state_abbreviation").alias("code"), "geo_shape")
    rings = shapes.select("shape", "code", F.explode(F.split("geo_shape", RING_END)).alias("ring"))
    axis = lambda group: F.transform(F.regexp_extract_all("ring", F.lit(POINT), F.lit(group)), lambda v: v.cast("double"))
    points = rings.select("shape", "code", F.arrays_zip(axis(1).alias("x"), axis(2).alias("y")).alias("points"))
    following = F.slice("points", 2, F.greatest(F.size("points") - 1, F.lit(0)))
    lines = (
        points.select("shape", "code", F.explode(F.arrays_zip(F.col("points").alias("a"), following.alias("b"))).alias("line"))
        .select("shape", "code", "line.a.x", "line.a.y", F.col("line.b.x").alias("to_x"), F.col("line.b.y").alias("to_y"))
        .where("y != to_y")
    )
    low, high = F.least("y", "to_y"), F.greatest("y", "to_y")
    line = F.struct(low.alias("low"), high.alias("high"), "x", "y", ((F.col("to_x") - F.col("x")) / (F.col("to_y") - F.col("y"))).alias("slope"))
    return (
        lines.select("shape", "code", line.alias("line"), F.explode(F.sequence(_band(low), _band(high))).alias("band"))
        .groupBy("band", "shape", "code")
        .agg(F.collect_list("line").alias("lines"))
        .groupBy("band")
        .agg(F.collect_list(F.struct("code", "lines")).alias("shapes"))
    )


def listing_location_check(listings: DataFrame, states: DataFrame) -> DataFrame:
    """Listings by the state code they name and the state (``estado_mapa``) they lie in.

    A point lies in a shape when a ray to the east crosses its border an odd number of times.
    Shapes may overlap: a listing counts under each code that holds it, and under NULL where
    none does or a coordinate is missing.  The borders are written once, so the planner knows
    their size and broadcasts them where that is safe; listings are then counted in one pass.
    """
    x, y = F.col("location_longitude"), F.col("location_latitude")
    placed = listings.select("location_state", x, y, F.when(y.between(-90, 90) & x.between(-360, 360), _band(y)).alias("band"))

    def crossed(line):
        return (line["low"] <= y) & (y < line["high"]) & (x < line["x"] + (y - line["y"]) * line["slope"])

    holding = F.filter("shapes", lambda shape: F.size(F.filter(shape["lines"], crossed)) % 2 == 1)
    codes = F.array_distinct(F.transform(holding, lambda shape: shape["code"]))
    return (
        placed.join(stored(state_borders(states), "state-borders"), "band", "left")
        .select("location_state", F.explode_outer(codes).alias("estado_mapa"))
        .groupBy("location_state", "estado_mapa")
        .agg(F.count(F.lit(1)).alias("listings"))
        .withColumn("coincide", F.coalesce(F.col("location_state") == F.col("estado_mapa"), F.lit(False)))
    )
