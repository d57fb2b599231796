"""Fair daily rates for vehicle listings, from a model that extreme prices don't mislead.

A rate is estimated as a product: the median of all rates, times one factor for the vehicle's type,
its make, its model and its year.  Factors are fitted one after the other, each as the median of what
the estimate so far leaves unexplained, so a few absurd prices move nothing.  A factor that rests on
few listings is drawn towards 1.

Hosts are dealt into two halves, each with a model of its own, and a listing is judged by the other
half's model.  So no host's prices influence the estimates for that host.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.relational import small_side
from tablekit.session import stored

MODEL_TABLE = "listing_rate_factors"
# Columns whose joint values get a factor, in the order in which they are fitted.
STEPS = [[], ["vehicle_type"], ["vehicle_make"], ["vehicle_make", "vehicle_model"], ["vehicle_year"]]
# Listings at which a factor counts half.
HALF_WEIGHT = 50
# Ways to deal hosts into halves, of which the most even one is taken.
DEALS = 16
ACCURACY = 1000


def _half(deal: int) -> Column:
    return F.pmod(F.xxhash64("owner_id", F.lit(deal)), F.lit(2)).cast("int")


def _even_deal(listings: DataFrame) -> int:
    """The deal that splits the listings most evenly, so that neither half lacks hosts."""
    sums = listings.agg(F.count(F.lit(1)).alias("all"), *[F.sum(_half(deal)).alias(str(deal)) for deal in range(DEALS)]).first()
    return min(range(DEALS), key=lambda deal: abs(2 * (sums[str(deal)] or 0) - sums["all"]))


def _key(columns: list[str]) -> Column:
    return F.to_json(F.struct(*columns)) if columns else F.lit("{}")


def _with_factor(listings: DataFrame, factors: DataFrame, step: int, half: Column) -> DataFrame:
    """``estimate`` times the factor of a step in the model of ``half``; unknown values have factor 1."""
    own = factors.where(F.col("step") == step).select(F.col("half").alias("_half"), F.col("value").alias("_value"), "factor")
    met = listings.withColumn("_half", half).withColumn("_value", _key(STEPS[step]))
    estimate = F.col("estimate") * F.coalesce("factor", F.lit(1.0))
    return met.join(small_side(own), ["_half", "_value"], "left").withColumn("estimate", estimate).drop("_half", "_value", "factor")


def fit_rate_factors(listings: DataFrame) -> DataFrame:
    """The model: ``deal``, ``half``, ``step``, ``value`` (of the step's columns, as JSON) and ``factor``.

    Rates that are null or not above zero teach nothing.
    """
    columns = sorted({c for step in STEPS for c in step})
    priced = stored(listings.select("owner_id", "rate_daily", *columns).where("rate_daily > 0"), "rate-estimates")
    deal = _even_deal(priced)
    fitted, rows = [], priced.withColumn("estimate", F.lit(1.0))
    for step, of in enumerate(STEPS):
        weight = F.col("n") / (F.col("n") + HALF_WEIGHT) if of else F.lit(1.0)
        factors = stored(
            rows.groupBy(_half(deal).alias("half"), _key(of).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(F.col("rate_daily") / F.col("estimate"), 0.5, ACCURACY).alias("median"))
            .select(F.lit(deal).alias("deal"), "half", F.lit(step).alias("step"), "value", F.pow("median", weight).alias("factor")),
            "rate-estimates",
        )
        fitted.append(factors)
        rows = _with_factor(rows, factors, step, _half(deal))
    return functools.reduce(DataFrame.unionByName, fitted)


def estimate_rates(listings: DataFrame, factors: DataFrame) -> DataFrame:
    """Listings, old or new, with ``tarifa_estimada`` from the model that their host had no part in.

    If the other half of the hosts taught nothing, the estimate is 1.
    """
    first = factors.select("deal").first()
    other = 1 - _half(first["deal"] if first else 0)
    columns = ["owner_id", "vehicle_make", "vehicle_model", "vehicle_year", "rate_daily"]
    rows = listings.select(*columns, "vehicle_type").withColumn("estimate", F.lit(1.0))
    for step in range(len(STEPS)):
        rows = _with_factor(rows, factors, step, other)
    return rows.select(*columns, F.col("estimate").alias("tarifa_estimada"))
