"""Monthly passengers of each airline, three months ahead.

An airline's level is the mean of its past months, of which recent ones weigh more.  How much
more is the fitted part: the rate with the smallest error over earlier quarters, each
forecast from the months before it alone.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import stored
from tablekit.sources.files import write_table

log = logging.getLogger(__name__)

# Share by which a month's weight shrinks with each month of age; 1 repeats the last month.
RATES = (0.05, 0.1, 0.2, 0.4, 1.0)
# Months ahead, and known months held back to measure the error.
STEPS = 3
# Earlier quarters over which the rates are compared.
TRIALS = 8

MODEL, ERROR = "passenger_forecast_model", "passenger_forecast_error"


def monthly_passengers(flights: DataFrame) -> DataFrame:
    """Passengers by airline and month, months counted from year 0; undated rows are left out."""
    month = (F.year("fecha") * 12 + F.month("fecha") - 1).alias("month")
    return flights.where("fecha IS NOT NULL").groupBy("aerolinea_nombre", month).agg(F.coalesce(F.sum("pasajeros"), F.lit(0)).alias("passengers"))


def levels(monthly: DataFrame, origins: list[int], first: int) -> DataFrame:
    """Level of each airline before each of the origin months, for every rate, with the totals
    of the months that follow in ``actual`` and the airline's first month in ``since``."""
    numbers = lambda values: F.explode(F.array(*map(F.lit, values)))
    rows = monthly.withColumn("origin", numbers(origins)).withColumn("rate", numbers(RATES))
    age = F.col("origin") - 1 - F.col("month")
    kept = 1 - F.col("rate")
    total = F.sum(F.when(age >= 0, F.col("passengers") * F.pow(kept, age)))
    months = [F.sum(F.when(age == -1 - step, F.col("passengers")).otherwise(0)) for step in range(STEPS)]
    return (
        rows.groupBy("aerolinea_nombre", "origin", "rate")
        .agg(total.alias("level"), F.array(*months).alias("actual"), F.min("month").alias("since"))
        .where("since < origin")
        .withColumn("level", F.greatest(F.col("level") * F.col("rate") / (1 - F.pow(kept, F.col("origin") - first)), F.lit(0.0)))
    )


def forecast_passengers(flights: DataFrame, root: str) -> DataFrame:
    """Expected and known passengers of each airline for the last three months and the next three.

    The known months are forecast from earlier ones only.  Airlines without a row before them
    are left out.  Keeps the levels and the rate as the model under ``root``, and the error on
    the known months beside that of repeating the month before them.
    """
    monthly = stored(monthly_passengers(flights), "monthly-passengers")
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    first, last = first or 0, last or 0
    held_back, ahead = last - STEPS + 1, last + 1
    trials = [month for k in range(1, TRIALS + 1) if (month := held_back - k * STEPS) > first]
    fits = stored(levels(monthly, [*trials, held_back, ahead], first), "passenger-levels")

    miss = F.aggregate("actual", F.lit(0.0), lambda total, known: total + F.abs(known - F.col("level")))
    ranked = fits.where(F.col("origin") < held_back).groupBy("rate").agg(F.sum(miss).alias("error")).orderBy("error", "rate")
    best = ranked.first()
    rate = best["rate"] if best else RATES[len(RATES) // 2]
    model = fits.where((F.col("rate") == rate) & (F.col("origin") >= held_back) & (F.col("since") < held_back))
    write_table(model.select("aerolinea_nombre", "origin", "rate", "level"), posixpath.join(root, MODEL))

    date = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    result = (
        model.select("aerolinea_nombre", "origin", "level", F.posexplode("actual").alias("step", "known"))
        .withColumn("month", F.col("origin") + F.col("step"))
        .select("aerolinea_nombre", date.alias("mes"), F.when(F.col("month") <= last, F.col("known")).alias("pasajeros"), F.col("level").alias("pronostico"))
    )
    # The rate 1 repeats the month before the known ones.
    repeated = fits.where((F.col("rate") == 1) & (F.col("origin") == held_back))
    errors = (
        model.where(F.col("origin") == held_back).agg(F.sum(miss).alias("error"))
        .join(repeated.agg(F.sum(miss).alias("error_repeated_month")), how="cross")
    )
    path = posixpath.join(root, ERROR)
    write_table(errors, path)
    log.info("Passenger forecast, rate %s: %s", rate, errors.sparkSession.read.parquet(path).first())
    return result
