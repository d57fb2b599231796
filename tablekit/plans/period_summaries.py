"""Small daily summaries of each airline's traffic, merged into any longer period.

A summary holds the exact numbers of movements and passengers of an airline on a day, and
two mergeable sketches: one of the distinct routes, one of the passengers per movement.  They
are kept per day, so a day can be refreshed alone, and months, quarters and years are
answered without the flights.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.session import stored
from tablekit.sources.files import read_state

# 2**14 registers: a standard error of 0.8% of the distinct routes.
ROUTE_REGISTERS = 14
# Ranks of the passengers are off by less than 0.4%.
PASSENGER_DETAIL = 800
SUMMARY = "aerolinea_nombre string, movimientos bigint, pasajeros bigint, rutas binary, por_movimiento binary, fecha date"
PERIODS = {"mes": "month", "trimestre": "quarter", "anual": "year"}


def summarise_days(flights: DataFrame) -> DataFrame:
    """One summary per airline (as spelled, NULL one group) and day."""
    ends = F.array_sort(F.array("aeropuerto", "origen_destino"))
    route = F.when(F.col("aeropuerto").isNotNull() & F.col("origen_destino").isNotNull(), F.to_json(ends))
    return flights.where(F.col("fecha").isNotNull()).groupBy("fecha", "aerolinea_nombre").agg(
        F.count(F.lit(1)).alias("movimientos"),
        F.sum(F.col("pasajeros").cast("long")).alias("pasajeros"),
        F.hll_sketch_agg(route, ROUTE_REGISTERS).alias("rutas"),
        F.kll_sketch_agg_bigint(F.col("pasajeros").cast("long"), PASSENGER_DETAIL).alias("por_movimiento"),
    )


def store_summaries(flights: DataFrame, path: str, days: Sequence[date] | None = None) -> None:
    """Replace the stored summaries of the given days, or of all months that ``flights`` reaches.

    ``flights`` must have all flights of these days or months.  Summaries lie in one file per
    month; when single days are replaced, the other days of their months are copied as stored.
    A given day without flights is stored as a day without traffic.
    """
    month = F.trunc("fecha", "month")
    summaries = summarise_days(flights if days is None else flights.where(F.col("fecha").isin(list(days))))
    if days is not None:
        asked = flights.sparkSession.createDataFrame([(day,) for day in days], "fecha date").distinct()
        stored_days = read_state(flights.sparkSession, path, f"{SUMMARY}, mes date")
        others = stored_days.where(F.col("mes").isin([day.replace(day=1) for day in days]) & ~F.col("fecha").isin(list(days)))
        # Computed before the write, which replaces the files that it reads.
        summaries = stored(asked.join(summaries, "fecha", "left").unionByName(others.drop("mes")), "summaries")
    by_month = summaries.withColumn("mes", month).repartition("mes").write.mode("overwrite")
    by_month.option("partitionOverwriteMode", "dynamic").partitionBy("mes").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries; days without traffic are left out."""
    return spark.read.schema(SUMMARY).parquet(path).where("movimientos > 0")


def period_summaries(summaries: DataFrame) -> DataFrame:
    """Months, quarters and years of every airline, from its daily summaries alone."""
    periods = F.array(*[F.struct(F.lit(name).alias("periodo"), F.trunc("fecha", unit).alias("desde")) for name, unit in PERIODS.items()])
    merged = (
        summaries.withColumn("en", F.explode(periods))
        .groupBy("aerolinea_nombre", "en.periodo", "en.desde")
        .agg(
            F.sum("movimientos").alias("movimientos"),
            F.sum("pasajeros").alias("pasajeros"),
            F.hll_sketch_estimate(F.hll_union_agg("rutas")).cast("double").alias("rutas_aprox"),
            F.kll_merge_agg_bigint("por_movimiento").alias("por_movimiento"),
        )
    )
    at = lambda rank: F.kll_sketch_get_quantile_bigint("por_movimiento", F.lit(rank)).cast("int")
    return merged.select(
        "aerolinea_nombre", "periodo", "desde", "movimientos", "pasajeros", "rutas_aprox", at(0.5).alias("p50"), at(0.9).alias("p90")
    )
