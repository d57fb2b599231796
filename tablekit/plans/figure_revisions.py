"""Monthly airline figures as published, and how redelivered extracts change them.

The figures at a moment come from the latest usable delivery of every extract file so far.  So a
delivery adds its sums when it lands and takes them back when the next one of its file lands.
Lines are summed once per delivery, and running totals of these few rows give every figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.plans.deliveries import delivered_flights, extract_deliveries
from tablekit.session import stored
from tablekit.sources.deliveries import usable

FIGURES_TABLE = "airline_monthly_figures"
FIGURE = ["aerolinea_nombre", "mes"]
MEASURES = ["pasajeros", "movimientos"]


def figure_changes(lines: DataFrame) -> DataFrame:
    """What the deliveries of each moment change in each figure: in all (``pasajeros``,
    ``movimientos``), and by redeliveries alone (``revised_...``).  Rows without a date are left out.
    """
    in_file = Window.partitionBy("source_file").orderBy("landed_at")
    again, following = F.lag("landed_at").over(in_file).isNotNull(), F.lead("landed_at").over(in_file)
    change = lambda landed, sign, revises: F.struct(landed.alias("landed_at"), F.lit(sign).alias("sign"), revises.alias("revises"))
    changes = F.array(change(F.col("landed_at"), 1, again), change(following, -1, F.lit(True)))
    deliveries = usable(extract_deliveries(lines)).withColumn("changes", changes)
    month = F.trunc("fecha", "month")
    summed = (
        delivered_flights(lines, deliveries, ("changes",))
        .where("fecha IS NOT NULL")
        .groupBy("aerolinea_nombre", month.alias("mes"), "changes")
        .agg(F.sum("pasajeros").alias("pasajeros"), F.count(F.lit(1)).alias("movimientos"))
    )
    signed = summed.withColumn("change", F.explode("changes")).where("change.landed_at IS NOT NULL")
    revised = F.when(F.col("change.revises"), F.col("change.sign")).otherwise(0)
    return signed.groupBy(*FIGURE, "change.landed_at").agg(
        *[F.sum(F.col(m) * F.col("change.sign")).alias(m) for m in MEASURES],
        *[F.sum(F.col(m) * revised).alias(f"revised_{m}") for m in MEASURES],
    )


def monthly_figures(changes: DataFrame) -> DataFrame:
    """The figures after all deliveries."""
    return changes.groupBy(*FIGURE).agg(*[F.sum(m).alias(m) for m in MEASURES]).where("movimientos > 0")


def revisions(changes: DataFrame) -> DataFrame:
    """Figures that redeliveries changed, before and after, for each moment at which some landed."""
    so_far = Window.partitionBy(*FIGURE).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = {m: F.sum(m).over(so_far) for m in MEASURES}
    return (
        changes.select("landed_at", *FIGURE, *[f"revised_{m}" for m in MEASURES], *[after[m].alias(f"{m}_despues") for m in MEASURES])
        .where(" OR ".join(f"revised_{m} != 0" for m in MEASURES))
        .select(
            "landed_at",
            *FIGURE,
            *[c for m in MEASURES for c in ((F.col(f"{m}_despues") - F.col(f"revised_{m}")).alias(f"{m}_antes"), F.col(f"{m}_despues"))],
        )
    )


def stored_changes(lines: DataFrame) -> DataFrame:
    """The changes, computed once for the figures and their revisions."""
    return stored(figure_changes(lines), "figure-changes")
