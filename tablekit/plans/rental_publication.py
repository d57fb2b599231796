"""The rental table as published every midnight from delivered listing exports.

A run takes the latest delivery so far of every file.  If one of them is unusable the run fails, and
readers keep the version of the last successful run.  A new version is built beside the published one
and takes its place under the same name in one step.

A call makes up for all runs since the first delivery.  Whether a run succeeds, and with how many
rows, follows from sums per delivery, so only the last successful version is built.
"""

from __future__ import annotations

import posixpath
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.plans.deliveries import LISTING_HEADERS, LISTING_SEPARATOR
from tablekit.plans.loads import RENTALS_TABLE
from tablekit.plans.rentals import car_rentals
from tablekit.session import stored
from tablekit.sources.deliveries import DELIVERY, bind_lines, find_deliveries, usable
from tablekit.sources.files import new_version, register_table, write_table

RUNS_TABLE = "rental_publications"
FAULTS_TABLE = "rental_publication_faults"


def _rentals(lines: DataFrame, states: DataFrame, deliveries: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return car_rentals(bind_lines(lines, deliveries, LISTING_HEADERS, LISTING_SEPARATOR, carry), states, carry=carry)


def deliveries_in_force(lines: DataFrame, states: DataFrame) -> DataFrame:
    """Deliveries that some run takes, from run ``corrida`` until before run ``hasta`` (null: still),
    with the rows that each gives."""
    found = find_deliveries(lines, list(LISTING_HEADERS.values()), LISTING_SEPARATOR)
    found = stored(found.withColumn("corrida", F.date_add(F.to_date("landed_at"), 1)), "deliveries")
    last_of_day = F.row_number().over(Window.partitionBy("source_file", "corrida").orderBy(F.desc("landed_at"))) == 1
    following = F.lead("corrida").over(Window.partitionBy("source_file").orderBy("corrida"))
    taken = found.withColumn("last", last_of_day).where("last").drop("last").withColumn("hasta", following)
    rows = _rentals(lines, states, usable(taken).drop("corrida", "hasta"), tuple(DELIVERY)).groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("filas"))
    return stored(taken.join(rows, DELIVERY, "left").fillna(0, "filas"), "deliveries")


def publication_runs(in_force: DataFrame) -> DataFrame:
    """Each run with ``publicada`` and ``filas``, the rows that readers find after it."""
    faulty = (F.size("missing") > 0).cast("int")
    change = lambda day, sign: F.struct(F.col(day).alias("corrida"), (faulty * sign).alias("faulty"), (F.col("filas") * sign).alias("filas"))
    changes = in_force.select(F.explode(F.array(change("corrida", 1), change("hasta", -1))).alias("change")).where("change.corrida IS NOT NULL")
    # One row per day, so the running totals fit one task.
    so_far = Window.orderBy("corrida").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        changes.groupBy("change.corrida")
        .agg(F.sum("change.faulty").alias("faulty"), F.sum("change.filas").alias("filas"))
        .select("corrida", (F.sum("faulty").over(so_far) == 0).alias("publicada"), F.sum("filas").over(so_far).alias("filas"))
        .withColumn("filas", F.coalesce(F.last(F.when(F.col("publicada"), F.col("filas")), ignorenulls=True).over(so_far), F.lit(0).cast("long")))
    )


def run_faults(in_force: DataFrame, runs: DataFrame) -> DataFrame:
    """Unusable deliveries by the runs that they made fail, with the columns that they lack."""
    last = runs.agg(F.max("corrida")).first()[0]
    days = F.sequence("corrida", F.coalesce(F.date_sub("hasta", 1), F.lit(last).cast("date")))
    return in_force.where(F.size("missing") > 0).select(F.explode(days).alias("corrida"), *DELIVERY, "missing").join(runs, "corrida", "left_semi")


def publish_rentals(lines: DataFrame, states: DataFrame, root: str, database: str, until: date | None = None) -> DataFrame:
    """Bring the published rental table to the last midnight before ``until`` (now, if not given);
    return all runs so far.

    The runs are kept as a table, written after the version that they tell of: a call that was stopped
    is made good by the next one.  A repeated call finds its version published and leaves it alone.
    """
    spark = lines.sparkSession
    lines = lines.where(F.to_date("landed_at") < (F.lit(until) if until else F.current_date()))
    in_force = deliveries_in_force(lines, states)
    runs = stored(publication_runs(in_force), "deliveries")
    published = lambda table: table.where("publicada").agg(F.max("corrida")).first()[0]
    latest, ledger = published(runs), f"{database}.{RUNS_TABLE}"
    if latest and not (spark.catalog.tableExists(ledger) and published(spark.table(ledger)) == latest):
        taken = in_force.where((F.col("corrida") <= F.lit(latest)) & (F.coalesce(F.col("hasta") > F.lit(latest), F.lit(True))))
        path = new_version(root, RENTALS_TABLE)
        write_table(_rentals(lines, states, taken.drop("corrida", "hasta", "filas")), path, RENTALS_TABLE)
        register_table(spark, RENTALS_TABLE, path, database)
    write_table(run_faults(in_force, runs), posixpath.join(root, FAULTS_TABLE))
    path = new_version(root, RUNS_TABLE)
    write_table(runs, path, RUNS_TABLE)
    register_table(spark, RUNS_TABLE, path, database)
    return spark.read.parquet(path)
