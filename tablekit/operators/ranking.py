"""Sorting, top-k / bottom-k reports and competition ranks.

``top_k`` and ``bottom_k`` compile to ``TakeOrderedAndProject``: each task keeps its
own k best rows and only those are merged, so no global sort happens.

``rank_desc`` gives the competition rank (1 + number of rows with a strictly larger
value) without moving all rows into one task: distinct values are range-partitioned,
each partition is ranked locally, and a tiny per-partition prefix sum stitches the
partitions together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def newest_first(df: DataFrame, col: str) -> DataFrame:
    """Global sort, largest first, NULLs last (a range shuffle; use only when order is promised)."""
    return df.orderBy(F.col(col).desc_nulls_last())


def top_k(df: DataFrame, measure: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the largest measure; ties by the tie columns ascending, NULLs last."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[_asc(t) for t in ties]).limit(k)


def bottom_k(df: DataFrame, measure: str, k: int, ties: Sequence[str] = ()) -> DataFrame:
    """The k rows with the smallest measure; ties by the tie columns ascending, NULLs last."""
    return df.orderBy(F.col(measure).asc_nulls_last(), *[_asc(t) for t in ties]).limit(k)


def rank_within(df: DataFrame, partition: Sequence[str], value: str, out: str = "puesto") -> DataFrame:
    """Competition rank of ``value`` (descending) inside each partition group.

    For inputs that are already aggregates per group (airlines of one month, models
    of one make), so each window partition holds a bounded number of rows.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn(out, F.rank().over(w).cast("int"))


def rank_desc(df: DataFrame, value: str, out: str = "puesto", partitions: int | None = None) -> DataFrame:
    """Global competition rank: 1 + number of rows whose ``value`` is strictly larger.

    Rows with a NULL value get a NULL rank.  Distributed: no step holds all rows.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(n_parts, F.col(value).desc()).withColumn("_part", F.spark_partition_id())
    # Rows with larger values inside the same range partition.
    inside = Window.partitionBy("_part").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    # Rows in all earlier partitions: one row per partition, so this window is tiny.
    totals = local.groupBy("_part").agg(F.sum("_n").alias("_part_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_part_rows").over(earlier), F.lit(0))).select(
        "_part", "_offset"
    )
    ranks = local.join(F.broadcast(offsets), "_part").select(
        F.col(value), (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias(out)
    )
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "left").drop(ranks[value])
