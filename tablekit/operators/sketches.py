"""Approximate aggregates with stated error bounds.

* ``approx_distinct``  -- HyperLogLog++ (``approx_count_distinct``).  With relative
  standard deviation 0.01 a 5% relative error is a five-sigma event.
* ``approx_quantiles`` -- Greenwald-Khanna style summary (``percentile_approx``);
  the rank error is at most n / accuracy and every answer is a value of the group.
* ``heavy_hitters``    -- frequent-items sketch (``approx_top_k``), built per task and merged.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """Estimated number of distinct non-NULL values, as double (0 when there are none)."""
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(col: str, probabilities: Sequence[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles of a numeric column as an array, one per probability."""
    return F.percentile_approx(col, list(probabilities), accuracy)


def heavy_hitters(df: DataFrame, col: str, share: float) -> DataFrame:
    """Values of ``col`` occurring on more than ``share`` of all rows.

    Guarantees, with N rows: every value above ``share * N`` is returned, no value below
    ``share * N / 2`` is, and ``estimate`` is within ``share * N / 4`` of the true count.
    NULL is no value, but its rows count towards N.
    """
    # A sketch of m counters is off by at most 3.5 * N / m.
    counters = max(10_000, math.ceil(20 / share))
    top = F.expr(f"approx_top_k(cast(`{col}` AS string), {math.ceil(2 / share)}, {counters})")
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.inline("top"))
    return found.where(F.col("item").isNotNull() & (F.col("count") >= 0.75 * share * F.col("n"))).select(
        "item", F.col("count").cast("double").alias("estimate")
    )
