"""Days on which an airport's daily passengers move to a new lasting level.

Each airport's days are cut into stretches so that the squared distances from the stretch
means, plus a price for each further stretch, are as small as possible.  The optimum is found
day by day from the optima of earlier days.  Starting days that a later one beats can't
become best again; the oldest are dropped for good, so a long series stays affordable.
"""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DAYS = 28
STRETCH = "aeropuerto string, desde date, hasta date, media double, cambio double"


def best_cuts(values: np.ndarray, min_days: int = MIN_DAYS) -> list[int]:
    """First days of the stretches of the cheapest cutting of a series."""
    n = len(values)
    if n < 2 * min_days or (values == values[0]).all():
        return [0]
    price = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    # Cheapest cutting up to a day, less the squares up to it; the first stretch has no price.
    best, came_from, shares = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), 1 / np.arange(1, n + 1)
    best[0] = -price
    low, beaten = 0, deque()
    for end in range(min_days, n + 1):
        while beaten and beaten[0][0] <= end:
            low = max(low, beaten.popleft()[1])
        starts = slice(low, end - min_days + 1)
        cost = best[starts] - (sums[end] - sums[starts]) ** 2 * shares[min_days - 1 : end - low][::-1]
        at = int(cost.argmin())
        best[end], came_from[end] = cost[at] + price, low + at
        # Once a stretch that starts at ``end`` is long enough, it beats all starts that cost as much by now.
        beaten.append((end + min_days, low + int((cost < best[end]).argmax())))
    cuts = [came_from[n]]
    while cuts[-1]:
        cuts.append(came_from[cuts[-1]])
    return [int(c) for c in reversed(cuts)]


def _stretches(days: pd.DataFrame) -> pd.DataFrame:
    """Stretches of one airport, whose days come in any order."""
    series = days.set_index(pd.to_datetime(days["fecha"]))["pasajeros"].astype("float64").resample("D").sum()
    starts = best_cuts(series.to_numpy())
    ends = [*starts[1:], len(series)]
    means = pd.Series([series.iloc[a:b].mean() for a, b in zip(starts, ends)])
    return pd.DataFrame({
        "aeropuerto": days["aeropuerto"].iloc[0],
        "desde": series.index[starts].date,
        "hasta": series.index[[b - 1 for b in ends]].date,
        "media": means,
        "cambio": means.diff(),
    })


def airport_traffic_breaks(daily: DataFrame) -> DataFrame:
    """Stretches of days on which each airport keeps its level of passengers.

    ``daily`` has one row per ``aeropuerto`` (NULL is one group) and ``fecha`` with its
    ``pasajeros``; a group is never larger than the calendar.  Days without a row count as 0.
    ``cambio`` is the change against the stretch before.
    """
    known = daily.where(F.col("fecha").isNotNull()).select("aeropuerto", "fecha", "pasajeros")
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Few rows but much work: a given number of tasks is not merged into one.
    return known.repartition(tasks, "aeropuerto").groupBy("aeropuerto").applyInPandas(_stretches, STRETCH)
