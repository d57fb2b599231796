"""URL filters with dated list entries, applied as of the time of each capture.

A list changes over time: an entry puts a rule on a key from a date on, or takes it off.
Dated entries become validity intervals, and a capture is judged by the rules that were in
force when it was fetched.  Keys are hosts (which cover their subdomains) and URL prefixes
that end at a path segment.

Intervals are cut at the borders of fixed periods, and the join is on key and period.  A
host with a third of all captures, or a key with a long history, is so spread over its
periods, and a capture meets only the few intervals of one period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.session import stored

PERIOD_DAYS = 30


def host_of(url: Column) -> Column:
    """Lower-case host without user, port or final dot; empty if there is none."""
    place = F.regexp_extract(F.coalesce(url, F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.regexp_replace(F.lower(place), "\\.$", "")


def keys_of(url: Column) -> Column:
    """All list keys that cover a URL: its host and parent domains, and its path prefixes."""
    host = host_of(url)
    labels = F.split(host, "\\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    path = F.regexp_extract(url, "^[^:/?#]+://[^/?#]*(/[^?#]*)", 1)
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    prefixes = F.transform(
        F.when(F.size(segments) > 0, F.sequence(F.lit(1), F.size(segments))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(segments, 1, i), "/")),
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes))).otherwise(F.array().cast("array<string>"))


def list_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals of the rules in a dated list.

    ``entries`` has ``key``, ``category``, ``listed`` (true puts the rule on, false takes it
    off) and ``dated`` (timestamp).  An entry holds until the next one for its key and
    category; of several at one time, one that takes off wins.  Entries with a null key,
    date or flag say nothing.  Returns ``key``, ``category``, ``valid_from``, ``valid_to``
    (exclusive, null while in force); intervals without length are left out.
    """
    known = entries.where("key IS NOT NULL AND dated IS NOT NULL AND listed IS NOT NULL")
    per_time = known.groupBy("key", "category", "dated").agg(F.min("listed").alias("listed"))
    later = F.lead("dated").over(Window.partitionBy("key", "category").orderBy("dated"))
    return per_time.withColumn("valid_to", later).where("listed").select(
        "key", "category", F.col("dated").alias("valid_from"), "valid_to"
    )


def filter_urls(captures: DataFrame, entries: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Judge every capture by the list as it stood when the capture was fetched.

    ``captures`` needs ``page_id``, ``url`` and ``fetched_at``; other columns are ignored.
    Returns one row per capture: ``page_id``, ``url``, ``fetched_at``, ``categories`` (of all
    rules in force, sorted), ``matched`` (the keys they stand on, sorted) and ``kept`` (true
    if there are none).  A capture without a readable host or a fetch time matches nothing.
    """
    period = lambda t: F.floor(F.unix_seconds(t) / (period_days * 86400))
    rows = stored(
        captures.select("page_id", "url", "fetched_at", F.monotonically_increasing_id().alias("row")), "url-lists"
    )
    last = rows.agg(F.max("fetched_at")).first()[0]
    end = F.coalesce("valid_to", F.greatest(F.lit(last).cast("timestamp"), "valid_from"))
    in_periods = list_intervals(entries).withColumn("period", F.explode(F.sequence(period(F.col("valid_from")), period(end))))
    asked = rows.where("fetched_at IS NOT NULL").select(
        "row", "fetched_at", period(F.col("fetched_at")).alias("period"), F.explode(keys_of(F.col("url"))).alias("key")
    )
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (
        asked.join(in_periods, ["key", "period"]).where(in_force)
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("category")).alias("categories"), F.sort_array(F.collect_set("key")).alias("matched"))
    )
    none = F.array().cast("array<string>")
    return rows.join(found, "row", "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.coalesce("categories", none).alias("categories"),
        F.coalesce("matched", none).alias("matched"),
        F.col("matched").isNull().alias("kept"),
    )
