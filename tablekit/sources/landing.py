"""Raw zone: land delivered source files unchanged, then read them back by header.

Landing writes every field value as delivered (no trimming, re-casing or type
change).  Flight extracts land one folder per extract file and delivery
(``source_file=.../landed_at=...``); landing the same delivery again replaces only
that folder, and a new delivery of a file lands beside the earlier ones.  Snapshot
sources (airport list, listings, states) replace their earlier copy.  Extracts are
read back with one scan for all files that share a header, so columns bind by header name
even when files list them in different orders.
"""

from __future__ import annotations

import csv
import functools
import posixpath
from collections.abc import Mapping
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.relational import stack
from tablekit.sources.deliveries import BYTE_ORDER_MARK
from tablekit.sources.files import all_text_schema, read_delimited

FLIGHTS = "flights"
AIRPORTS = "airports"
LISTINGS = "listings"
STATES = "states"
MANIFEST = "_manifest"
# Lines of a delivery that are landed by one task.
STRETCH_LINES = 100_000


def _csv_writer(df: DataFrame, sep: str):
    # The CSV writer trims values by default; landing must keep them as delivered.
    return (
        df.write.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )


def with_source_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename table columns back to the headers they have in the delivered file."""
    return df.select(*[F.col(name).cast("string").alias(header) for name, header in headers.items()])


def from_source_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Bind a file's columns by header name and give them their table names."""
    present = set(df.columns)
    missing = [h for h in headers.values() if h not in present]
    if missing:
        raise ValueError(f"source file lacks headers {missing}")
    return df.select(*[F.col(f"`{header}`").alias(name) for name, header in headers.items()])


def flight_deliveries(lines: DataFrame) -> DataFrame:
    """One row per extract file: lines and landing time of its most recent delivery."""
    per_delivery = lines.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("data_lines"))
    latest = per_delivery.groupBy("source_file").agg(
        F.max_by("data_lines", "landed_at").alias("data_lines"), F.max("landed_at").alias("landed_at")
    )
    return latest.select("source_file", "data_lines", "landed_at")


def _as_one_text(names: list[str]) -> tuple[Column, list[Column], list[Column]]:
    """Columns joined to one text ``_text``, their lengths, and how to get them back from these.

    Rows that are moved and sorted take about half the room this way.
    """
    joined = F.concat(*[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in names])
    lengths = [F.char_length(F.col(name).cast("string")).alias(f"_{name}") for name in names]
    start, values = F.lit(1), []
    for name in names:
        values.append(F.substring("_text", start, F.col(f"_{name}")))
        start = start + F.coalesce(F.col(f"_{name}"), F.lit(0))
    return joined, lengths, values


def land_flight_extracts(lines: DataFrame, raw_root: str, headers: Mapping[str, str]) -> DataFrame:
    """Land every delivery of every flight extract and return the manifest.

    ``lines`` holds one row per delivered line with ``source_file``, ``source_line``
    and ``landed_at``.  The manifest has one row per file (``source_file``,
    ``data_lines`` and ``landed_at`` of its most recent delivery) and is stored next
    to the landed files.  The files are compressed.
    """
    keys = ["source_file", "landed_at"]
    # Lines are sorted in memory, so a task gets some stretches of lines, not all that one scan reads.
    stretch = F.floor(F.col("source_line") / STRETCH_LINES)
    joined, lengths, values = _as_one_text(list(headers))
    dealt = lines.select(*keys, "source_line", joined.alias("_text"), *lengths).repartition(*keys, stretch)
    body = dealt.sortWithinPartitions(*keys, "source_line")
    out = body.select(*keys, *[value.alias(header) for value, header in zip(values, headers.values())])
    (
        _csv_writer(out, ";")
        .option("compression", "gzip")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .csv(posixpath.join(raw_root, FLIGHTS))
    )
    manifest_path = posixpath.join(raw_root, MANIFEST, FLIGHTS)
    flight_deliveries(lines).write.mode("overwrite").parquet(manifest_path)
    return lines.sparkSession.read.parquet(manifest_path)


def land_file(df: DataFrame, raw_root: str, name: str, headers: Mapping[str, str], sep: str) -> str:
    """Land one delivered file (a snapshot source) under ``raw_root/name``, replacing any earlier copy."""
    path = posixpath.join(raw_root, name)
    _csv_writer(with_source_headers(df, headers), sep).mode("overwrite").csv(path)
    return path


def _folder_value(folder: str) -> str:
    # Partition folder names hold %-escaped values.
    leaf = posixpath.basename(folder.rstrip("/"))
    return unquote(leaf.split("=", 1)[1]) if "=" in leaf else leaf


def landed_deliveries(spark: SparkSession, raw_root: str, sep: str = ";") -> dict[tuple[str, str], list[str]]:
    """Files of every landed delivery, keyed by (extract name, landing time text).

    The listing comes from the reader's file index; no data is scanned for it.
    """
    root = posixpath.join(raw_root, FLIGHTS)
    deliveries: dict[tuple[str, str], list[str]] = {}
    for uri in read_delimited(spark, root, sep=sep).inputFiles():
        # The listing gives URIs; the reader takes plain paths.
        f = unquote(uri)
        delivery = posixpath.dirname(f)
        key = (_folder_value(posixpath.dirname(delivery)), _folder_value(delivery))
        deliveries.setdefault(key, []).append(f)
    if not deliveries:
        raise FileNotFoundError(f"no flight extracts landed under {root}")
    return deliveries


def _files_by_header(spark: SparkSession, files: list[str], headers: Mapping[str, str], sep: str) -> dict[tuple[str, ...], list[str]]:
    """Files with the same header, in file order of its columns; one scan finds all header lines."""
    line = F.col("value")
    named = functools.reduce(lambda a, b: a & b, [line.contains(header) for header in headers.values()])
    lines = spark.read.text(files).select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place"))
    found = lines.where(named).groupBy("file").agg(F.min_by("value", "place").alias("header")).collect()
    if len(found) < len(files):
        raise ValueError(f"{len(files) - len(found)} landed files lack some of the headers {list(headers.values())}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in found:
        names = tuple(next(csv.reader([row["header"].lstrip(BYTE_ORDER_MARK)], delimiter=sep)))
        groups.setdefault(names, []).append(unquote(row["file"]))
    return groups


def read_landed_extracts(spark: SparkSession, raw_root: str, headers: Mapping[str, str], sep: str = ";") -> DataFrame:
    """Read the first landed delivery of every flight extract.

    Columns bind by header name, so a file whose columns come in a different order still
    lands its values under the right names.  Files with the same header are read in one scan,
    however many there are.  Adds ``source_file`` and ``landed_at``.
    """
    first: dict[str, tuple[datetime, list[str]]] = {}
    for (name, landed), paths in landed_deliveries(spark, raw_root, sep).items():
        when = datetime.fromisoformat(landed)
        if name not in first or when < first[name][0]:
            first[name] = (when, paths)
    files = sorted(path for _, paths in first.values() for path in paths)
    parts = []
    for names, same in sorted(_files_by_header(spark, files, headers, sep).items()):
        # The folders of a delivery give the last two columns.
        schema = all_text_schema([*names, "source_file", "landed_at"])
        raw = read_delimited(spark, sorted(same), sep=sep, schema=schema, basePath=posixpath.join(raw_root, FLIGHTS))
        parts.append(from_source_headers(raw, {"source_file": "source_file", "landed_at": "landed_at", **headers}))
    return stack(*parts).withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def read_landed_file(spark: SparkSession, raw_root: str, name: str, headers: Mapping[str, str], sep: str) -> DataFrame:
    """Read a landed snapshot file back, binding its columns by header name."""
    raw = read_delimited(spark, posixpath.join(raw_root, name), sep=sep, multiLine=True)
    return from_source_headers(raw, headers)
