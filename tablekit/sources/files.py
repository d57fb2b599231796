"""Readers and writers: delimited text, Parquet tables, catalog tables, CSV reports."""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablekit.operators.relational import observed
from tablekit.session import fresh_path

log = logging.getLogger(__name__)


def all_text_schema(headers: Sequence[str]) -> StructType:
    """A schema that reads every listed header as nullable text."""
    return StructType([StructField(h, StringType(), True) for h in headers])


# Stand-in for a quoted empty field while parsing; no real text contains it.
_EMPTY_TEXT = "\u0000\u0001empty\u0001\u0000"


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    sep: str = ",",
    infer: bool = False,
    schema: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Delimited text with a header row.

    Columns take their names from the header.  Without ``infer`` every column is text,
    so spellings such as ``007``, ``-58.50`` or ``00:02`` survive; ``infer=True`` lets
    the reader derive column types from the data (one extra pass over the files).
    Quotes are escaped by doubling them, as spreadsheet exports do.  An empty field
    reads as NULL and a quoted empty field (``""``) as the empty string.
    """
    reader = delimited_options(spark.read, sep, **options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return restore_empty_text(reader.csv(path if isinstance(path, str) else list(path)))


def delimited_options(reader, sep: str, **options):
    """Header, separator, doubled-quote escaping and empty-field handling for a
    batch or streaming CSV reader."""
    reader = reader.option("header", True).option("sep", sep).option("escape", '"')
    reader = reader.option("emptyValue", _EMPTY_TEXT)
    reader = reader.option("multiLine", options.pop("multiLine", False))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def restore_empty_text(df: DataFrame) -> DataFrame:
    """Turn the parser's stand-in for a quoted empty field back into ''."""
    return df.select(
        *[
            F.when(F.col(f"`{f.name}`") == _EMPTY_TEXT, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, name: str | None = None) -> int:
    """Replace a table directory with ``df`` and return the number of rows written.

    The row count is observed during the write itself, so the data is computed once.
    A rerun replaces the directory; it never appends.  Tables that others read while they
    are replaced get a new directory each time (``new_version``) and are then registered.
    """
    counted, obs = observed(df, name or path)
    counted.write.mode("overwrite").parquet(path)
    rows = int(obs.get.get("rows", 0))
    log.info("loaded %d rows into %s", rows, name or path)
    return rows


def read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that earlier runs wrote, or an empty one before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_version(root: str, name: str) -> str:
    """A new directory for the next version of a table, beside the earlier ones."""
    return fresh_path(posixpath.join(root, name), "version")


def register_table(spark: SparkSession, name: str, path: str, database: str | None = None) -> str:
    """Expose a Parquet directory as a catalog table ``[database.]name``.

    The table is external: dropping it keeps the files.  A table that is there already is
    pointed at the directory in one step, so readers find the old rows or the new ones.
    Only if its columns have changed is it dropped and made again.
    """
    qualified = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(qualified) and spark.table(qualified).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {_quoted(qualified)} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(qualified)}")
        spark.sql(f"CREATE TABLE {_quoted(qualified)} USING parquet LOCATION '{path}'")
    spark.catalog.refreshTable(qualified)
    return qualified


def _quoted(qualified: str) -> str:
    return ".".join(f"`{part}`" for part in qualified.split("."))


def export_report(df: DataFrame, path: str) -> DataFrame:
    """Write a small ranked result as one ordered UTF-8 CSV file with a header; return its rows.

    Only for bounded results (a top-k report): the rows are brought together, so that the
    ranking is computed once and the single output file keeps its order.
    """
    df = df.sparkSession.createDataFrame(df.collect(), df.schema)
    df.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    return df


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames passed by name (``{name}`` placeholders in the text)."""
    return spark.sql(text, **tables)
