"""Filters, lookups, stacking and counting as DataFrame -> DataFrame functions."""

from __future__ import annotations

import functools
import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

from tablekit.session import stored_with

log = logging.getLogger(__name__)

# Largest size in bytes that a computed side may have and still be broadcast.  A
# broadcast copy is built on the driver and shipped to every executor, so it must be
# bounded independently of the data size.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# What a row costs in a broadcast hash table besides its values.
ROW_OVERHEAD_BYTES = 24


def keep_in(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose lower-cased value is one of ``values`` (no trimming; NULL is dropped)."""
    return df.where(F.lower(F.col(col)).isin(list(values)))


def keep(df: DataFrame, *predicates: Column) -> DataFrame:
    """Rows for which the conjunction of the predicates is true."""
    return df.where(functools.reduce(lambda a, b: a & b, predicates))


def stack(*dfs: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def row_bytes(df: DataFrame) -> int:
    """Expected bytes of one row in a broadcast table, from the column types."""
    widths = {"string": 32, "binary": 32, "tinyint": 8, "boolean": 8}
    return ROW_OVERHEAD_BYTES + sum(widths.get(kind, 8 if "<" not in kind else 128) for _, kind in df.dtypes)


def fits_broadcast(df: DataFrame, rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``rows`` rows shaped like ``df`` stay under the broadcast limit."""
    return rows * row_bytes(df) <= max_bytes


def _value_bytes(value: Column, kind: DataType) -> Column:
    """Bytes that a value takes in a broadcast table; those of texts and arrays as they are."""
    if isinstance(kind, StringType | BinaryType):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 8
    if isinstance(kind, StructType):
        return sum((_value_bytes(value[field.name], field.dataType) for field in kind.fields), F.lit(8).cast("long"))
    if isinstance(kind, MapType):
        return _value_bytes(F.map_keys(value), ArrayType(kind.keyType)) + _value_bytes(F.map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, ArrayType):
        inside = F.aggregate(value, F.lit(0).cast("long"), lambda total, item: total + _value_bytes(item, kind.elementType))
        return F.coalesce(inside, F.lit(0).cast("long")) + 8
    return F.lit(8).cast("long")


def table_bytes(df: DataFrame) -> Column:
    """Aggregate that gives the size of ``df`` as a broadcast table."""
    return F.sum(sum((_value_bytes(df[f"`{f.name}`"], f.dataType) for f in df.schema.fields), F.lit(ROW_OVERHEAD_BYTES).cast("long")))


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a computed side for broadcast only after checking its size.

    The side is computed once and written to the session's shared checkpoint folder,
    with its values measured during that write, so the size check and the join read the
    same rows, no executor memory is held for it, and a lost executor does not force
    recomputing it.  Beyond the bound it is returned unmarked, and the planner uses a
    shuffle join (with adaptive skew handling) instead.
    """
    written, size = stored_with(df, "small-sides", table_bytes(df))
    return F.broadcast(written) if size <= max_bytes else written


def lookup(fact: DataFrame, dim: DataFrame, left_key: str, right_key: str, how: str = "left") -> DataFrame:
    """Equi-join a fact table to a lookup on differently named keys.

    With ``how='left'`` unmatched and NULL keys get NULL attributes, and a key listed
    twice in the lookup multiplies the fact row.  No hint is given: a lookup whose
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` is broadcast by
    the planner, anything larger is sort-merge joined and re-planned at run time.
    """
    return fact.join(dim, fact[left_key] == dim[right_key], how)


def observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when ``df`` is written (no extra pass)."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs
