"""Declarative column contracts: pick, convert, rename, default and order columns.

A contract is an ordered list of :class:`Field`.  Applying it is one ``select``, so
Catalyst prunes every other column down to the scan and fuses the conversions into
the same generated code as the rest of the stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from tablekit.functions.columns import as_string, column, numeric_form


@dataclass(frozen=True)
class Field:
    """One output column: where it comes from, how it is converted, what replaces NULL."""

    source: str
    name: str
    convert: Callable[[Column], Column] = as_string
    default: Any = None

    def expression(self, source_type: DataType | None = None) -> Column:
        convert = self.convert
        if isinstance(source_type, NumericType):
            convert = numeric_form(self.convert) or self.convert
        value = convert(column(self.source))
        if self.default is not None:
            value = F.coalesce(value, F.lit(self.default))
        return value.alias(self.name)


Contract = Sequence[Field]


def conform(df: DataFrame, contract: Contract, carry: Sequence[str] = ()) -> DataFrame:
    """Apply a contract: keep, convert, rename and order the listed columns.

    Extra input columns are dropped unless named in ``carry`` (kept unchanged, after
    the contract's columns); a missing column fails analysis.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[f.expression(types.get(f.source)) for f in contract], *[column(c) for c in carry])


def align(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Put columns in table order; anything not named is dropped."""
    return df.select(*[column(n) for n in names])


def output_names(contract: Contract) -> list[str]:
    return [f.name for f in contract]
