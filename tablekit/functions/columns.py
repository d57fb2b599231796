"""Column converters used by the table contracts.

Every function takes and returns a ``Column`` and lets NULL through.  Bad text never
raises: the converters guard the text with a pattern first and use the ``try_``
forms, so the result is the same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

import sys
from typing import Union

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ColumnOrName = Union[Column, str]

# Python functions of this module run inside tasks; ship them by value so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A decimal number with optional sign, fraction and exponent, surrounded by optional
# white space.  Java-only spellings that a plain cast would accept ("12d", "0x1p3",
# "NaN", "Infinity") do not match, so they read as unreadable.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Two-digit day / two-digit month / four-digit year.
DAY_MONTH_YEAR = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# "HH:MM" with hour 00-23 and minute 00-59.
HOUR_MINUTE = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def column(name: str) -> Column:
    """A column addressed by its literal header text.

    Source headers contain dots (``location.city``), spaces, slashes, parentheses
    and accents; a dotted name would otherwise be read as a struct field.
    """
    return F.col("`" + name.replace("`", "``") + "`")


def as_string(c: ColumnOrName) -> Column:
    """Any value as text."""
    return _col(c).cast("string")


def parse_date(c: ColumnOrName, fmt: str = "dd/MM/yyyy", shape: str = DAY_MONTH_YEAR) -> Column:
    """Text to date.  NULL unless the text has the exact shape and is a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def decimal_value(c: ColumnOrName) -> Column:
    """Text read as a decimal number (white space and exponent allowed), as double.

    NULL for NULL or unreadable text.  Numeric input is widened to double unchanged.
    """
    c = _col(c)
    return F.when(c.cast("string").rlike(DECIMAL_TEXT), c.cast("string").try_cast("double"))


def truncate_to_int(d: ColumnOrName) -> Column:
    """A double truncated toward zero; NULL when the result leaves the 32-bit range."""
    d = _col(d)
    return F.when((d > INT_MIN - 1.0) & (d < INT_MAX + 1.0), d.try_cast("int"))


def as_int(c: ColumnOrName) -> Column:
    """Text or number to int, truncating toward zero; NULL if unreadable or out of range."""
    return truncate_to_int(decimal_value(c))


def as_int_or_zero(c: ColumnOrName) -> Column:
    """Like :func:`as_int`, but NULL, unreadable and out-of-range values become 0."""
    return F.coalesce(as_int(c), F.lit(0))


def as_float(c: ColumnOrName) -> Column:
    """Text or number to 32-bit float; NULL if unreadable ('n/d', a decimal comma)."""
    c = _col(c)
    return F.when(c.cast("string").rlike(DECIMAL_TEXT), c.cast("string").try_cast("float"))


def round_to_int(c: ColumnOrName) -> Column:
    """Decimal text rounded half away from zero to a whole number: 4.5 -> 5, 4.49 -> 4."""
    return truncate_to_int(F.round(decimal_value(c), 0))


def hour_of_day(c: ColumnOrName) -> Column:
    """Hour from "HH:MM" text, NULL when the text is not a valid time of day."""
    c = _col(c)
    return F.when(c.rlike(HOUR_MINUTE), F.substring(c, 1, 2).cast("int"))


def first_of_month(d: ColumnOrName) -> Column:
    """First day of a date's calendar month."""
    return F.trunc(_col(d), "month")


def numeric_form(convert):
    """The cheaper equivalent of a text converter for a column that is already numeric.

    Returns ``None`` when the converter has no such form (it then also works on numbers,
    through their text).
    """
    return _NUMERIC_FORMS.get(convert)


_NUMERIC_FORMS = {
    as_int: lambda c: truncate_to_int(c.cast("double")),
    as_int_or_zero: lambda c: F.coalesce(truncate_to_int(c.cast("double")), F.lit(0)),
    as_float: lambda c: F.when(~F.isnan(c.cast("double")), c.cast("float")),
    round_to_int: lambda c: truncate_to_int(F.round(c.cast("double"), 0)),
}


def _name_key_text(name: str) -> str:
    import unicodedata

    decomposed = unicodedata.normalize("NFD", name)
    unmarked = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    upper = unmarked.upper()
    return "".join(ch for ch in upper if unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Nd")


@F.pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None or (isinstance(s, float) and pd.isna(s)) else _name_key_text(s))


def name_key(c: ColumnOrName) -> Column:
    """Matching key of a name: canonical decomposition, combining marks removed,
    upper-cased, and every character that is not a letter or digit deleted.

    Spark has no Unicode normalisation built in, so this is an Arrow-batched
    pandas UDF.  Apply it after grouping to distinct spellings, not per row.
    """
    return _name_key_udf(_col(c))
