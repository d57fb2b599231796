"""Names that differ by one character, found with an index of deletions.

Two texts differ by one replaced character when deleting the same place from both leaves the
same text, and by one inserted character when deleting a place from one leaves the other.
So each name is listed under the hashes of what a deletion leaves of it, and only names that
meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.functions.columns import name_key

FIELDS = ("aerolinea_nombre", "aeronave")


def counted_keys(flights: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Rows per ``campo`` and ``clave``: spellings that differ in case, accents, punctuation or spacing are one."""
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("campo"), F.col(name).alias("valor")) for name in fields]))
    spellings = flights.select(values.alias("v")).select("v.*").where("valor IS NOT NULL").groupBy("campo", "valor").agg(F.count(F.lit(1)).alias("filas"))
    keys = spellings.select("campo", name_key("valor").alias("clave"), "filas")
    return keys.where("clave != ''").groupBy("campo", "clave").agg(F.sum("filas").alias("filas"))


def near_spellings(keys: DataFrame) -> DataFrame:
    """Pairs of keys of one ``campo`` that are one inserted, deleted or replaced character apart.

    ``keys`` has each ``campo`` and ``clave`` once, with its ``filas``.  Every pair comes once, the
    key with more rows first.
    """
    places = F.sequence(F.lit(1), F.char_length("clave"))
    left_of = lambda i: F.concat(F.substr("clave", F.lit(1), i - 1), F.substr("clave", i + 1))
    listed = lambda role, hashes: F.transform(hashes, lambda h: F.struct(F.lit(role).alias("como"), h.alias("huella")))
    whole = listed("entera", F.array(F.xxhash64("clave", F.lit(0))))
    shorter = listed("sin una", F.array_distinct(F.transform(places, lambda i: F.xxhash64(left_of(i), F.lit(0)))))
    replaced = listed("cambiada", F.transform(places, lambda i: F.xxhash64(left_of(i), i)))
    index = keys.select("campo", "clave", "filas", F.inline(F.concat(whole, shorter, replaced)))
    a, b = index.alias("a"), index.alias("b")
    inserted = (F.col("a.como") == "entera") & (F.col("b.como") == "sin una")
    changed = (F.col("a.como") == "cambiada") & (F.col("b.como") == "cambiada") & (F.col("a.clave") < F.col("b.clave"))
    # Hashes may collide, so the names have the last word; most rows meet only themselves.
    one_apart = F.when(inserted | changed, F.levenshtein("a.clave", "b.clave", 1) == 1)
    near = a.join(b, (F.col("a.campo") == F.col("b.campo")) & (F.col("a.huella") == F.col("b.huella")) & one_apart)
    more = (F.col("a.filas") > F.col("b.filas")) | ((F.col("a.filas") == F.col("b.filas")) & (F.col("a.clave") < F.col("b.clave")))
    first = lambda column: F.when(more, F.col(f"a.{column}")).otherwise(F.col(f"b.{column}"))
    second = lambda column: F.when(more, F.col(f"b.{column}")).otherwise(F.col(f"a.{column}"))
    return near.select(
        F.col("a.campo").alias("campo"),
        first("clave").alias("clave_frecuente"),
        second("clave").alias("clave_rara"),
        first("filas").alias("filas_frecuente"),
        second("filas").alias("filas_rara"),
    )
