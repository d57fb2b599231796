"""Data-quality views of the raw flight lines: defects, quarantine, copies,
redeliveries, late lines and airport codes the registry does not know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.columns import as_int, as_int_or_zero, parse_date
from tablekit.operators.relational import small_side
from tablekit.plans.flights import (
    DOMESTIC_SPELLINGS,
    FLIGHT_BUSINESS_COLUMNS,
    INTERNATIONAL_SPELLING,
    distinct_lines,
    is_domestic,
    redelivered_files,
)


def _rows():
    return F.count(F.lit(1))


def _count_if(predicate):
    return F.count(F.when(predicate, 1))


def _bad_date():
    return parse_date("fecha").isNull()


def _bad_passengers():
    return F.col("pasajeros").isNotNull() & as_int("pasajeros").isNull()


def flight_quality_report(lines: DataFrame) -> DataFrame:
    """Defect counts per extract file over distinct lines, before any filter."""
    known = DOMESTIC_SPELLINGS + [INTERNATIONAL_SPELLING]
    lowered = F.lower(F.col("clasificacion_vuelo"))
    return (
        distinct_lines(lines)
        .groupBy("source_file")
        .agg(
            _rows().alias("lineas"),
            _count_if(_bad_date()).alias("fecha_invalida"),
            _count_if(_bad_passengers()).alias("pasajeros_invalidos"),
            _count_if(F.col("pasajeros").isNull()).alias("pasajeros_nulos"),
            _count_if(lowered.isNull() | ~lowered.isin(known)).alias("clasificacion_desconocida"),
            _count_if(F.col("aeropuerto").isNull()).alias("aeropuerto_nulo"),
        )
    )


def flight_bad_rows(lines: DataFrame) -> DataFrame:
    """Domestic lines whose date does not parse or whose passenger text gives no number.

    ``motivo`` is 'fecha', 'pasajeros' or 'ambos'; the raw texts are kept unchanged.
    """
    domestic = distinct_lines(lines).where(is_domestic())
    flagged = domestic.select(
        "source_file", "source_line", "fecha", "pasajeros", _bad_date().alias("_d"), _bad_passengers().alias("_p")
    )
    motivo = (
        F.when(F.col("_d") & F.col("_p"), "ambos").when(F.col("_d"), "fecha").when(F.col("_p"), "pasajeros")
    )
    return flagged.where(F.col("_d") | F.col("_p")).select(
        "source_file", "source_line", "fecha", "pasajeros", motivo.alias("motivo")
    )


def _content_digest() -> Column:
    """SHA-256 of all business columns; each text comes with its length, so no two lines read the same."""
    texts = [F.coalesce(F.concat(F.octet_length(name).cast("string"), F.lit(":"), name), F.lit("-")) for name in FLIGHT_BUSINESS_COLUMNS]
    return F.unhex(F.sha2(F.concat(*texts), 256))


def copied_flight_lines(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines of one extract equal in all business columns.

    Only a digest of each line's content is shuffled.  Few lines have a copy in the same task, so
    they are dealt out before they are counted, which needs no memory on the sending side.
    """
    return (
        distinct_lines(lines.select("source_file", "source_line", "landed_at", _content_digest().alias("_content")))
        .select("source_file", "source_line", "_content")
        .repartition("source_file", "_content")
        .groupBy("source_file", "_content")
        .agg(F.min("source_line").alias("primera_linea"), _rows().alias("copias"))
        .where(F.col("copias") >= 2)
        .select("source_file", "primera_linea", "copias")
    )


def redelivered_extracts(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether every delivery holds the same lines.

    Only lines of redelivered files are compared: each distinct line version must
    occur in every delivery of its file for the deliveries to be identical.
    """
    names = redelivered_files(lines)
    candidates = lines if names is None else lines.where(F.col("source_file").isin(names))
    deliveries = candidates.groupBy("source_file").agg(
        F.countDistinct("landed_at").alias("entregas"),
        F.min("landed_at").alias("primera"),
        F.max("landed_at").alias("ultima"),
    )
    repeated = small_side(deliveries.where(F.col("entregas") >= 2))
    versions = (
        candidates.join(repeated.select("source_file", "entregas"), "source_file")
        .groupBy("source_file", "entregas", "source_line", *FLIGHT_BUSINESS_COLUMNS)
        .agg(_rows().alias("_in"))
    )
    same = versions.groupBy("source_file").agg(F.bool_and(F.col("_in") == F.col("entregas")).alias("identicas"))
    return repeated.join(same, "source_file").select("source_file", "entregas", "primera", "ultima", "identicas")


def late_flight_rows(lines: DataFrame) -> DataFrame:
    """Per extract file: lines dated before the file's own month and the longest delay.

    The file's month is the ``yyyyMM`` after ``informe_`` in its name.
    """
    digits = F.regexp_extract("source_file", r"informe_([0-9]{6})", 1)
    month_start = F.when(digits != "", F.try_to_date(F.concat(digits, F.lit("01")), "yyyyMMdd"))
    dated = distinct_lines(lines).select("source_file", month_start.alias("mes_archivo"), parse_date("fecha").alias("_f"))
    late = F.col("_f") < F.col("mes_archivo")
    return dated.groupBy("source_file").agg(
        F.first("mes_archivo").alias("mes_archivo"),
        _count_if(late).alias("tardias"),
        F.max(F.when(late, F.datediff("mes_archivo", "_f"))).cast("int").alias("max_retraso_dias"),
    )


def unmatched_airport_codes(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Non-NULL airport codes of flight lines that no registry row lists exactly.

    Lines are aggregated per code first, so only one row per code meets the registry.
    """
    per_code = (
        distinct_lines(lines)
        .where(F.col("aeropuerto").isNotNull())
        .groupBy("aeropuerto")
        .agg(_rows().alias("lineas"), F.min("landed_at").alias("primera_fecha_carga"))
    )
    listed = registry.select(F.col("local").alias("aeropuerto")).distinct()
    return per_code.join(listed, "aeropuerto", "left_anti")


def domestic_share_by_airport(lines: DataFrame) -> DataFrame:
    """Share of each airport's distinct lines that are domestic."""
    lowered = F.lower(F.col("clasificacion_vuelo"))
    counts = (
        distinct_lines(lines)
        .groupBy("aeropuerto")
        .agg(
            _rows().alias("total"),
            _count_if(is_domestic()).alias("domesticas"),
            _count_if(lowered == INTERNATIONAL_SPELLING).alias("internacionales"),
        )
    )
    return counts.withColumn("cuota_domestica", F.col("domesticas") / F.col("total"))


def international_movements_by_foreign_end(lines: DataFrame) -> DataFrame:
    """International movements, passengers and local airports per foreign end."""
    intl = distinct_lines(lines).where(F.lower(F.col("clasificacion_vuelo")) == INTERNATIONAL_SPELLING)
    return intl.groupBy("origen_destino").agg(
        _rows().alias("movimientos"),
        F.sum(as_int_or_zero("pasajeros")).alias("pasajeros"),
        F.countDistinct("aeropuerto").alias("aeropuertos_locales"),
    )
