"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame.  ``run`` writes every
result as Parquet under the session's checkpoint folder and reads it again as the next
stage's documents.  All stages but the last return the columns of the documents table.
Ids are taken as unique; rows that share an id share its verdicts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.exact_duplicates import exact_duplicates
from tablekit.llm.jobs import SOURCE_WEIGHTS
from tablekit.llm.mixing import cycled_weights, first_words, mix_sources
from tablekit.llm.near_duplicates import near_duplicates
from tablekit.llm.packing import pack_documents
from tablekit.llm.quality_rules import quality_rules, without_lines
from tablekit.operators.relational import small_side
from tablekit.session import stored


def _with_text(docs: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """The documents with another text, and its length where the table keeps one."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    return docs.select(*columns)


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents without those of which no row is kept."""
    rejected = verdicts.groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept"))
    return docs.join(small_side(rejected.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the rules; take boilerplate lines out of the others."""
    verdicts = quality_rules(docs).where(~F.col("kept") | (F.size("removed_lines") > 0))
    marks = verdicts.groupBy("doc_id").agg(
        F.max("kept").alias("_kept"), F.max("removed_lines").alias("_lines")
    )
    marked = docs.join(small_side(marks), "doc_id", "left").where(F.coalesce("_kept", F.lit(True)))
    lines = F.coalesce("_lines", F.array().cast("array<int>"))
    return _with_text(marked, without_lines(F.col("text"), lines), docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_duplicates(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat, keep, shorten or drop documents so that the sources reach their weights."""
    taken = mix_sources(docs, cycled_weights(docs, SOURCE_WEIGHTS)).where("taken > 0")
    taken = taken.groupBy("doc_id", "size").agg(F.max("taken").alias("_taken"))
    whole = F.array_repeat(F.col("size"), F.floor(F.col("_taken") / F.col("size")).cast("int"))
    rest = F.col("_taken") % F.col("size")
    takes = taken.select("doc_id", F.col("size").alias("_size"), F.explode(F.when(rest > 0, F.concat(whole, F.array(rest))).otherwise(whole)).alias("_words"))
    mixed = docs.join(small_side(takes), "doc_id")
    text = F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(first_words(F.col("text"), F.col("_words")))
    return _with_text(mixed, text, docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the tokenised documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "corpus-pipeline")
    return docs
