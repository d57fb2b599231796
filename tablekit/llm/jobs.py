"""Runnable jobs over a folder of text tables in Parquet (``documents``, ``pages``, ``embeddings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import (
    exact_duplicates,
    fuzzy_passages,
    language_crf,
    license_templates,
    mixing,
    near_duplicates,
    packing,
    personal_data as private,
    quality_rules,
    site_style,
    vector_codes as codes,
)
from tablekit.sources.files import read_table

# Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality_rules.quality_rules(_documents(spark, source_dir))


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_duplicates.exact_duplicates(_documents(spark, source_dir))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed training sequences."""
    return packing.pack_documents(_documents(spark, source_dir))


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    documents = _documents(spark, source_dir)
    return mixing.mix_sources(documents, mixing.cycled_weights(documents, SOURCE_WEIGHTS))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, source_dir))


def passages_across_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share, small edits allowed."""
    return fuzzy_passages.shared_passages(_documents(spark, source_dir))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return license_templates.scan_licenses(_documents(spark, source_dir))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    documents = _documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predicted = language_crf.identify_languages(documents, ~held_out)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, without the parts that frame it."""
    return site_style.extract_main_text(read_table(spark, source_dir, "pages"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short code of every vector of the ``embeddings`` table, and how far it is from the vector."""
    return codes.code_summary(read_table(spark, source_dir, "embeddings"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return private.personal_data_summary(_documents(spark, source_dir))
