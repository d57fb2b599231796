"""Exact duplicates by deterministic naming of blocks.

Texts are cut into blocks of a fixed number of bytes.  The distinct blocks are sorted and
each gets an integer name; then adjacent names are paired, the distinct pairs are sorted
and named in turn, and so on until one name is left for each document.  Two documents
with equally many blocks have the same last name exactly when their texts are equal.

Only the distinct blocks themselves are shuffled, and copies are combined before that.
Everything else carries 128-bit block keys, which are proven to be one-to-one on the
blocks at hand (``_name_blocks``), or made anew with another seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import ascii_lower, let
from tablekit.session import stored, stored_with_count

BLOCK_BYTES = 4096


def _cut(text: F.Column, block_bytes: int) -> F.Column:
    """A text's bytes as an array of blocks; an empty text is one empty block."""
    return let(
        text.cast("binary"),
        lambda raw: F.transform(
            F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length(raw) / block_bytes).cast("int") - 1, F.lit(0))),
            lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes)),
        ),
    )


def _key(block: F.Column, seed: int) -> list[F.Column]:
    return [F.xxhash64(F.lit(2 * seed), block).alias("k1"), F.xxhash64(F.lit(2 * seed + 1), block).alias("k2")]


def _named(distinct: DataFrame, *order: str) -> DataFrame:
    """Distinct rows with an integer name each, given in sorted order within partitions."""
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _name_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Names of all distinct blocks by key, and a seed under which no two blocks share a key."""
    blocks = texts.select(F.explode(_cut(F.col("text"), block_bytes)).alias("block")).distinct()
    seed = 0
    while True:
        names = stored(_named(blocks, "block").select(*_key(F.col("block"), seed), "name"), "exact-duplicates")
        if names.groupBy("k1", "k2").count().where("count > 1").isEmpty():
            return names, seed
        seed += 1


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Groups of documents whose texts are equal once A-Z are lower-cased.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and a null text
    counts as empty.  Of equal texts the row with the largest ``doc_id`` stays (null ids
    come last; of rows that repeat an id, one).  Returns one row per input row:
    ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (hex digest of the lower-cased text).
    """
    texts = documents.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    names, seed = _name_blocks(texts, block_bytes)
    keys = F.transform(_cut(F.col("text"), block_bytes), lambda b: F.struct(*_key(b, seed)))
    rows, _ = stored_with_count(
        texts.select(
            "doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"), keys.alias("keys")
        ).withColumn("n_blocks", F.size("keys")),
        "exact-duplicates",
    )
    level = (
        rows.select("row", "n_blocks", F.posexplode("keys").alias("pos", "key"))
        .select("row", "n_blocks", "pos", "key.*")
        .join(names, ["k1", "k2"])
        .select("row", "n_blocks", "pos", "name")
    )
    longest = rows.agg(F.max("n_blocks")).first()[0] or 0
    final = level.where("n_blocks = 1")
    level = level.where("n_blocks > 1")
    width = 1  # blocks that one name of this level stands for
    while width < longest:
        pairs = level.groupBy("row", "n_blocks", F.shiftright("pos", 1).alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs = stored(pairs, "exact-duplicates")
        pair_names = stored(_named(pairs.select("left", "right").distinct(), "left", "right"), "exact-duplicates")
        named = pairs.join(pair_names, ["left", "right"]).select("row", "n_blocks", "pos", "name")
        width *= 2
        final = final.unionByName(named.where(F.col("n_blocks") <= width))
        level = named.where(F.col("n_blocks") > width)
    named = stored(
        final.join(rows.select("row", "doc_id", "text_sha256"), "row").select("row", "doc_id", "text_sha256", "n_blocks", "name"),
        "exact-duplicates",
    )
    groups = named.groupBy("n_blocks", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size")
    )
    return named.join(groups, ["n_blocks", "name"]).select(
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )
