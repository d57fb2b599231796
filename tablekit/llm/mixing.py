"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is built from blocks of equally many words.  Blocks go to the sources with the
highest quotients ``target / (2 * seats + 1)``, which gives every source a whole number of
blocks, and a source's blocks go to its shards by the same rule.  In each shard documents
stand in a seeded order, and the shard's quota takes blocks from the front, once through
the whole shard for every full pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.columns import WORD
from tablekit.operators.relational import small_side
from tablekit.session import stored

BLOCK_WORDS = 64
SHARD_WORDS = 50_000_000
# Bounds a shard of a source whose texts are tiny or empty.
SHARD_ROWS = 1_000_000
MAX_PASSES = 2


def cycled_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """A weight for each source: the given ones, repeating, over the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    place = (F.row_number().over(order) - 1) % len(weights)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return documents.select("source").distinct().select("source", F.get(cycle, place).alias("weight"))


def targets(sources: DataFrame, share: float, max_passes: float = MAX_PASSES) -> DataFrame:
    """Add ``target`` to rows of ``source``, ``weight`` and ``source_size`` (one per source).

    All targets sum to ``share`` of all sizes and follow the weights, but none exceeds
    ``max_passes`` times its source's size; what such a source can't take is shared by
    weight among the others.  With sources ordered by how soon they are full, running sums
    give the level (words per unit of weight) that is left for a source and those after it.
    It rises while sources fill up and falls afterwards, so its maximum is the final level.
    """
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    return (
        sources.withColumn("_cap", F.col("source_size") * float(max_passes))
        .withColumn("_total", F.sum("source_size").over(everything) * float(share))
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least("_cap", F.col("_level") * F.col("weight")))
        .drop("_cap", "_total", "_level")
    )


def apportion(parties: DataFrame, votes: str, seats: Column, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``quota``: whole seats for each party of a group by highest quotients.

    ``seats`` is the number of seats of the party's group; ties go by ``order``.  The final
    divisor lies within half a seat per party of the plain one, so most seats are certain
    and only about three per party compete.
    """
    members = Window.partitionBy(*[F.col(c) for c in group]) if group else Window.partitionBy(F.lit(0))
    known = parties.withColumn("_seats", seats).withColumn("_half", F.count(F.lit(1)).over(members) / 2)
    known = known.withColumn("_rate", F.try_divide(F.col(votes), F.sum(votes).over(members)))
    sure = F.greatest(F.floor(F.col("_rate") * (F.col("_seats") - F.col("_half")) + 0.5) - 1, F.lit(0))
    most = F.floor(F.col("_rate") * (F.col("_seats") + F.col("_half")) + 0.5) + 1
    known = known.withColumn("_sure", F.coalesce(sure, F.lit(0)).cast("long"))
    known = known.withColumn("_open", F.col("_seats") - F.sum("_sure").over(members))
    claims = known.withColumn("_seat", F.explode(F.sequence("_sure", F.coalesce(most.cast("long"), F.col("_sure")))))
    ranked = members.orderBy((F.col(votes) / (2 * F.col("_seat") + 1)).desc(), *[F.col(c).asc_nulls_last() for c in order])
    won = (F.row_number().over(ranked) <= F.col("_open")) & (F.col(votes) > 0)
    return (
        claims.withColumn("_won", won.cast("long"))
        .groupBy(*parties.columns, "_sure")
        .agg(F.sum("_won").alias("_won"))
        .withColumn("quota", F.col("_sure") + F.col("_won"))
        .drop("_sure", "_won")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """How many words of each document a mix with the given source weights takes.

    ``documents`` needs ``doc_id``, ``text`` and ``source``, ``weights`` one positive
    ``weight`` per ``source`` (null is a source too); other columns are ignored.  A null
    text has no words.  Returns one row per input row: ``doc_id``, ``size`` (its words),
    ``source_size``, ``target`` (of its source, see ``targets``) and ``taken``, at most
    twice the size.  The same input and seed give the same mix.
    """
    sized = stored(
        documents.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"),
        ),
        "mixing",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    weighted = totals.alias("t").join(weights.alias("w"), F.expr("t.source <=> w.source")).select("t.*", "weight")
    aimed = targets(weighted, share)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    aimed = apportion(aimed, "target", blocks, [], ["source"]).withColumnRenamed("quota", "_blocks")
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.ceil(F.col("_rows") / SHARD_ROWS))
    aimed = small_side(aimed.withColumn("_shards", shards).drop("_rows"))

    dealt = sized.alias("d").join(aimed.alias("s"), F.expr("d.source <=> s.source")).select(
        "d.*", "source_size", "target", "_blocks", F.pmod(F.xxhash64("place"), "_shards").alias("shard")
    )
    shards = dealt.groupBy("source", "shard", "_blocks").agg(F.sum("size").alias("shard_size"))
    shards = apportion(shards, "shard_size", F.col("_blocks"), ["source"], ["shard"])
    in_shard = F.greatest(F.ceil(F.col("shard_size") / block_words), F.lit(1))
    shards = shards.withColumn("quota", F.least("quota", MAX_PASSES * in_shard)).select(
        "source",
        "shard",
        F.floor(F.col("quota") / in_shard).alias("passes"),
        (F.col("quota") % in_shard * block_words).alias("front"),
    )
    placed = dealt.withColumn(
        "_end",
        F.sum("size").over(
            Window.partitionBy("source", "shard").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    part = F.greatest(F.least(F.col("front") - (F.col("_end") - F.col("size")), F.col("size")), F.lit(0))
    joined = placed.alias("d").join(
        small_side(shards).alias("q"), F.expr("d.source <=> q.source AND d.shard = q.shard")
    )
    return joined.select(
        "doc_id", "size", "source_size", "target", (F.col("passes") * F.col("size") + part).cast("long").alias("taken")
    )


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    pattern = F.concat(F.lit("^(?:[\\x20\\x09-\\x0D]*+[^\\x20\\x09-\\x0D]++){"), n.cast("string"), F.lit("}+"))
    return F.coalesce(F.regexp_substr(text, pattern), F.lit(""))
