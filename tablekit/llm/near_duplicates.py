"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Each document becomes the set of its distinct five-word shingles.  One pass makes a
   sketch: MinHash minima, of which bands serve as bucket keys and the low ``BITS`` bits
   are packed into a signature of a few dozen bytes.
2. Documents with equal sets form one class, and only its smallest id goes on, so large
   groups of copies cost one row.
3. Buckets of equal bands propose candidates.  A bucket links its members to its smallest
   id only, never all to all; connected buckets are a *family*, which holds every pair
   that shares a bucket.
4. Inside a family, packed signatures give collision-corrected similarity estimates by
   bit counts, and every promising pair of different clusters is decided on the full sets.
   Families too large for one task are dealt out in blocks (see ``_family_links``).
5. Confirmed links and classes give connected components.

Memory in a task is bounded by two blocks of ``block_shingles``, not by the size of a family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.words import mix, shingle_hashes, word_hashes
from tablekit.operators.graph import connected_components
from tablekit.operators.relational import small_side
from tablekit.session import stored

BANDS = 40
ROWS = 5
BITS = 2
SIMILARITY = 0.75
# An estimate this far under the threshold rules a pair out: over five standard errors of
# the corrected estimate with BANDS * ROWS minima.
MARGIN = 0.2
# Shingles that one task holds at a time when it compares documents of a family.
BLOCK_SHINGLES = 1_500_000
# Documents of a part of a family; a task holds the signatures of two parts at a time.
PART_DOCUMENTS = 10_000

_rng = np.random.default_rng(20240229)
_FACTORS = (_rng.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)).astype(np.uint32)
_SHIFTS = _rng.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)
_PLACES = _rng.integers(0, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)

SKETCH = "doc_id long, n_shingles long, set_low long, set_high long, signature binary, bands array<long>"


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text; empty for a text without words."""
    return np.unique(shingle_hashes(word_hashes(text))) if text else np.empty(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over the set (32 bits each)."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 2048):  # pieces that stay in the processor's cache
        np.minimum(least, (_FACTORS * low[at : at + 2048] + _SHIFTS).min(axis=1), out=least)
    return least


def packed(least: np.ndarray) -> bytes:
    """The low bits of the minima, one bit plane after the other."""
    scrambled = mix(least.astype(np.uint64))
    planes = [np.packbits(((scrambled >> np.uint64(b)) & np.uint64(1)).astype(np.uint8)) for b in range(BITS)]
    return b"".join(p.tobytes() for p in planes)


def estimated(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to many, corrected for chance agreement of low bits."""
    differing = np.bitwise_or.reduce((others ^ signature).reshape(len(others), BITS, -1), axis=1)
    agreeing = 1 - np.bitwise_count(differing).sum(axis=1) / (BANDS * ROWS)
    chance = 0.5**BITS
    return (agreeing - chance) / (1 - chance)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingle_set(text)
            if not len(found):
                rows.append((doc_id, 0, None, None, None, None))
                continue
            least = minima(found)
            bands = (mix(least.astype(np.uint64)).reshape(BANDS, ROWS) * _PLACES).sum(axis=1, dtype=np.uint64)
            keys = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            sums = np.array([found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)]).view(np.int64)
            rows.append((doc_id, len(found), sums[0], sums[1], packed(least), keys))
        out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_low", "set_high", "signature", "bands"])
        yield out.astype({"set_low": "Int64", "set_high": "Int64"})


def _family_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch["shingles"] = [shingle_set(text).tobytes() for text in batch["text"]]
        yield batch.drop(columns="text")


def links_within(ids: np.ndarray, clusters: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links that join the clusters of a block as far as its similar pairs allow.

    A pair already in one cluster needs no test; any other pair whose estimate is not
    clearly too low is decided on the full sets.  Returns at most one link for each
    document.
    """
    sizes = np.array([len(s) for s in sets])
    _, local = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(local.max() + 1, np.int64)
    cluster = clusters.copy()
    found = []
    for i in range(len(ids) - 1):
        later = np.flatnonzero(cluster[i + 1 :] != cluster[i]) + i + 1
        later = later[np.minimum(sizes[later], sizes[i]) >= similarity * np.maximum(sizes[later], sizes[i]) - 1e-9]
        later = later[estimated(signatures[i], signatures[later]) >= similarity - MARGIN] if len(later) else later
        if not len(later):
            continue
        own = local[starts[i] : starts[i + 1]]
        mark[own] = 1
        if len(later) * 8 < len(ids):
            common = np.array([mark[local[starts[j] : starts[j + 1]]].sum() for j in later])
        else:
            common = np.add.reduceat(mark[local], starts[:-1])[later]
        mark[own] = 0
        union = sizes[i] + sizes[later] - common
        for j in later[100 * common >= round(100 * similarity) * union]:
            if cluster[j] != cluster[i]:
                found.append((int(ids[j]), int(ids[i])))
                cluster[cluster == cluster[j]] = cluster[i]
    return found


def _block_links(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values("doc_id")
    signatures = np.frombuffer(b"".join(block["signature"]), np.uint8).reshape(len(block), -1)
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
    found = links_within(block["doc_id"].to_numpy(), block["cluster"].to_numpy(), signatures, sets)
    return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")


def _promising(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents of two parts that may be similar to one of another cluster, and the blocks of both."""
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
    sizes, cluster, part, block = (rows[c].to_numpy() for c in ("n_shingles", "cluster", "part", "own"))
    needed = np.zeros((len(rows), int(rows["blocks"].iloc[0])), bool)
    place, within = np.arange(len(rows)), rows["low"].iloc[0] == rows["high"].iloc[0]
    for i in np.flatnonzero(part == rows["low"].iloc[0]):
        others = np.flatnonzero((cluster != cluster[i]) & ((place > i) if within else (part != part[i])))
        others = others[np.minimum(sizes[others], sizes[i]) >= SIMILARITY * np.maximum(sizes[others], sizes[i]) - 1e-9]
        others = others[estimated(signatures[i], signatures[others]) >= SIMILARITY - MARGIN] if len(others) else others
        needed[i, block[others]] = True
        needed[others, block[i]] = True
    at, other = np.nonzero(needed)
    low, high = np.minimum(block[at], other), np.maximum(block[at], other)
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[at], "block": low * needed.shape[1] + high}).astype("int64")


def _compare(members: DataFrame) -> DataFrame:
    return members.groupBy("family", "block").applyInPandas(_block_links, "src long, dst long")


def _clustered(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the cluster that the links found so far put them in."""
    found = connected_components(links).select(F.col("vertex").alias("doc_id"), F.col("component").alias("_now"))
    return members.join(small_side(found), "doc_id", "left").withColumn(
        "cluster", F.coalesce("_now", "doc_id")
    ).drop("_now")


def _family_links(members: DataFrame, block_shingles: int) -> DataFrame:
    """Links between similar documents of each family.

    A family within the limit is one block and done in one step.  A larger one is first
    dealt into random blocks, twice, which merges the bulk of its clusters.  Then the packed
    signatures of all its documents are compared, part against part, and documents that may
    be similar to one of another cluster meet it where their two blocks are compared.  So
    each promising pair of different clusters is decided, and no task holds the shingles of
    more than two blocks.
    """
    sizes = members.groupBy("family").agg(F.sum("n_shingles").alias("_all"), F.count(F.lit(1)).alias("_rows"))
    blocks = sizes.select("family", F.ceil(F.col("_all") / block_shingles).cast("long").alias("blocks"), F.ceil(F.col("_rows") / PART_DOCUMENTS).alias("parts"))
    members = stored(members.join(small_side(blocks), "family"), "near-duplicates")
    dealt = lambda seed, among="blocks": F.pmod(F.xxhash64("doc_id", F.lit(seed)), among)
    members = members.withColumn("cluster", F.col("doc_id"))
    links = stored(_compare(members.withColumn("block", dealt(0))), "near-duplicates")
    large = members.where("blocks > 1")
    if large.isEmpty():
        return links
    links = stored(links.unionByName(_compare(_clustered(large, links).withColumn("block", dealt(1)))), "near-duplicates")
    large = stored(_clustered(large, links), "near-duplicates")
    met = (
        large.select("family", "doc_id", "cluster", "n_shingles", "signature", "blocks", dealt(1).alias("own"), dealt(2, "parts").alias("part"), "parts")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .groupBy("family", "low", "high")
        .applyInPandas(_promising, "doc_id long, block long")
        .distinct()
    )
    last = _compare(large.join(stored(met, "near-duplicates"), "doc_id"))
    return stored(links.unionByName(last), "near-duplicates")


def near_duplicates(documents: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Groups of documents linked by a similarity of 0.75 or more.

    ``documents`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.  Two
    documents are linked when the Jaccard similarity of their shingle sets is at least
    0.75; fewer than five words count as one shingle.  A null text, or one without words,
    has an empty set and is linked with nothing.  Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (true
    for that smallest one).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInPandas(_sketches, SKETCH), "near-duplicates")
    same = ["n_shingles", "set_low", "set_high"]
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    first = filled.groupBy(*same).agg(F.min(F.struct("doc_id", "signature", "bands")).alias("one"))
    first = stored(first.select("one.*", "n_shingles"), "near-duplicates")

    entries = first.select("doc_id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1")
    proposed = entries.join(small_side(buckets.select("band", "least")), "band").where("doc_id != least")
    families = connected_components(proposed.select("doc_id", "least").distinct(), "doc_id", "least")
    families = families.select(F.col("vertex").alias("doc_id"), F.col("component").alias("family"))
    chosen = small_side(first.join(small_side(families), "doc_id").select("doc_id", "n_shingles", "signature", "family"))
    members = texts.join(chosen, "doc_id").mapInPandas(
        _family_sets, "doc_id long, n_shingles long, signature binary, family long, shingles binary"
    )
    links = _family_links(members, block_shingles)
    linked = connected_components(links).select(F.col("vertex").alias("first_id"), F.col("component").alias("linked_id"))
    classes = small_side(
        classes.join(small_side(linked), "first_id", "left").select(*same, F.coalesce("linked_id", "first_id").alias("_least"))
    )
    component = F.coalesce("_least", "doc_id")
    return sketches.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
