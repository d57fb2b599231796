"""Passages that documents share, word for word or with small edits.

1. Seeds: of every twelve neighbouring five-word runs of a text the one with the smallest
   hash is a seed, so an unchanged stretch of sixteen words always has one in common with
   its copy.
2. A seed that several documents hold links each of them to two of these documents, the
   ones with the smallest and the largest id.  A passage in a million documents so gives
   two million links, not all pairs.
3. The matches of two documents are chained: in order in both, each match scores, gaps
   cost.  A Fenwick tree over positions finds the best predecessor of a match.
4. Chains are extended on the words themselves, past edits, to the ends that score best.
   That gives the borders of the passage and the share of its words that agree; only then
   is it judged by its length.
5. Where others quote parts of a passage, its seeds may name only them as partners, and
   each shares too little.  Stretches of shared seeds that no passage covers so far are
   linked anew, by pairs of seeds that lie about ``min_words`` words apart: only documents
   that share the stretch between hold both.
6. What is still uncovered is compared by whole runs of the least length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.words import SHINGLE_WORDS, mix, shingle_hashes, word_hashes
from tablekit.operators.relational import small_side
from tablekit.session import stored

MIN_WORDS = 50
MIN_IDENTITY = 0.75
WINDOW = 12
# Cost of a word between two matches, on either side; a match earns its words.
GAP_COST = 0.08
# Matches further apart than this belong to different passages.
MAX_GAP = 40
# Words beside a chain in which its passage may go on.
MARGIN = 2 * (WINDOW + SHINGLE_WORDS)
# Slices that are cut from one copy of a text.
SLICES_PER_ROW = 500


def seeds(words: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the five-word runs that are smallest in some window.

    Where a text repeats the same words over and over, one run is smallest again and again;
    these are numbered, so that such a stretch still gives matches at many positions.
    """
    runs = shingle_hashes(words)
    if not len(runs):
        return np.empty(0, np.int64), runs
    views = np.lib.stride_tricks.sliding_window_view(runs, min(window, len(runs)))
    at = np.unique(views.argmin(axis=1) + np.arange(len(views)))
    hashes, number = runs[at], np.arange(len(at))
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (np.diff(at) <= window)])
    number = number - np.maximum.accumulate(np.where(again, 0, number))
    return at, np.where(number > 0, mix(hashes + number.astype(np.uint64)), hashes)


def _seed_rows(min_words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text)
                if len(words) >= min_words:
                    at, hashes = seeds(words)
                    found.append((np.full(len(at), doc_id, np.int64), at, hashes.view(np.int64)))
            if found:
                yield pd.DataFrame(dict(zip(("doc_id", "at", "seed"), map(np.concatenate, zip(*found)))))

    return rows


def chain(ours: np.ndarray, theirs: np.ndarray, gap_cost: float = GAP_COST) -> list[tuple[int, int, int, int]]:
    """Best chains of matches as (our first, our last, their first, their last) positions.

    A chain steps forward in both documents.  Its score is ``SHINGLE_WORDS`` for each match
    less ``gap_cost`` for each word stepped over on either side; a chain begins anew where
    going on would not pay, and is cut where ``MAX_GAP`` words hold no match.  The cost is a difference of sums of positions, so the best
    predecessor is the largest value among earlier positions, kept in a Fenwick tree.
    """
    order = np.lexsort((-theirs, ours))
    ranks = np.unique(theirs, return_inverse=True)[1] + 1
    size = int(ranks.max()) + 1
    best, holder = [0.0] * size, [-1] * size
    scores, before = [0.0] * len(ours), [-1] * len(ours)
    sums = (gap_cost * (ours + theirs)).tolist()
    ranks = ranks.tolist()
    for i in order.tolist():
        rank, value, previous = ranks[i] - 1, -1e300, -1
        while rank > 0:
            if holder[rank] >= 0 and best[rank] > value:
                value, previous = best[rank], holder[rank]
            rank &= rank - 1
        gain = value - sums[i]
        scores[i] = SHINGLE_WORDS + (gain if gain > 0 else 0.0)
        before[i] = previous if gain > 0 else -1
        rank, value = ranks[i], scores[i] + sums[i]
        while rank < size:
            if holder[rank] < 0 or value > best[rank]:
                best[rank], holder[rank] = value, i
            rank += rank & -rank
    used, found = [False] * len(ours), []
    for end in sorted(range(len(ours)), key=scores.__getitem__, reverse=True):
        if used[end]:
            continue
        i = first = end
        while i >= 0 and not used[i]:
            if max(ours[first] - ours[i], theirs[first] - theirs[i]) > MAX_GAP:
                found.append((int(ours[first]), int(ours[end]), int(theirs[first]), int(theirs[end])))
                end = i
            used[i], first, i = True, i, before[i]
        found.append((int(ours[first]), int(ours[end]), int(theirs[first]), int(theirs[end])))
    return found


def _chains(min_words: int):
    least = min_words - 2 * MARGIN

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by document pair; a pair may go on in the next batch."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            edges = np.flatnonzero((rows["doc_id"].diff() != 0) | (rows["other_id"].diff() != 0))
            rest = rows.iloc[edges[-1] :]
            yield found(rows, edges)
        if rest is not None:
            yield found(rest, np.array([0, len(rest)]))

    def found(rows: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        doc, other, ours, theirs = (rows[c].to_numpy() for c in ("doc_id", "other_id", "at", "other_at"))
        out = [
            (doc[a], other[a], s, e + SHINGLE_WORDS, t, f + SHINGLE_WORDS)
            for a, b in zip(edges[:-1], edges[1:])
            if b - a > 1
            for s, e, t, f in chain(ours[a:b], theirs[a:b])
            if e + SHINGLE_WORDS - s >= least
        ]
        return pd.DataFrame(out, columns=["doc_id", "other_id", "start", "end", "other_start", "other_end"], dtype="int64")

    return run


def distance(a: np.ndarray, b: np.ndarray) -> int:
    """Fewest words to insert, delete or replace between two texts (bit-parallel)."""
    if len(a) == len(b) and (a == b).all():
        return 0
    if not len(a) or not len(b):
        return max(len(a), len(b))
    masks: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    plus, minus, score = full, 0, len(a)
    for word in b.tolist():
        same = masks.get(word, 0)
        diagonal = (((same & plus) + plus) ^ plus) | same | minus
        up, down = minus | ~(diagonal | plus), plus & diagonal
        score += bool(up & top) - bool(down & top)
        up = (up << 1 | 1) & full
        plus, minus = (down << 1 | ~(diagonal | up)) & full, up & diagonal
    return score


def _padded(parts: list[np.ndarray], filler: int) -> np.ndarray:
    out = np.full((len(parts), max(map(len, parts), default=0)), filler, np.int64)
    for row, part in zip(out, parts):
        row[: len(part)] = part
    return out


def extensions(ours: list[np.ndarray], theirs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How many words of each pair of texts belong together from their beginning on.

    An agreeing word scores 1, and one inserted, deleted or replaced costs 1.  The ends with
    the best score count, the nearest of equal ones.
    """
    a, b = _padded(ours, -1), _padded(theirs, -2)
    columns, rows = np.arange(b.shape[1] + 1), np.arange(len(a))
    score = np.broadcast_to(-columns, (len(a), len(columns)))
    best, left, right = (np.zeros(len(a), np.int64) for _ in range(3))
    for i in range(a.shape[1]):
        step = score - 1
        step[:, 1:] = np.maximum(step[:, 1:], score[:, :-1] + np.where(a[:, i, None] == b, 1, -1))
        score = np.maximum.accumulate(step + columns, axis=1) - columns
        end = score.argmax(axis=1)
        better = score[rows, end] > best
        best, left, right = np.where(better, (score[rows, end], np.full(len(a), i + 1), end), (best, left, right))
    return left, right


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = word_hashes(text).astype(np.uint32)
            for span in spans:
                start, end = max(0, span["start"] - MARGIN), min(len(words), span["end"] + MARGIN)
                out.append((span["link"], span["side"], span["start"] - start, end - span["end"], words[start:end].tobytes()))
        yield pd.DataFrame(out, columns=["link", "side", "lead", "tail", "words"])


def _aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words by which passages go on to the left and right of their chains, and their identity."""
    for batch in batches:
        ours, theirs = ([np.frombuffer(w, np.uint32) for w in batch[c]] for c in ("words", "words_1"))
        leads, tails = (list(zip(batch[c], batch[f"{c}_1"])) for c in ("lead", "tail"))
        left = extensions([w[:n][::-1] for w, (n, _) in zip(ours, leads)], [w[:n][::-1] for w, (_, n) in zip(theirs, leads)])
        right = extensions([w[len(w) - n :] for w, (n, _) in zip(ours, tails)], [w[len(w) - n :] for w, (_, n) in zip(theirs, tails)])
        identity = []
        for a, b, lead, tail, l, l_1, r, r_1 in zip(ours, theirs, leads, tails, *left, *right):
            a, b = a[lead[0] - l : len(a) - tail[0] + r], b[lead[1] - l_1 : len(b) - tail[1] + r_1]
            identity.append(1 - distance(a, b) / max(len(a), len(b)))
        yield pd.DataFrame(
            {"link": batch["link"], "left": left[0], "left_1": left[1], "right": right[0], "right_1": right[1], "identity": np.array(identity, float)}
        )


def _uncovered(held: DataFrame, passages: DataFrame) -> DataFrame:
    """Shared seeds that do not lie inside a passage, as ``doc_id``, ``at`` and ``seed``."""
    covers = passages.select("doc_id", F.col("start_word").alias("at"), F.col("end_word").alias("until")).unionByName(
        passages.select(F.col("other_id").alias("doc_id"), F.col("other_start").alias("at"), F.col("other_end").alias("until"))
    )
    covers = covers.groupBy("doc_id", "at").agg(F.max("until").alias("until"))
    so_far = Window.partitionBy("doc_id").orderBy("at", F.asc_nulls_first("seed")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        held.select("doc_id", "at", "seed")
        .unionByName(covers, allowMissingColumns=True)
        .withColumn("until", F.max("until").over(so_far))
        .where(F.col("seed").isNotNull() & (F.coalesce("until", F.lit(0)) < F.col("at") + SHINGLE_WORDS))
        .drop("until")
    )


def _stretches(rows: DataFrame, min_words: int, gap: int = WINDOW) -> DataFrame:
    """Seeds at most ``gap`` words apart whose stretch can hold ``min_words`` shared words, with
    the ``start`` and ``end`` between which these lie.  In an unchanged stretch, seeds are at
    most ``WINDOW`` words apart."""
    order = Window.partitionBy("doc_id").orderBy("at")
    stretch = Window.partitionBy("doc_id", "stretch")
    begins = F.coalesce((F.col("at") - F.lag("at").over(order) > gap).cast("int"), F.lit(0))
    return (
        rows.withColumn("begins", begins)
        .withColumn("stretch", F.sum("begins").over(order))
        .withColumn("start", F.greatest(F.min("at").over(stretch) - (WINDOW - 1), F.lit(0)))
        .withColumn("end", F.max("at").over(stretch) + SHINGLE_WORDS + WINDOW - 1)
        .where(F.col("end") - F.col("start") >= min_words)
        .drop("begins", "stretch")
    )


def _runs(min_words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                words = word_hashes(text)
                for span in spans:
                    part = words[span["start"] : span["end"]]
                    if len(part) >= min_words:
                        runs = shingle_hashes(part, min_words).view(np.int64)
                        yield pd.DataFrame({"doc_id": doc_id, "at": span["start"] + np.arange(len(runs)), "run": runs})

    return rows


def _exact_passages(texts: DataFrame, held: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """Passages shared word for word in stretches that ``passages`` leave uncovered."""
    left = stored(_stretches(_uncovered(held, passages), min_words), "passages")
    holders = held.join(small_side(left.select("seed").distinct()), "seed", "left_semi").select("doc_id", "at")
    spans = (
        _stretches(holders, min_words)
        .select("doc_id", "start", "end")
        .distinct()
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    runs = stored(
        texts.join(small_side(spans), "doc_id").select("doc_id", "text", "spans").mapInPandas(_runs(min_words), "doc_id long, at long, run long"),
        "passages",
    )
    place = F.struct("doc_id", "at")
    ends = runs.groupBy("run").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low.doc_id < high.doc_id")
    other = F.when(F.col("doc_id") == F.col("low.doc_id"), F.col("high")).otherwise(F.col("low"))
    matches = runs.join(ends, "run").select("doc_id", "at", other["doc_id"].alias("other_id"), (other["at"] - F.col("at")).alias("shift")).distinct()
    diagonal = ["doc_id", "other_id", "shift"]
    found = (
        matches.withColumn("begin", F.col("at") - F.row_number().over(Window.partitionBy(*diagonal).orderBy("at")))
        .groupBy(*diagonal, "begin")
        .agg(F.min("at").alias("start_word"), (F.max("at") + min_words).alias("end_word"))
    )
    gaps = left.select(F.col("doc_id").alias("gap_id"), "start", "end").distinct()
    common = F.least("end_word", "end") - F.greatest("start_word", "start")
    return found.join(gaps, (F.col("doc_id") == F.col("gap_id")) & (common >= min_words), "left_semi").select(
        "doc_id",
        "start_word",
        "end_word",
        "other_id",
        (F.col("start_word") + F.col("shift")).alias("other_start"),
        (F.col("end_word") + F.col("shift")).alias("other_end"),
        F.lit(1.0).alias("identity"),
    )


def _held(rows: DataFrame) -> DataFrame:
    """Seeds that several documents hold, with the smallest and largest of their ids."""
    shared = rows.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return stored(rows.join(shared, "seed"), "passages")


def _matches(held: DataFrame, asking: DataFrame) -> DataFrame:
    """Places that the documents ``asking`` share with the two partners that each seed names."""
    partners = held.where("doc_id = low OR doc_id = high").groupBy("seed", F.col("doc_id").alias("other_id")).agg(F.min("at").alias("other_at"))
    return (
        asking.select("seed", "doc_id", "at", F.explode(F.array("low", "high")).alias("other_id"))
        .where("doc_id != other_id")
        .join(partners, ["seed", "other_id"])
        .select("doc_id", "other_id", "at", "other_at")
    )


def _spanning(held: DataFrame, left: DataFrame, min_words: int) -> DataFrame:
    """Pairs of seeds as far apart as the outer seeds of a passage, each named as a seed of its own.

    Considers the seeds in ``left`` in all documents that hold them.  Both ends of a pair get
    a row, so that the pair gives two matches.
    """
    nearest = min_words - SHINGLE_WORDS - 2 * (WINDOW - 1)
    ahead = Window.partitionBy("doc_id").orderBy("at").rangeBetween(max(nearest, 1), max(min_words, 1))
    pairs = (
        held.join(small_side(left.select("seed").distinct()), "seed", "left_semi")
        .withColumn("far", F.collect_list(F.struct("at", "seed")).over(ahead))
        .select("doc_id", "at", "seed", F.explode("far").alias("far"))
    )
    ends = F.array(
        F.struct(F.col("at"), F.xxhash64("seed", "far.seed", F.lit(0)).alias("seed")),
        F.struct(F.col("far.at").alias("at"), F.xxhash64("seed", "far.seed", F.lit(1)).alias("seed")),
    )
    return pairs.select("doc_id", F.explode(ends).alias("end")).select("doc_id", "end.*")


def _aligned_passages(texts: DataFrame, matches: DataFrame, min_words: int, min_identity: float) -> DataFrame:
    """Passages around the chains of ``matches``, long and alike enough."""
    chains = stored(
        matches.repartition("doc_id").sortWithinPartitions("doc_id", "other_id", "at").mapInPandas(
            _chains(min_words), "doc_id long, other_id long, start long, end long, other_start long, other_end long"
        ).withColumn("link", F.monotonically_increasing_id()),
        "passages",
    )
    sides = chains.select("link", F.lit(0).alias("side"), "doc_id", "start", "end").unionByName(
        chains.select("link", F.lit(1).alias("side"), F.col("other_id").alias("doc_id"), F.col("other_start").alias("start"), F.col("other_end").alias("end"))
    )
    rows_of = sides.groupBy("doc_id").agg(F.ceil(F.count(F.lit(1)) / SLICES_PER_ROW).alias("parts"))
    spans = (
        sides.join(small_side(rows_of), "doc_id")
        .groupBy("doc_id", F.pmod(F.xxhash64("link"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("link", "side", "start", "end")).alias("spans"))
    )
    slices = stored(
        texts.join(small_side(spans), "doc_id").select("text", "spans")
        .mapInPandas(_slices, "link long, side int, lead long, tail long, words binary"),
        "passages",
    )
    one, two = slices.where("side = 0").drop("side"), slices.where("side = 1").drop("side")
    two = two.select("link", *[F.col(c).alias(f"{c}_1") for c in ("lead", "tail", "words")])
    aligned = one.join(two, "link").mapInPandas(_aligned, "link long, left long, left_1 long, right long, right_1 long, identity double")
    return stored(
        chains.join(aligned, "link")
        .select(
            "doc_id",
            (F.col("start") - F.col("left")).alias("start_word"),
            (F.col("end") + F.col("right")).alias("end_word"),
            "other_id",
            (F.col("other_start") - F.col("left_1")).alias("other_start"),
            (F.col("other_end") + F.col("right_1")).alias("other_end"),
            "identity",
        )
        .where((F.col("end_word") - F.col("start_word") >= min_words) & (F.col("identity") >= min_identity))
        .distinct(),
        "passages",
    )


def shared_passages(documents: DataFrame, min_words: int = MIN_WORDS, min_identity: float = MIN_IDENTITY) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with another one.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored, and so are rows
    with a null id or text.  Returns one row per passage and partner: ``doc_id``,
    ``start_word`` and ``end_word`` (from 0, end exclusive), ``other_id``, ``other_start`` and
    ``other_end`` in that document, and ``identity``, the share of words that agree.  Every
    run of ``min_words`` words that a document shares word for word with another one overlaps
    such a passage, of which the document is one side.  Only stretches that repeat a single
    word may go unreported beside other passages of their document.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    held = _held(stored(texts.mapInPandas(_seed_rows(min_words), "doc_id long, at long, seed long"), "passages"))
    passages = _aligned_passages(texts, _matches(held, held), min_words, min_identity)
    left = stored(_stretches(_uncovered(held, passages), min_words, MAX_GAP), "passages")
    pairs = _held(_spanning(held, left, min_words))
    asking = pairs.join(small_side(left.select("doc_id").distinct()), "doc_id", "left_semi")
    further = _aligned_passages(texts, _matches(pairs, asking).distinct(), min_words, min_identity)
    passages = stored(passages.unionByName(further).distinct(), "passages")
    return passages.unionByName(_exact_passages(texts, held, passages, min_words))
