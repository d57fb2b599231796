"""Packing of tokenised documents into sequences of fixed capacity.

Documents longer than a sequence are cut; then it is a bin packing problem over lengths.
Only the number of pieces of each length matters for the plan, so the plan is made on a
histogram with one entry per length, whatever the size of the corpus:

* Dominance reduction after Martello and Toth: where one set of pieces provably does at
  least as well as any other that holds the longest piece, it is fixed as a sequence.
* What remains is packed by best fit, longest first.

The plan is a list of *runs*: pieces number a to b of a length take consecutive sequences
at one offset.  Each piece finds its run by its length and its number among pieces of that
length, which is counted per task and offset by the tasks before it.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.relational import small_side
from tablekit.session import stored

CAPACITY = 1024
END_OF_TEXT = 2
RANK_FILE = "byte_bpe_50k.tiktoken"
# Text that is a token of its own wherever it stands, in that vocabulary.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Contractions, words, numbers, other signs (each with one leading space) and white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, task int, nth long"
_encoders: dict[int, object] = {}


def encoder(ranks: bytes):
    """Function from text to token ids, from the contents of a rank file; kept for the life of the process."""
    import tiktoken

    key = zlib.crc32(ranks)
    if key not in _encoders:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encoders[key] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens=SPECIAL_TOKENS)
    return functools.partial(_encoders[key].encode, allowed_special="all")


def _pieces(ranks: Broadcast, capacity: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task, numbers = encoder(ranks.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(encode(text or "") + [END_OF_TEXT], dtype="<u4")
                first = len(ids) % capacity or capacity
                ends = range(first, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end]), task, numbers[end - start]))
                    numbers[end - start] += 1
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])
            yield out.astype({"doc_id": "Int64"})

    return cut


class Plan:
    """Runs of pieces of one length over consecutive sequences, built up by the packing steps."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.left, self.capacity, self.sequences = Counter({s: n for s, n in counts.items() if n}), capacity, 0
        self._placed: Counter = Counter()
        self._runs: list[tuple[int, int, int, int]] = []
        self._reduce()
        self._best_fit()
        self._runs.sort()

    def _place(self, size: int, n: int, sequence: int, offset: int) -> None:
        """The next n pieces of a size go to n sequences from the given one on."""
        self._runs.append((size, self._placed[size], sequence, offset))
        self._placed[size] += n
        self.left[size] -= n
        if not self.left[size]:
            del self.left[size]

    def _dominating(self, longest: int) -> tuple[int, ...] | None:
        """Sizes of a set with the longest piece that is as good as any other, if provable."""
        rest = Counter(self.left)
        rest[longest] -= 1
        room = self.capacity - longest
        fitting = sorted(s for s, n in rest.items() if n and s <= room)
        if not fitting:
            return (longest,)
        repeated = lambda sizes: [s for s in sizes for _ in range(min(rest[s], 3))]
        best, least = fitting[-1], repeated(fitting[:3])[:3]
        if best == room or len(least) < 2 or least[0] + least[1] > room:
            return longest, best  # a full sequence, or no third piece fits anywhere
        if len(least) == 3 and sum(least) <= room:
            return None
        rest[best] -= 1
        second = max((s for s in fitting if rest[s] and s <= room - best), default=None)
        rest[best] += 1
        if second is None:
            return None
        above = repeated([s for s in fitting if s > second][:2])[:2]
        return (longest, best, second) if len(above) < 2 or sum(above) > room else None

    def _reduce(self) -> None:
        changed = True
        while changed:
            changed = False
            for size in sorted(self.left, reverse=True):
                while self.left[size] and (found := self._dominating(size)):
                    n = min(self.left[s] // k for s, k in Counter(found).items())
                    offset = 0
                    for s in found:
                        self._place(s, n, self.sequences, offset)
                        offset += s
                    self.sequences += n
                    changed = True

    def _best_fit(self) -> None:
        open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
        for size in sorted(self.left, reverse=True):
            while n := self.left[size]:
                room = min((r for r, groups in open_.items() if r >= size and groups), default=self.capacity)
                if open_[room]:
                    first, many = open_[room].pop()
                else:
                    first, many = self.sequences, -(-n // (room // size))
                    self.sequences += many
                each = min(room // size, n)
                used = min(many, n // each)
                if many > used:
                    open_[room].append((first + used, many - used))
                for k in range(each):
                    self._place(size, used, first, self.capacity - room + k * size)
                open_[room - each * size].append((first, used))
            open_.pop(0, None)

    def find(self, sizes: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their sizes and their numbers within the size."""
        size, start, sequence, offset = np.array(self._runs, dtype=np.int64).T
        at = np.searchsorted((size << 48) + start, (sizes << 48) + numbers, side="right") - 1
        return sequence[at] + numbers - start[at], offset[at]


def pack_documents(documents: DataFrame, rank_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the method finds.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored, a null text is
    empty, and rows that repeat are packed each.  ``rank_file`` is a byte-pair rank file,
    by default ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names; the
    strings of ``SPECIAL_TOKENS`` become those tokens.  Every document ends with the token
    ``END_OF_TEXT``.  Only documents longer than a sequence are cut, and only their first
    piece is shorter than one.  Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    with open(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = stored(texts.mapInPandas(_pieces(ranks, capacity), PIECES), "packing")
    per_task = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "packing")
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Plan(counts, capacity)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(small_side(before), ["length", "task"]).select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", (F.col("before") + F.col("nth")).alias("number")
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["sequence_id"], batch["offset"] = plan.find(batch["length"].to_numpy(), batch["number"].to_numpy())
            yield batch.drop(columns="number").astype({"doc_id": "Int64"})

    return numbered.mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
