"""Short codes for vectors: each part of a vector is replaced by the nearest codebook entry.

Vectors are turned into whole numbers and cut into equal parts.  Lloyd's iteration fits a
codebook for each position: every part is assigned to its nearest entry, then each entry
becomes the mean of its parts.  All distances are exact, so results don't depend on how rows
are split over tasks.

Each part keeps its entry and its distance.  If that entry did not move in the last
update, all other entries that stayed are still no nearer, so only the entries that moved
are compared with the kept distance.  Other parts are compared with all entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.operators.relational import small_side
from tablekit.session import stored

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Components count as at most this large, so that squared distances stay exact.
LARGEST = 1 << 25
# Whole numbers up to here are exact in floating point, where products are fastest.
EXACT_FLOAT = 1 << 53


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``x`` from the entries."""
    largest = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * x.shape[1] * int(largest) ** 2 < EXACT_FLOAT else np.int64
    x, entries = x.astype(kind), entries.astype(kind)
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)


def assign(x: np.ndarray, code: np.ndarray, error: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Bring the entry and distance of each row of ``x`` up to date with the moved entries.

    ``code`` and ``error`` are changed in place; a row without an entry has code -1.  Of equally
    near entries the one with the lower index counts.
    """
    rescan = (code < 0) | moved[code]
    if rescan.any():
        found = _distances(x[rescan], entries)
        code[rescan] = found.argmin(axis=1)
        error[rescan] = found.min(axis=1)
    active = np.flatnonzero(moved)
    stayed = np.flatnonzero(~rescan)
    if len(active) and len(stayed):
        found = _distances(x[stayed], entries[active])
        nearest, distance = active[found.argmin(axis=1)], found.min(axis=1)
        better = (distance < error[stayed]) | ((distance == error[stayed]) & (nearest < code[stayed]))
        code[stayed[better]], error[stayed[better]] = nearest[better], distance[better]


def _assign_all(books: np.ndarray, moved: np.ndarray):
    parts, _, width = books.shape

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = lambda name, n: batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, n).copy()
            x, code, error = matrix("vector", parts * width), matrix("code", parts), matrix("error", parts)
            for p in range(parts):
                assign(x[:, p * width : (p + 1) * width], code[:, p], error[:, p], books[p], moved[p])
            columns = {name: batch.column(name) for name in batch.schema.names}
            ends = pa.array(np.arange(0, code.size + 1, parts, dtype=np.int32))
            columns["code"] = pa.ListArray.from_arrays(ends, pa.array(code.ravel()))
            columns["error"] = pa.ListArray.from_arrays(ends, pa.array(error.ravel()))
            yield pa.RecordBatch.from_pydict(columns)

    return update


def _moved_entries(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    parts, _, width = books.shape
    own = [F.sum(F.get("vector", F.col("part") * width + i).cast("long")).alias(f"s{i}") for i in range(width)]
    sums = state.select("vector", F.posexplode("code").alias("part", "entry")).groupBy("part", "entry").agg(F.count(F.lit(1)).alias("n"), *own)
    means = books.copy()
    for row in sums.collect():
        means[row["part"], row["entry"]] = [total // row["n"] for total in row[3:]]
    return means


def compress_vectors(
    vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors, and the codebooks: one row of entries for each position of a part.

    ``vectors`` needs ``vec_id``, ``label`` and the ``vector`` column; other columns are ignored.
    Each component counts as the whole number at or below 1024 times its value.  A vector that is
    null, or has a null or non-finite component, is left out, and so is one that has another
    length than the vector with the smallest id or can't be cut into equal parts.  The codebooks
    start from the ``entries`` smallest ids, or from all if there are fewer.  Returns one row per
    vector that is left: ``vec_id``, ``label``, ``vector``, ``code`` (an entry for each part) and
    ``error`` (squared distance of each part).
    """
    spark = vectors.sparkSession
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(value, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    usable = vectors.where(finite & (F.size(value) > 0) & (F.size(value) % parts == 0)).select("vec_id", "label", whole.alias("vector"))
    order = [F.col("vec_id").asc_nulls_last(), F.col("vector")]
    first = usable.orderBy(*order).select(F.size("vector")).first()
    length = first[0] if first else parts
    usable = usable.where(F.size("vector") == length)
    start = [row["vector"] for row in usable.orderBy(*order).limit(entries).collect()]
    books = np.array(start, np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    moved = np.ones(books.shape[:2], bool)
    none = lambda value, kind: F.array_repeat(F.lit(value), parts).cast(f"array<{kind}>")
    state = usable.select("*", none(-1, "int").alias("code"), none(0, "bigint").alias("error"))
    for round_ in range(rounds + 1):
        state = stored(state.mapInArrow(_assign_all(books, moved), state.schema), "vector-codes")
        if round_ < rounds:
            means = _moved_entries(state, books)
            moved, books = (means != books).any(axis=2), means
    return state, books


def code_summary(vectors: DataFrame) -> DataFrame:
    """Code and error of every vector, the error of its label, and a fingerprint of the codebooks.

    Input and rows as in ``compress_vectors``.  ``code`` has two hex digits per part; rows without
    a label share one ``label_error``.  ``codebooks_sha256`` covers all components of all entries.
    """
    state, books = compress_vectors(vectors)
    fingerprint = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    error = F.aggregate("error", F.lit(0).cast("long"), lambda a, b: a + b)
    codes = state.select("vec_id", "label", F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code"), error.alias("error"))
    per_label = small_side(codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")))
    return codes.join(per_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(fingerprint).alias("codebooks_sha256")
    )
