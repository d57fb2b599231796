"""Stretches of words that repeat with a period, found with minimizers of several sizes.

A run is a stretch of consecutive words in which words one period apart are identical, which
no neighbouring word continues, and which holds at least four periods.

* Periods up to ``SHORT`` words are found by comparing each word with the one a period later.
* For periods between ``g/2`` and ``g`` words, for ``g`` = 16, 32, 64 and so on, every sequence of
  ``g`` words gets a hash, and the smallest hash of each window of ``g/2`` neighbours is a
  minimizer.  Inside a run the same minimizers come back after exactly one period, so the
  distance of two equal neighbours gives the period.  The words themselves then confirm and
  extend the run, so a hash collision cannot create one.

A text of n words takes about n * log(n)**2 steps, whatever repeats in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.words import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHORT = 8
MIN_WORDS = 6
MIN_PERIODS = 4
# Words whose runs are looked for at once; a longer text is handled alone.
WORDS_AT_ONCE = 200_000

RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_LATER = np.uint64(0x9E3779B97F4A7C15)


def _windowed(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """Smallest or largest value of each window; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest hash of some window."""
    smallest = np.pad(_windowed(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(_windowed(smallest, width, np.maximum) == hashes)


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common start of two arrays, compared in growing pieces."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        differ = np.flatnonzero(a[done : min(n, done + step)] != b[done : min(n, done + step)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return n


def _short_runs(words: np.ndarray) -> Iterator[np.ndarray]:
    """Start, end and period of stretches with a period of at most ``SHORT`` words."""
    for period in range(1, min(SHORT, len(words) - 1) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.diff(same)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + period
        yield np.stack([starts, ends, np.full(len(starts), period)], axis=1)


def _long_runs(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """The same for longer periods, in texts of at most ``longest`` words."""
    hashes, size = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while len(hashes) > size and MIN_PERIODS * (size // 2 + 1) <= longest:
        if size > SHORT:
            places = _minimizers(hashes, size // 2)
            places = places[np.argsort(hashes[places], kind="stable")]
            period = np.diff(places)
            seeds = (hashes[places[1:]] == hashes[places[:-1]]) & (period > size // 2) & (period <= size)
            found, last = [], (0, 0, 0)
            for q, at in sorted(zip(period[seeds].tolist(), places[:-1][seeds].tolist())):
                if q != last[2] or at + q >= last[1]:
                    start = at - _equal_words(words[:at][::-1], words[q : at + q][::-1])
                    last = (start, at + q + _equal_words(words[at:], words[at + q :]), q)
                    found.append(last)
            yield np.array(found, np.int64).reshape(-1, 3)
        hashes, size = mix(hashes[:-size] * _LATER + hashes[size:]), 2 * size


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of a sequence of numbered words: rows of start, length and smallest period.

    Several texts can be given at once, with a number of its own after each; then ``longest``
    is the length of the longest.
    """
    found = np.concatenate([np.empty((0, 3), np.int64), *_short_runs(words), *_long_runs(words, longest or len(words))])
    length = found[:, 1] - found[:, 0]
    found = found[length >= np.maximum(MIN_WORDS, MIN_PERIODS * found[:, 2])]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # A stretch also repeats with each multiple of its period; the smallest comes first.
    again = (found[1:, :2] == found[:-1, :2]).all(axis=1)
    found = found[np.concatenate([np.ones(min(1, len(found)), bool), ~again])]
    found[:, 1] -= found[:, 0]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _describe(texts: list[list[str]]) -> Iterator[tuple[list[dict], str]]:
    """Runs and collapsed text of each of several texts."""
    lengths = np.array([len(words) for words in texts])
    starts = np.cumsum(lengths + 1) - lengths - 1
    names: dict[str, int] = {}
    numbered = np.empty(int((lengths + 1).sum()), np.int64)
    for i, (start, words) in enumerate(zip(starts, texts)):
        numbered[start : start + len(words)] = [names.setdefault(w, len(names)) for w in words]
        numbered[start + len(words)] = -2 - i
    runs = find_runs(numbered, int(lengths.max(initial=0)))
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, words in enumerate(texts):
        own = runs[first[i] : first[i + 1]] - [starts[i], 0, 0]
        if len(own):
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, own[:, 0] + own[:, 2], 1)
            np.add.at(depth, own[:, 0] + own[:, 1], -1)
            words = compress(words, np.cumsum(depth)[:-1] == 0)
        yield [{"start": s, "length": n, "period": q} for s, n, q in own.tolist()], " ".join(words)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        waiting: list[list[str]] = []
        size, done = 0, 0
        for i, text in enumerate(batch["text"]):
            waiting.append(WORD.findall(text or ""))
            size += len(waiting[-1])
            if size > WORDS_AT_ONCE or i == len(batch) - 1:
                runs, collapsed = zip(*_describe(waiting))
                ids = batch["doc_id"].iloc[done : i + 1].astype("Int64")
                yield pd.DataFrame({"doc_id": ids.array, "runs": runs, "collapsed": collapsed})
                waiting, size, done = [], 0, i + 1


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Runs of every whole text, and the text with one period of each.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A null or blank
    text has no runs and an empty collapsed text.  Returns one row per input row: ``doc_id``,
    ``runs`` (``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``: the words that no run holds after its first period, joined by one space.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_read, RUNS)


def run_summary(documents: DataFrame) -> DataFrame:
    """Number of runs, the run with the most periods and fingerprints, for every document.

    Among runs with equally many periods the first one counts, then the one with the shorter
    period.  ``runs_sha256`` covers a line ``start,length,period`` for each run,
    ``collapsed_sha256`` the collapsed text.  Input as in ``periodic_runs``.
    """
    longer = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(longer(a, b), b).otherwise(a))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return periodic_runs(documents).withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
