"""Periodic runs against a search over all periods."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from tablekit.llm.periodic_runs import find_runs, periodic_runs, run_summary

SCHEMA = "doc_id long, text string, runs string, start long, collapsed int"


def runs_of(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(6, 4 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words: list[str]) -> str:
    dropped = {i for start, length, period in runs_of(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repeating(rng: random.Random, n: int, letters: int) -> list[int]:
    words = [rng.randrange(letters) for _ in range(n)]
    for _ in range(rng.randrange(3)):
        start = rng.randrange(n)
        period = rng.randrange(1, (n - start) // 3 + 2)
        for i in range(start, rng.randrange(start, n + 1)):
            words[i] = words[start + (i - start) % period]
    return words


def test_all_runs_are_found():
    rng = random.Random(5)
    for _ in range(1500):
        words = repeating(rng, rng.randrange(1, 300), rng.choice([1, 2, 3, 60]))
        assert [tuple(r) for r in find_runs(np.array(words)).tolist()] == runs_of(words)


def test_long_periods():
    words = np.tile(np.random.default_rng(1).integers(0, 1000, 30_000), 5)
    assert find_runs(words[7:]).tolist() == [[0, 149_993, 30_000]]
    assert find_runs(words[: 4 * 30_000 - 1]).tolist() == []


def test_summary_of_documents(spark):
    rng = random.Random(6)
    texts = [None, "", " \t\n", "go " * 300, "Go go " * 3, "a b\xa0c " * 9, "x y\n" * 4 + "x"]
    texts += [" ".join(f"w{x}" for x in repeating(rng, 200, 3)) for _ in range(40)]
    rows = [(i // 2, text, "x", 1, 2) for i, text in enumerate(texts)] + [(None, "b " * 6, None, None, None)]
    expected = []
    for doc_id, text, *_ in rows:
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = runs_of(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (lines, collapsed(words))]
        expected.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None, *digests))
    got = run_summary(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
