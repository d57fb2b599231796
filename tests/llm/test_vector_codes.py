"""Vector codes against a plain Lloyd iteration that compares every part with every entry."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tablekit.llm.vector_codes import code_summary, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, code string, error long"


def plain_lloyd(rows: list[tuple]) -> list[tuple]:
    vectors = np.array([[math.floor(1024 * x) for x in row[1]] for row in sorted(rows)], np.int64)
    width = vectors.shape[1] // 4
    codes, error, components = [], np.zeros(len(vectors), np.int64), []
    for at in range(0, 4 * width, width):
        x = vectors[:, at : at + width]
        entries = x[:256].copy()
        for round_ in range(5):
            distance = ((x[:, None] - entries) ** 2).sum(axis=2)
            code = distance.argmin(axis=1)
            for e in set(code.tolist()) if round_ < 4 else ():
                entries[e] = x[code == e].sum(axis=0) // (code == e).sum()
        codes.append(code)
        error += distance.min(axis=1)
        components += entries.ravel().tolist()
    labels = [row[2] for row in sorted(rows)]
    per_label = {label: sum(int(e) for e, other in zip(error, labels) if other == label) for label in labels}
    fingerprint = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return [
        (row[0], "".join(f"{c[i]:02x}" for c in codes), int(error[i]), per_label[row[2]], fingerprint)
        for i, row in enumerate(sorted(rows))
    ]


@pytest.mark.parametrize("scale", [0.3, 3000.0])
def test_codes_equal_a_plain_iteration(spark, scale):
    values = np.random.default_rng(2).normal(0, scale, (700, 12)).astype(np.float32)
    values[300:420] = values[5]  # copies
    values[::7] = np.round(values[::7], 1)  # ties
    rows = [(3 * i - 90, v.tolist(), [None, 1, 2][i % 3], "x", "y", 1) for i, v in enumerate(values)]
    broken = [None, [], [1.0], [None] * 12, [math.nan] * 12, [0.5] * 11 + [-math.inf]]
    odd = [(1 + 3 * i, v, 1, None, None, None) for i, v in enumerate(broken)]
    got = code_summary(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == plain_lloyd(rows)


def test_few_or_no_vectors(spark):
    rows = [(i, [float(i), 0.0, 1.0, 2.0], None, "x", "y", 1) for i in (4, 9)]
    state, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id, r.code, r.error) for r in state.collect()) == [(4, [0] * 4, [0] * 4), (9, [1, 0, 0, 0], [0] * 4)]
    assert books.shape == (4, 2, 1)
    assert code_summary(spark.createDataFrame([], SCHEMA)).collect() == []
