"""Names one character apart, against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from tablekit.plans.near_spellings import counted_keys, near_spellings


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_pairs_equal_a_comparison_of_all(spark):
    rng = random.Random(3)
    keys = {"".join(rng.choice("AB1Ñ𝄞") for _ in range(rng.randrange(1, 6))) for _ in range(400)} | {"Q" * 3000, "Q" * 3001}
    rows = [("a", key, len(key) % 3 + 1) for key in sorted(keys)] + [("b", "AB", 1), ("b", "XYZ", 1)]
    filas = {key: n for _, key, n in rows[:-2]}
    expected = set()
    for a, b in combinations(sorted(keys, key=lambda k: k.encode()), 2):
        if one_apart(a, b):
            expected.add(("a", *((a, b) if filas[a] >= filas[b] else (b, a))))
    got = near_spellings(spark.createDataFrame(rows, "campo string, clave string, filas long")).collect()
    assert len(got) == len(expected)
    assert {(r.campo, r.clave_frecuente, r.clave_rara) for r in got} == expected
    assert all((r.filas_frecuente, r.filas_rara) == (filas[r.clave_frecuente], filas[r.clave_rara]) for r in got)


def test_spellings_are_counted_by_key(spark):
    # Made-up names: case, accents and punctuation do not matter, fields are never mixed.
    rows = [("L.A.D.E.", "B-738"), ("Lade", "B738"), ("LÁDE", "B739"), ("LADES", None), ("..", "LADE"), (None, "")]
    keys = counted_keys(spark.createDataFrame(rows, "aerolinea_nombre string, aeronave string"))
    assert sorted(map(tuple, keys.collect())) == [
        ("aerolinea_nombre", "LADE", 3), ("aerolinea_nombre", "LADES", 1), ("aeronave", "B738", 2), ("aeronave", "B739", 1), ("aeronave", "LADE", 1),
    ]
    assert sorted(map(tuple, near_spellings(keys).collect())) == [
        ("aerolinea_nombre", "LADE", "LADES", 3, 1), ("aeronave", "B738", "B739", 2, 1),
    ]
