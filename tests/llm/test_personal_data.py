"""Personal data against plain Python patterns.  All addresses, numbers and accounts are made up."""

from __future__ import annotations

import hashlib
import random
import re

from tablekit.llm.personal_data import find_personal_data, personal_data_summary

SCHEMA = "doc_id long, text string, spans string, kind int"


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [
        (kind, m.start(), m.end()) for kind, (pattern, fits) in kinds.items() for m in re.finditer(pattern, text) if fits(m.group())
    ]


def test_certain_kinds_equal_plain_patterns(spark):
    rng = random.Random(4)
    bits = ["1", "4", "+", "@", ".", "-", " ", "a", "_", "9", "0", "(", ")", "é", "𝄞", "12.3.4.5", "a@b.c", "+12", "4111111111111111"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(50))) for _ in range(3000)]
    texts += [None, "", "x@y.z " * 700, "+1 (212) 555-0123\n" * 300, "9" * 20_000, "a" * 20_000 + "@b.c"]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    for row in personal_data_summary(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect():
        found = plain_spans(texts[row.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[row.doc_id]
        assert row.spans.startswith(listed)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(kind == name for kind, _, _ in found) for name in ("email", "ip", "card", "phone")
        ]


def test_check_digits_and_context(spark):
    texts = {
        "account DE89 3704 0044 0532 0130 00 at": [("iban", 8, 35, 0.9)],
        "DE88 3704 0044 0532 0130 00": [],
        "ssn 078-05-1120": [("us_social_security", 4, 15, 0.6)],
        "part 078-05-1120": [],
        "Call 212-555-0123!": [("national_phone", 5, 17, 0.6)],
        "item 212-555-0123!": [],
        "amex 3782 822463 10005": [("amex_card", 5, 22, 0.7)],
        "amex 3782 822463 10006": [],
        "mail ann@example.org": [("email", 5, 20, 1.0)],
        "ann@example.org": [("email", 0, 15, 0.7)],
    }
    frame = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    got = {r.doc_id: [(s.kind, s.start, s.end, round(s.score, 2)) for s in r.spans] for r in find_personal_data(frame).collect()}
    assert got == dict(enumerate(texts.values()))


def test_empty_table(spark):
    assert personal_data_summary(spark.createDataFrame([], SCHEMA)).collect() == []
