"""Personal data in texts: patterns propose spans, check digits confirm them, nearby words weigh in.

Everything is a column expression, so texts never leave the JVM.  Patterns are written so that
they never go back over characters they have read: a text of digits or letters without
end takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import let

# Characters before a span in which words of its context count.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
MIN_SCORE = 0.5


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, b: a + b)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(found: Column) -> Column:
    """Whether the digits of a text end in the right check digit of a payment card."""
    digits = F.transform(F.split(F.reverse(_digits(found)), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return _total(doubled) % 10 == 0


def mod_97(found: Column) -> Column:
    """Whether the letters and digits of a text are a bank account number with right check digits."""
    plain = F.regexp_replace(found, "[^0-9A-Z]", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    value = lambda c: F.when(c >= "A", F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda a, c: (a * F.when(c >= "A", 100).otherwise(10) + value(c)) % 97)
    return rest == 1


def _count_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda found: F.char_length(_digits(found)).between(least, most)


def _address_parts(found: Column) -> Column:
    return F.forall(F.split(found, "\\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` proposes spans, from left to right and without overlaps; ``confirm`` judges the
    matched text.  ``score`` is how sure a confirmed span is by itself; one of the words of
    ``context`` shortly before it adds ``CONTEXT_SCORE``.  ``needs`` is a pattern that any text
    with such a span has.
    """

    name: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = lambda found: F.lit(True)
    needs: str = "[0-9]"


# Sure enough to be reported wherever they stand.
CERTAIN = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7,
        "e-?mail|mail|contact|write|kontakt|correo",
        needs="@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, "ip|address|host|server|client", _address_parts),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.6,
        "card|visa|mastercard|credit|debit|karte|carte|tarjeta",
        lambda found: _count_digits(16, 19)(found) & luhn(found),
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, "phone|call|mobile|fax|tel|cell", _count_digits(8, 15), needs=r"\+"),
)
# Common shapes that need a check digit or a word nearby.
LIKELY = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        0.6,
        "iban|account|konto|compte|cuenta",
        mod_97,
    ),
    Kind(
        "amex_card",
        r"(?<![0-9-])3[47][0-9]{2}[\x20-]?[0-9]{6}[\x20-]?[0-9]{5}(?![0-9-])",
        0.4,
        "card|amex|american express|credit|karte|carte|tarjeta",
        luhn,
    ),
    Kind(
        "us_social_security",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3,
        "ssn|social security",
    ),
    Kind(
        "national_phone",
        r"(?<![0-9+(.-])(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
        0.3,
        "phone|call|mobile|fax|tel|cell",
    ),
)
KINDS = CERTAIN + LIKELY


def _sums_before(lengths: Column, block: int = 256) -> Column:
    """For each number the sum of all earlier ones, by way of the sums of whole blocks."""

    def sums(n: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(n), F.lit(block)), lambda at: _total(F.slice(n, at, F.lit(block))))
        whole = lambda totals, i: _total(F.slice(totals, F.lit(1), F.floor(i / block).cast("int")))
        rest = lambda i: _total(F.slice(n, (i - i % block + 1).cast("int"), (i % block).cast("int")))
        return let(blocks, lambda totals: F.transform(n, lambda _, i: whole(totals, i) + rest(i)))

    return let(lengths, sums)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind in a text that is not null, in order."""

    def located(found: Column) -> Column:
        between = F.split(text, kind.pattern, -1)
        near = lambda gap: F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})\b")
        pieces = F.zip_with(
            F.slice(between, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(
                F.char_length(gap).alias("gap"), F.char_length(match).alias("length"), match.alias("match"), near(gap).alias("near")
            )
        )
        return let(pieces, lambda p: F.zip_with(p, _sums_before(F.transform(p, lambda x: x["gap"] + x["length"])), span))

    def span(piece: Column, before: Column) -> Column:
        start = before + piece["gap"]
        return F.struct(
            F.lit(kind.name).alias("kind"),
            start.alias("start"),
            (start + piece["length"]).alias("end"),
            (F.lit(kind.score) + F.when(piece["near"], CONTEXT_SCORE).otherwise(0.0)).alias("score"),
            piece["match"].alias("match"),
        )

    def confirmed(found: Column) -> Column:
        sure = F.filter(located(found), lambda s: (s["score"] >= MIN_SCORE) & kind.confirm(s["match"]))
        return F.transform(sure, lambda s: s.dropFields("match"))

    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    matches = let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, confirmed(found)).otherwise(none))
    return F.when(text.rlike(kind.needs), matches).otherwise(none)


def find_personal_data(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """Personal data in every whole text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and a null text is
    empty.  Returns one row per input row: ``doc_id`` and ``spans``, an array of ``kind``,
    ``start``, ``end`` (characters from 0, end exclusive) and ``score`` (0 to 1), in the order
    of ``kinds`` and then of the text.  Spans of different kinds may overlap.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select("doc_id", F.concat(*[spans_of(text, kind) for kind in kinds]).alias("spans"))


def personal_data_summary(documents: DataFrame) -> DataFrame:
    """Counts of the certain kinds, and all spans as text ``kind:start:end``, for every document.

    ``base_sha256`` is the fingerprint of the spans of the certain kinds.  Input as in
    ``find_personal_data``.
    """
    names = [kind.name for kind in CERTAIN]
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_personal_data(documents).select(
        "doc_id",
        *[count(name) for name in names],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(names))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
