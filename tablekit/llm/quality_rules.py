"""Quality rules for documents: text statistics and lines that a host repeats everywhere.

A line that a large share of a host's documents have in common is boilerplate (menus,
notices, slogans).  Lines are hashed in a normal form and the distinct documents that hold
them are counted per host.  Lines over the limits are removed, and a document of which too
little remains is rejected.  Texts are read once; the counting works on line hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.columns import WORD, let, words
from tablekit.operators.relational import small_side
from tablekit.session import stored

WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """Limits of the rules.

    A line is boilerplate when more than ``line_documents`` different texts of a host, and
    more than ``line_share`` of all its different texts, hold it.  Copies of a text count
    once, so a text does not turn into boilerplate by being copied.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    line_documents: int = 20
    line_share: float = 0.05
    min_left_share: float = 0.3


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of five words which occurs twice or more in the text."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - WINDOW), lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)])
    )

    def covered(hashes: Column) -> Column:
        def places(found: Column) -> Column:
            same = lambda k, x: F.coalesce(F.get(found, k)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(found, lambda x, k: same(k - 1, x) | same(k + 1, x)), lambda x: x["i"]))

        def total(at: Column) -> Column:
            own = F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))
            return F.aggregate(own, F.lit(0), lambda a, b: a + b)

        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, let(let(ordered, places), total)).otherwise(0)

    return F.when(F.size(tokens) > WINDOW, let(windows, covered)).otherwise(0)


def _statistics(text: Column) -> Column:
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )


def _lines(text: Column) -> Column:
    """Hash of the normal form and number of words of every line (0 words: blank)."""
    return F.transform(
        F.split(text, "\n"),
        lambda line: let(
            words(F.lower(line)),
            lambda w: F.struct(F.xxhash64(F.array_join(w, " ")).alias("hash"), F.size(w).alias("n")),
        ),
    )


def quality_rules(documents: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """Statistics and verdict for every document.

    ``documents`` needs ``doc_id``, ``text`` and the ``host`` column; other columns are
    ignored.  A null text has no words and fails; documents without a host are judged
    together as one host.  Returns one row per input row: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``
    (too few words, or too many in repeated passages), ``removed_words`` and
    ``removed_lines`` (positions, from 0, of boilerplate lines) and ``kept``.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measured = stored(
        documents.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
            F.xxhash64(text).alias("text_hash"),
            _statistics(text).alias("stats"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _lines(text).alias("lines"),
        ),
        "quality-rules",
    )
    held = measured.select("host", "text_hash", F.explode(F.array_distinct("lines")).alias("line")).where("line.n > 0")
    per_line = (
        held.select("host", "text_hash", F.col("line.hash").alias("hash")).distinct()
        .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("texts"))
        .where(F.col("texts") > limits.line_documents)
    )
    per_host = measured.select("host", "text_hash").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("all_texts"))
    frequent = per_line.join(per_host, "host").where(F.col("texts") > limits.line_share * F.col("all_texts"))
    removed = (
        measured.select("row", "host", F.posexplode("lines").alias("pos", "line"))
        .select("row", "host", "pos", "line.*")
        .where("n > 0")
        .join(small_side(frequent.select("host", "hash")), ["host", "hash"])
        .groupBy("row")
        .agg(F.sum("n").alias("removed_words"), F.sort_array(F.collect_list("pos")).alias("removed_lines"))
    )
    n_words, repeats = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    failed = (n_words < limits.min_words) | (100 * repeats > limits.max_repeat_percent * n_words)
    removed_words = F.coalesce("removed_words", F.lit(0))
    depleted = n_words - removed_words < limits.min_left_share * n_words
    return measured.drop("lines").join(removed, "row", "left").select(
        "doc_id",
        "stats.n_words",
        "stats.word_chars",
        "n_symbols",
        "n_dup_lines",
        "stats.n_repeat_words",
        failed.alias("base_failed"),
        removed_words.alias("removed_words"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        (~failed & ~depleted).alias("kept"),
    )


def without_lines(text: Column, removed_lines: Column) -> Column:
    """The text without the lines at the given positions."""
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(removed_lines, i))
    return F.when(F.size(removed_lines) > 0, F.array_join(left, "\n")).otherwise(text)
