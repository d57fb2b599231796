"""Licence notices found by template markup.

A template is wording in which ``[[ ... ]]`` marks an optional part (they nest) and
``{{n}}`` a replaceable part of up to n words, such as a name or a year.  It is compiled
into an automaton over words that accepts a place in a text when all mandatory words
stand there exactly; case, punctuation and white space don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
{{1}} The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all
copies or substantial portions of the Software.
{{1}} THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND [[NONINFRINGEMENT]] [[NON-INFRINGEMENT]]. IN NO EVENT
SHALL {{20}} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE
"""
ISC = """
Permission to use, copy, modify, and[[/or]] distribute this software [[and its documentation]] for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {{20}} [[DISCLAIMS]] [[DISCLAIM]] ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {{20}} BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE
"""
# With two, three or four clauses.
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
{{1}} Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
{{1}} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
[[{{1}} All advertising materials mentioning features or use of this software must display the following
[[acknowledgement]] [[acknowledgment]]: This product includes software developed by {{20}}]]
[[{{1}} Neither the [[name]] [[names]] [[of]] {{20}} nor the names of [[its]] [[their]] [[the]] [[other]] contributors may be used
to endorse or promote products derived from this software without specific prior written permission.]]
[[{{1}} The [[name]] [[names]] of {{20}} may not be used to endorse or promote products derived from this software without
specific prior written permission.]]
THIS SOFTWARE IS PROVIDED BY {{20}} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {{20}} BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE
"""

# (label, template).  Whole texts of public licences, and their usual short notices.
TEMPLATES = [
    ("mit", MIT),
    ("mit", "[[Copyright {{12}}]] [[released]] [[licensed]] under the [[terms of the]] MIT license"),
    ("isc", ISC),
    ("bsd", BSD),
    ("bsd", "licensed under the [[terms of the]] [[{{1}} clause]] BSD license"),
    ("apache-2", "licensed under the Apache license [[version]] 2 [[0]]"),
    ("gpl-3", "under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]]"
              " [[either]] version 3"),
    ("gpl-2", "under the [[terms of the]] GNU General Public License [[as published by the Free Software Foundation]]"
              " [[either]] version 2"),
    ("lgpl", "under the [[terms of the]] GNU Lesser General Public License"),
    ("agpl-3", "under the [[terms of the]] GNU Affero General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License [[v]] [[version]] 2 0"),
    ("cc-by-nc", "licensed under [[a]] [[the]] Creative Commons Attribution NonCommercial"),
    ("cc-by-sa", "licensed under [[a]] [[the]] [[Creative Commons]] CC BY SA"),
    ("cc-by-sa", "licensed under [[a]] [[the]] Creative Commons Attribution ShareAlike"),
    ("cc-by", "licensed under [[a]] [[the]] [[Creative Commons]] CC BY {{1}} 0"),
    ("cc-by", "licensed under [[a]] [[the]] Creative Commons Attribution [[{{1}} 0]] [[International]] license"),
    ("cc0", "[[dedicated to the public domain]] under [[the]] CC0"),
]

_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str) -> list[bytes]:
    """Words of a text: runs of a-z (A-Z lower-cased), digits and all signs beyond ASCII."""
    return _WORDS.findall(text.encode("utf-8", "surrogatepass").lower())


@dataclass(frozen=True)
class Automaton:
    """States in a row; from state i a word leads to i + 1, and ``skips[i]`` need no word.

    ``steps[i]`` is the word that leads on, or None for any word.  The last state accepts.
    """

    steps: tuple[bytes | None, ...]
    skips: tuple[tuple[int, ...], ...]
    required: bytes

    def closure(self, states: Iterable[int]) -> set[int]:
        found, open_ = set(), list(states)
        while open_:
            state = open_.pop()
            if state not in found:
                found.add(state)
                open_.extend(self.skips[state])
        return found

    def first_words(self) -> set[bytes | None]:
        return {self.steps[s] for s in self.closure([0]) if s < len(self.steps)}

    def accepts_at(self, words: Sequence[bytes], start: int) -> bool:
        states = self.closure([0])
        for word in words[start:]:
            if len(self.steps) in states:
                return True
            states = self.closure(s + 1 for s in states if self.steps[s] in (None, word))
            if not states:
                return False
        return len(self.steps) in states

    def found_in(self, words: Sequence[bytes]) -> bool:
        first = self.first_words()
        return any((w in first or None in first) and self.accepts_at(words, i) for i, w in enumerate(words))


def compile_template(template: str) -> Automaton:
    """The automaton of a template; raises ValueError where its marks don't balance."""
    steps: list[bytes | None] = []
    skips: list[tuple[int, int]] = []
    opened: list[int] = []
    mandatory: list[bytes] = []
    for part in re.split(r"(\[\[|\]\]|\{\{\d+\}\})", template):
        if part == "[[":
            opened.append(len(steps))
        elif part == "]]":
            if not opened:
                raise ValueError(f"optional part ends before it begins: {template}")
            skips.append((opened.pop(), len(steps)))
        elif part.startswith("{{"):
            for _ in range(int(part[2:-2])):
                skips.append((len(steps), len(steps) + 1))
                steps.append(None)
        else:
            steps += words_of(part)
            mandatory += [] if opened else words_of(part)
    if opened or not mandatory:
        raise ValueError(f"a part stays open, or no word is mandatory: {template}")
    by_state: list[tuple[int, ...]] = [tuple(b for a, b in skips if a == s) for s in range(len(steps) + 1)]
    return Automaton(tuple(steps), tuple(by_state), max(mandatory, key=len))


def places(words: Sequence[bytes], phrase: Sequence[bytes]) -> list[int]:
    """Where the words of a phrase stand in a row."""
    n = len(phrase)
    return [i for i, w in enumerate(words) if w == phrase[0] and list(words[i : i + n]) == list(phrase)]


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Sequence[tuple[str, str]] = tuple(TEMPLATES)
) -> DataFrame:
    """Licences that each document names or quotes.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and a null text is
    empty.  Returns one row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (smallest and largest of these, from 0, else
    null), ``base_labels`` (of the phrases), ``labels`` (of the templates too; both sorted and
    joined by commas) and ``score``: 1 where a template accepts, 0.5 where only a phrase
    stands, else 0.
    """
    named = [(words_of(phrase), label) for phrase, label in phrases.items()]
    automata = [(compile_template(template), label) for label, template in templates]
    # A text without any of these can hold no phrase and no template.
    needed = sorted({max(p, key=len) for p, _ in named if len(max(p, key=len)) > 2} | {a.required for a, _ in automata if len(a.required) > 2})
    short = [b"(?<![0-9a-z\x80-\xff])" + b"[^0-9a-z\x80-\xff]+".join(p) for p, _ in named if len(max(p, key=len)) <= 2]
    short += [rb"(?<![0-9a-z\x80-\xff])" + a.required for a, _ in automata if len(a.required) <= 2]
    hint = re.compile(b"|".join([re.escape(w) for w in needed] + short))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                raw = (text or "").encode("utf-8", "surrogatepass").lower()
                inside = _WORD_BYTE[np.frombuffer(b" " + raw, np.uint8)]
                n_words = int(np.count_nonzero(inside[1:] & ~inside[:-1]))
                if not hint.search(raw):
                    rows.append((doc_id, n_words, 0, None, None, "", "", 0.0))
                    continue
                words = _WORDS.findall(raw)
                found = [(places(words, phrase), label) for phrase, label in named]
                at = [i for starts, _ in found for i in starts]
                base = {label for starts, label in found if starts}
                own = {label for automaton, label in automata if automaton.required in words and automaton.found_in(words)}
                score = 1.0 if own else 0.5 if base else 0.0
                rows.append((doc_id, n_words, len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | own)), score))
            out = pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
            yield out.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
