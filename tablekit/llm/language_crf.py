"""Language of documents, word by word, with a linear-chain conditional random field.

Texts switch languages, so each word gets a label.  A word's features are its letter
trigrams (with its edges), its first and last four letters and, for common words, the word
itself.  Their weights and those of the transitions between neighbouring words are learned
by maximum likelihood.  Forward-backward gives each word's distribution over languages, and
a document has the language with the largest sum.

Training sequences are spliced from spans of documents in different languages, so the
places of their switches are known.  Words are UTF-8 byte runs between white space.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.words import word_bounds, word_hashes
from tablekit.operators.relational import small_side

UNKNOWN = "und"
HASHED = 1 << 16
LEXICON = 4000
# Words of a text that one chain spans.
CHAIN = 64
SAMPLE_DOCUMENTS = 100
SAMPLE_CHARS = 10_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[:33] = 32
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _hashed(values: np.ndarray, salt: int) -> np.ndarray:
    return ((values + np.uint32(salt)) * np.uint32(2654435761) >> np.uint32(16)).astype(np.int32)


@dataclass
class Words:
    """Features of the words of a text, as row numbers of the weight table."""

    trigrams: np.ndarray  # one for each byte of the text
    starts: np.ndarray
    ends: np.ndarray
    single: np.ndarray  # three for each word: first letters, last letters, lexicon
    lettered: np.ndarray  # whether the word has a letter


def features(text: str, lexicon: np.ndarray) -> Words:
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends = word_bounds(raw)
    padded = np.full(len(raw) + 8, 32, np.uint32)
    padded[4:-4] = _FOLD[raw]
    codes = (padded[3:-5] << np.uint32(16)) | (padded[4:-4] << np.uint32(8)) | padded[5:-3]
    lengths = ends - starts
    first, last = np.zeros(len(starts), np.uint32), np.zeros(len(starts), np.uint32)
    for k in range(4):
        within = k < lengths
        first = first * np.uint32(257) + np.where(within, padded[starts + 4 + k], 0).astype(np.uint32)
        last = last * np.uint32(257) + np.where(within, padded[ends + 3 - k], 0).astype(np.uint32)
    hashes = word_hashes(text)
    at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    known = np.where(lexicon[at] == hashes, HASHED + 1 + at, HASHED)
    letters = np.concatenate([[0], np.cumsum(_IS_LETTER[raw])])
    single = np.stack([_hashed(first, 77), _hashed(last, 7777), known], axis=1).astype(np.int32)
    return Words(_hashed(codes, 0), starts, ends, single, letters[ends] > letters[starts])


def emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of every language for every word."""
    sums = np.zeros((len(words.trigrams) + 1, weights.shape[1]))
    np.cumsum(weights[words.trigrams], axis=0, out=sums[1:])
    return sums[words.ends] - sums[words.starts] + weights[words.single].sum(axis=1)


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of chains in a (steps, chains, languages) array, and expected transitions."""
    steps = len(scores)
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[0] = emit[0] / emit[0].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        ahead[t] = (ahead[t - 1] @ move) * emit[t]
        ahead[t] /= ahead[t].sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        back[t] = (back[t + 1] * emit[t + 1]) @ move.T
        back[t] /= back[t].sum(axis=1, keepdims=True)
    marginals = ahead * back
    marginals /= marginals.sum(axis=2, keepdims=True)
    following = back[1:] * emit[1:]
    pairs = np.einsum("tsi,tsj->tsij", ahead[:-1], following) * move
    return marginals, (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


@dataclass
class Model:
    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def word_languages(self, texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the marginals of its words, and which words have letters."""
        found = [features(text, self.lexicon) for text in texts]
        scores = [emissions(words, self.weights) for words in found]
        chains = [-(-len(s) // CHAIN) for s in scores]
        filled = np.zeros((sum(chains) * CHAIN, len(self.languages)))
        at = np.concatenate([[0], np.cumsum(chains)]) * CHAIN
        for s, start in zip(scores, at):
            filled[start : start + len(s)] = s
        laid = filled.reshape(-1, CHAIN, len(self.languages)).transpose(1, 0, 2)
        marginals = _marginals(laid, self.transitions).transpose(1, 0, 2).reshape(filled.shape) if len(filled) else filled
        return [(marginals[start : start + len(s)], w.lettered) for s, start, w in zip(scores, at, found)]

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Language with the largest expected number of lettered words, and its share."""
        out = []
        for marginals, lettered in self.word_languages(texts):
            share = marginals[lettered].sum(axis=0) if lettered.any() else marginals.sum(axis=0) + 1e-9
            best = int(share.argmax())
            out.append((self.languages[best], float(share[best] / share.sum())))
        return out


def _marginals(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Marginals only, for labelling."""
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    ahead = np.empty_like(emit)
    ahead[0] = emit[0]
    for t in range(1, len(emit)):
        step = (ahead[t - 1] @ move) * emit[t]
        ahead[t] = step / step.sum(axis=1, keepdims=True)
    back = np.ones_like(emit[0])
    for t in range(len(emit) - 1, -1, -1):
        ahead[t] *= back
        back = (back * emit[t]) @ move.T
        back /= back.sum(axis=1, keepdims=True)
    return ahead / ahead.sum(axis=2, keepdims=True)


def train(sample: Sequence[tuple[str, str]], rounds: int = 20, rate: float = 0.3, seed: int = 0) -> Model:
    """Fit a model on (text, language) pairs by gradient steps on the likelihood."""
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in sample})
    hashes, counts = np.unique(np.concatenate([word_hashes(text) for text, _ in sample] or [np.zeros(1, np.uint64)]), return_counts=True)
    lexicon = np.sort(hashes[np.argsort(-counts, kind="stable")[:LEXICON]])
    spans = []  # (word features, label) of spans that the training chains are spliced from
    for text, language in sample:
        words = features(text, lexicon)
        at = 0
        while at < len(words.starts):
            end = at + int(rng.integers(8, CHAIN))
            spans.append((words, at, min(end, len(words.starts)), languages.index(language)))
            at = end
    rng.shuffle(spans)
    ids, owners, labels = [], [], []
    for words, start, end, label in spans:
        for k in range(start, end):
            own = np.concatenate([words.trigrams[words.starts[k] : words.ends[k]], words.single[k]])
            ids.append(own)
            owners.append(len(own))
            labels.append(label)
    n = len(labels) // CHAIN * CHAIN
    shape = (HASHED + 1 + len(lexicon), len(languages))
    weights, transitions = np.zeros(shape), np.zeros((len(languages),) * 2)
    if not n or len(languages) < 2:
        return Model(languages, lexicon, weights, transitions)
    flat, starts = np.concatenate(ids[:n]), np.concatenate([[0], np.cumsum(owners[:n])[:-1]])
    owner = np.repeat(np.arange(n), owners[:n])
    labels = np.array(labels[:n])
    truth = np.eye(len(languages))[labels]
    chains = labels.reshape(-1, CHAIN)
    seen = np.zeros_like(transitions)
    np.add.at(seen, (chains[:, :-1].ravel(), chains[:, 1:].ravel()), 1)
    squares, moved = np.full(shape, 1e-8), np.full(transitions.shape, 1e-8)
    for _ in range(rounds):
        scores = np.add.reduceat(weights[flat], starts, axis=0)
        marginals, expected = forward_backward(scores.reshape(-1, CHAIN, shape[1]).transpose(1, 0, 2), transitions)
        error = truth - marginals.transpose(1, 0, 2).reshape(n, -1)
        slope = np.stack([np.bincount(flat, error[owner, k], shape[0]) for k in range(shape[1])], axis=1) / n - 1e-6 * weights
        squares += slope**2
        weights += rate * slope / np.sqrt(squares)
        step = (seen - expected) / n
        moved += step**2
        transitions += rate * step / np.sqrt(moved)
    return Model(languages, lexicon, weights.astype(np.float32), transitions)


def training_sample(documents: DataFrame, usable: Column, per_language: int = SAMPLE_DOCUMENTS, max_chars: int = SAMPLE_CHARS) -> list[tuple[str, str]]:
    """A bounded sample of labelled texts: up to ``per_language`` texts of each language.

    Takes texts of up to ``max_chars`` characters whose row is ``usable``, in the order of a
    hash of the text, so the sample does not depend on how rows are stored.
    """
    fit = documents.where(usable & F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}") & (F.char_length("text") <= max_chars))
    order = Window.partitionBy("lang").orderBy("place")
    places = fit.select("lang", F.xxhash64("text").alias("place")).distinct()
    chosen = places.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_language)
    texts = fit.withColumn("place", F.xxhash64("text")).join(small_side(chosen), ["lang", "place"])
    rows = texts.groupBy("lang", "place").agg(F.min("text").alias("text")).orderBy("lang", "place").collect()
    return [(r["text"], r["lang"]) for r in rows]


def identify_languages(documents: DataFrame, usable: Column) -> DataFrame:
    """Predict the language of every whole text from the words alone.

    Learns from ``text`` and ``lang`` of the ``usable`` rows (see ``training_sample``); a
    prediction sees nothing but the text.  ``documents`` needs ``doc_id``, ``text`` and
    ``lang``; other columns are ignored.  A null text, or one without a letter, is ``und``
    with score 0, and so is every text if no row can be learned from.  Returns one row per
    input row: ``doc_id``, ``lang_pred`` and ``score`` (share of the words).
    """
    model = documents.sparkSession.sparkContext.broadcast(train(training_sample(documents, usable)))

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple[str, float]] = [(UNKNOWN, 0.0)] * len(batch)
            waiting: list[int] = []
            size = 0
            texts = batch["text"].tolist()
            for i, text in enumerate(texts):
                if text and model.value.languages:
                    waiting.append(i)
                    size += len(text)
                if waiting and (size > 500_000 or i == len(texts) - 1):
                    for k, result in zip(waiting, model.value.predict([texts[k] for k in waiting])):
                        found[k] = result
                    waiting, size = [], 0
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    lettered = F.when(F.col("text").rlike("\\p{L}"), F.col("text"))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), lettered.alias("text")).mapInPandas(
        label, "doc_id long, lang_pred string, score double"
    )
