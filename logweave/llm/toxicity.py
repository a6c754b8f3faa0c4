"""Toxicity scores from a small convolutional text classifier, trained here in numpy.

A word's vector is the sum of hashed embeddings of the word and of its first
letters, so that unseen forms of a known stem are understood. Filters one, two
and three words wide run over the whole text; the largest response of each
filter anywhere in it feeds a logistic output. The decision threshold is
calibrated for each language on texts kept out of training, and the score is
shifted so that 0.5 is that threshold. The language is told from the function
words of the text itself.

Training takes at most ``MAX_LABELS`` labelled documents; scoring reads every
document whole. Null and empty texts hold no words, and get the score of a text
without any response. Equal texts get equal scores.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.labelled import held_out, training_sample, unused_name

#: Most labelled documents to train on.
MAX_LABELS = 6_000

FUNCTION_WORDS = {
    "en": "the of and to in is that it for with was on are as this be",
    "fr": "le la les des et un une du dans pour que qui sur avec par au",
    "de": "der die das und den von zu mit ist ein eine nicht auf im des für",
    "es": "el los las y del se por con una para su al lo como más esta",
}

_BUCKETS, _SIZE, _WIDTHS, _FILTERS = 1 << 16, 12, (1, 2, 3), 8
_KNOWN_WORDS = 300_000
_LANGUAGES = [*FUNCTION_WORDS, "other"]
_LETTERS = re.compile(r"[\W\d_]+")


def _buckets(word: str) -> list[int]:
    """Embedding rows of a word: the whole of it, and its first four and five letters."""
    word = _LETTERS.sub("", word)
    return [crc32(f"{n}{part}".encode()) % _BUCKETS for n, part in enumerate((word, word[:4], word[:5]))]


def _language_row(word: str) -> list[int]:
    word = _LETTERS.sub("", word)
    return [word in words for words in _SPLIT_FUNCTION_WORDS]


_SPLIT_FUNCTION_WORDS = [frozenset(words.split()) for words in FUNCTION_WORDS.values()]


class ToxicityModel:
    """Embeddings, filters and output weights; ``fit`` trains them, ``logits`` applies them."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.05, (_BUCKETS, _SIZE)).astype(np.float32)
        self.filters = [rng.normal(0, 0.4, (w, _SIZE, _FILTERS)).astype(np.float32) for w in _WIDTHS]
        self.output = np.full(_FILTERS * len(_WIDTHS), 0.3, np.float32)
        self.bias = np.float32(-2.0)
        self.shift = np.zeros(len(_LANGUAGES), np.float32)

    def fit(self, samples: list[tuple[str, int]], epochs: int | None = None, batch: int = 32, rate: float = 0.08, seed: int = 7) -> ToxicityModel:
        """Train by Adagrad on four fifths of the samples, and calibrate the thresholds on the rest.

        Few samples are gone through more often than many.
        """
        epochs = epochs or min(25, 4 + 6_000 // (len(samples) + 1))
        known: dict[str, int] = {}
        texts = [np.array([known.setdefault(w, len(known)) for w in text.lower().split()], np.int64) for text, _ in samples]
        rows = np.array([_buckets(w) for w in known] or [[0] * 3], np.int64)
        labels = np.array([y for _, y in samples], np.float32)
        usable = [i for i, t in enumerate(texts) if len(t)]
        train = [i for n, i in enumerate(usable) if n % 5]
        rng = np.random.default_rng(seed)
        squares = [np.full(p.shape, 1e-3, np.float32) for p in (*self.filters, self.output)]
        row_squares, bias_square = np.full(_BUCKETS, 1e-3, np.float32), 1e-3
        for _ in range(epochs):
            rng.shuffle(train)
            for k in range(0, len(train), batch):
                some = train[k : k + batch]
                peaks, where, used, vectors = self._responses([texts[i] for i in some], rows)
                active = peaks > 0
                logit = np.where(active, peaks, 0) @ self.output + self.bias
                error = (1 / (1 + np.exp(-logit)) - labels[some]) / len(some) * 8
                into = error[:, None] * self.output * active
                gradient = np.zeros_like(vectors)
                filter_steps = []
                for f, (width, weights) in enumerate(zip(_WIDTHS, self.filters)):
                    part = slice(f * _FILTERS, (f + 1) * _FILTERS)
                    at, back = where[:, part], into[:, part]
                    step = np.zeros_like(weights)
                    for j in range(width):
                        seen = vectors[at + j]
                        step[j] = np.einsum("bf,bfe->ef", back, seen)
                        np.add.at(gradient, at + j, back[:, :, None] * weights[j].T[None])
                    filter_steps.append(step)
                steps = [*filter_steps, np.where(active, peaks, 0).T @ error]
                for value, square, step in zip((*self.filters, self.output), squares, steps):
                    square += step * step
                    value -= rate * step / np.sqrt(square)
                bias_square += error.sum() ** 2
                self.bias -= np.float32(rate * error.sum() / np.sqrt(bias_square))
                touched = np.flatnonzero(np.abs(gradient).sum(1))
                for column in range(rows.shape[1]):
                    buckets = rows[used[touched], column]
                    np.add.at(row_squares, buckets, (gradient[touched] ** 2).mean(1))
                    np.add.at(self.embedding, buckets, -rate * gradient[touched] / np.sqrt(row_squares[buckets])[:, None])
        self._calibrate([samples[i] for n, i in enumerate(usable) if n % 5 == 0])
        return self

    def _responses(self, texts: list[np.ndarray], rows: np.ndarray):
        """Largest response of each filter in each text, and where it is; the words read, and their vectors."""
        gap = max(_WIDTHS) - 1
        lengths = np.array([len(t) for t in texts])
        starts = np.concatenate([[0], np.cumsum(lengths + gap)[:-1]])
        used = np.zeros(int((lengths + gap).sum()), np.int64)
        inside = np.zeros(len(used), bool)
        for start, text in zip(starts, texts):
            used[start : start + len(text)] = text
            inside[start : start + len(text)] = True
        vectors = self.embedding[rows[used]].sum(1) * inside[:, None]
        peaks, where = [], []
        for width, weights in zip(_WIDTHS, self.filters):
            out = sum(vectors[j : len(vectors) - gap + j] @ weights[j] for j in range(width))
            for start, n in zip(starts, lengths):
                own = out[start : start + n]
                at = own.argmax(0)
                peaks.append(own[at, np.arange(_FILTERS)])
                where.append(start + at)
        shape = lambda x: np.concatenate(np.array(x).reshape(len(_WIDTHS), len(texts), _FILTERS), axis=1)
        return shape(peaks), shape(where), used, vectors

    def _calibrate(self, samples: list[tuple[str, int]]) -> None:
        """Per language, the threshold with the fewest errors on held-back texts; few texts take the common one."""
        scorer = Scorer(self)
        found = [scorer.raw(text) for text, _ in samples]
        logits, languages = np.array([x for x, _ in found]), np.array([x for _, x in found])
        labels = np.array([y for _, y in samples])

        def best(chosen: np.ndarray) -> float:
            order = np.argsort(logits[chosen])
            x, y = logits[chosen][order], labels[chosen][order]
            errors = np.concatenate([[0], np.cumsum(y)]) + np.concatenate([np.cumsum((1 - y)[::-1])[::-1], [0]])
            cuts = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
            # Of equally good thresholds, the middle one.
            good = np.flatnonzero(errors == errors.min())
            return float(cuts[good[len(good) // 2]])

        common = best(np.ones(len(labels), bool)) if 0 < labels.sum() < len(labels) else 0.0
        for i in range(len(_LANGUAGES)):
            own = languages == i
            enough = labels[own].sum() >= 10 and (1 - labels[own]).sum() >= 10
            self.shift[i] = best(own) if enough else common


class Scorer:
    """Applies a model to whole texts, remembering the filter responses of the words it has met."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        # What a word adds to each filter at each of its places, so that a text takes only additions.
        self.by_bucket = np.concatenate([model.embedding @ w[j] for w in model.filters for j in range(len(w))], axis=1)
        self.known: dict[str, int] = {}
        self.table = np.zeros((1024, self.by_bucket.shape[1] + len(FUNCTION_WORDS)), np.float32)

    def _rows(self, words: list[str]) -> np.ndarray:
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            first = len(self.known)
            self.known.update(zip(new, range(first, first + len(new))))
            if len(self.known) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros((max(len(new), len(self.table)), self.table.shape[1]), np.float32)])
            into = self.table[first : first + len(new)]
            into[:, : self.by_bucket.shape[1]] = self.by_bucket[np.array([_buckets(w) for w in new])].sum(1)
            into[:, self.by_bucket.shape[1] :] = [_language_row(w) for w in new]
        return self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def raw(self, text: str | None) -> tuple[float, int]:
        """Logit before the language's threshold is taken off, and the language's number."""
        words = (text or "").lower().split()
        if not words:
            return float(self.model.bias), len(_LANGUAGES) - 1
        rows = self._rows(words)
        peaks, column = [], 0
        for width in _WIDTHS:
            # Beyond the end of the text there is nothing to add.
            out = rows[:, column : column + _FILTERS].copy()
            for j in range(1, width):
                out[: len(out) - j] += rows[j:, column + j * _FILTERS : column + (j + 1) * _FILTERS]
            peaks.append(out.max(0))
            column += width * _FILTERS
        counts = rows[:, column:].sum(0)
        language = int(counts.argmax()) if counts.max() >= 2 else len(_LANGUAGES) - 1
        return float(np.maximum(np.concatenate(peaks), 0) @ self.model.output + self.model.bias), language

    def score(self, text: str | None) -> float:
        logit, language = self.raw(text)
        return float(1 / (1 + np.exp(-np.clip(logit - self.model.shift[language], -30, 30))))


@lru_cache(maxsize=1)
def _scorer(model: ToxicityModel) -> Scorer:
    return Scorer(model)


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of ``text``, from 0 to 1, as ``name``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # 3 MB, whatever the corpus

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scorer = _scorer(sent.value)
        return pa.array([scorer.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(name, toxicity("text"))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELS) -> ToxicityModel:
    """A model fitted to ``labels.toxic``; the held-out fifth of the documents is never read."""
    rows = training_sample(docs, labels, "toxic", max_rows).select("doc_id", "label", "text").collect()
    return ToxicityModel().fit([(r.text, r.label) for r in sorted(rows)])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5)."""
    scored = with_toxicity(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be toxic."""
    score = unused_name(docs, "score")
    return with_toxicity(docs, train(docs, labels), score).where(F.col(score) < 0.5).drop(score)
