"""Text quality scores from a generalised additive model with pairwise interactions.

A text is described by ``FEATURES``, each cut into bins at quantiles of the
training texts. Training goes round the features again and again, and each time
adds a shallow tree over one feature's bins to that feature's lookup table, so
that every feature keeps its own readable shape. Then the pairs of features
whose joint bins still explain most of the error get tables of their own in the
same way. A score is the sum of the bins a text falls in, as a probability.

Training takes at most ``MAX_LABELS`` labelled documents; scoring reads every
document whole. Null and empty texts have all features zero, and are scored by
them like any other. Equal texts get equal scores.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.labelled import held_out, training_sample

#: Most labelled documents to train on.
MAX_LABELS = 20_000

FEATURES = [
    "log_words", "word_length", "distinct_words", "distinct_lines", "words_per_line",
    "upper", "digits", "spaces", "newlines", "sentence_ends", "exclamation", "pipes", "symbols", "markup", "other_letters",
]

_BINS, _PAIR_BINS, _PAIRS = 32, 8, 6
_CLASSES = ["", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".?", "!", "|", "#$%&*@^~_=+\\", "<>{}[]/"]
_CLASS_OF_BYTE = np.full(256, len(_CLASSES), np.uint8)
_CLASS_OF_BYTE[:128] = 0
for _number, _characters in enumerate(_CLASSES):
    _CLASS_OF_BYTE[list(_characters.encode())] = _number


def features(text: str | None) -> list[float]:
    """The values of ``FEATURES``; the last ten are shares of the text's bytes."""
    data = (text or "").encode("utf-8")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = data.split(b"\n")
    shares = np.bincount(_CLASS_OF_BYTE[np.frombuffer(data, np.uint8)], minlength=len(_CLASSES) + 1) / len(data)
    return [
        float(np.log(len(words))), len(data) / len(words), len(set(words)) / len(words) ** 0.8,
        len(set(lines)) / len(lines), len(words) / len(lines), *shares[1:].tolist(),
    ]


def _leaves(gradient: np.ndarray, weight: np.ndarray, cuts: int, ridge: float = 5.0) -> np.ndarray:
    """Values by bin of a tree with at most ``cuts`` cuts, each where it lowers the loss most."""
    total = lambda x: np.concatenate([[0.0], np.cumsum(x)])
    g, h = total(gradient), total(weight)
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + ridge)
    edges = [0, len(gradient)]
    for _ in range(cuts):
        best = (1e-6, None)
        for a, b in zip(edges, edges[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                k = int(gains.argmax())
                best = max(best, (float(gains[k]), int(at[k])), key=lambda x: x[0])
        if best[1] is None:
            break
        edges = sorted([*edges, best[1]])
    return np.concatenate([np.full(b - a, (g[b] - g[a]) / (h[b] - h[a] + ridge)) for a, b in zip(edges, edges[1:])])


class QualityModel:
    """Bin edges and lookup tables; ``fit`` learns them, ``scores`` adds them up."""

    def fit(self, samples: list[tuple[list[float], int]], rounds: int = 60, rate: float = 0.2) -> QualityModel:
        """Learn the tables of all features, then those of the pairs that explain most of what is left.

        ``samples`` holds the features and the label of each text.
        """
        values = np.array([x for x, _ in samples] or [[0.0] * len(FEATURES)])
        labels = np.array([y for _, y in samples] or [1.0], float)
        quantiles = lambda n: [np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1])) for column in values.T]
        self.edges, self.pair_edges = quantiles(_BINS), quantiles(_PAIR_BINS)
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        mean = np.clip(labels.mean(), 0.01, 0.99)
        self.bias = float(np.log(mean / (1 - mean)))
        self.pairs, self.pair_tables = [], []
        bins, coarse = self._bins(values)
        logit = np.full(len(values), self.bias)

        def slopes() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-logit))
            return labels - p, p * (1 - p)

        for _ in range(rounds):
            for j, table in enumerate(self.tables):
                g, h = slopes()
                step = rate * _leaves(np.bincount(bins[j], g, len(table)), np.bincount(bins[j], h, len(table)), 3)
                table += step
                logit += step[bins[j]]
        sizes = [len(e) + 1 for e in self.pair_edges]

        def joint(j: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            cell, (g, h) = coarse[j] * sizes[k] + coarse[k], slopes()
            n = sizes[j] * sizes[k]
            return cell, np.bincount(cell, g, n), np.bincount(cell, h, n)

        def explained(pair: tuple[int, int]) -> float:
            _, g, h = joint(*pair)
            return float((g**2 / (h + 5.0)).sum())

        self.pairs = sorted(combinations(range(len(FEATURES)), 2), key=explained, reverse=True)[:_PAIRS]
        self.pair_tables = [np.zeros((sizes[j], sizes[k])) for j, k in self.pairs]
        for _ in range(rounds // 3):
            for (j, k), table in zip(self.pairs, self.pair_tables):
                cell, g, h = joint(j, k)
                g, h = g.reshape(table.shape), h.reshape(table.shape)
                # One cut in the first feature, and cuts of their own in the second on either side of it.
                half = _leaves(g.sum(1), h.sum(1), 1)
                low = half == half[0]
                step = np.where(low[:, None], _leaves(g[low].sum(0), h[low].sum(0), 1), _leaves(g[~low].sum(0), h[~low].sum(0), 1))
                table += rate * step
                logit += rate * step.ravel()[cell]
        return self

    def _bins(self, values: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        cut = lambda all_edges: [np.searchsorted(e, column, side="right") for e, column in zip(all_edges, values.T)]
        return cut(self.edges), cut(self.pair_edges)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probabilities of good quality for rows of feature values."""
        bins, coarse = self._bins(values)
        logit = self.bias + sum(table[b] for table, b in zip(self.tables, bins))
        for (j, k), table in zip(self.pairs, self.pair_tables):
            logit = logit + table[coarse[j], coarse[k]]
        return 1 / (1 + np.exp(-logit))


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the quality of ``text`` from 0 to 1."""

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        values = np.array([features(t.as_py()) for t in texts]).reshape(-1, len(FEATURES))
        return pa.array(model.scores(values), pa.float64())

    return docs.withColumn("score", quality("text"))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELS) -> QualityModel:
    """A model fitted to ``labels.quality``; the held-out fifth of the documents is never read."""

    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()) for t in texts], pa.list_(pa.float64()))

    sample = training_sample(docs, labels, "quality", max_rows)
    rows = sample.select("doc_id", "label", described("text").alias("x")).collect()
    return QualityModel().fit([(r.x, r.label) for r in sorted(rows)])


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold``)."""
    scored = with_quality(docs.select("doc_id", "text"), train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
