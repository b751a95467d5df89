"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a few measures of its characters and words. Each measure is
cut into bins, and the model is a lookup table per measure plus one per pair of
measures that act together. Training goes round the measures in cycles: a shallow
tree is fitted to what the model still gets wrong and added, slowed down, to the
measure's table. The pairs that explain most of the remaining error are trained the
same way with trees that split on both. A score is a sum of table entries, added up
for a whole batch at once.

Only the measures of a bounded sample of labelled rows reach the place where the
tables are fitted. Measuring and scoring run on all documents in Spark.

Defined results: null and empty texts get the score of a text without words; without
labelled rows of both classes every text gets the share of good rows (0.5 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000  # labelled rows the tables are fitted to, at most about so many
BINS = 24
CYCLES = 150
PAIRS = 8
PAIR_CYCLES = 60
RATE = 0.15
LEAST = 5.0  # smallest total weight of a tree's leaf

MEASURES = (
    "log_words", "word_length", "distinct_words", "repeated_neighbours", "short_words",
    "capitals", "digits", "symbols", "stops", "other_marks", "line_length", "repeated_lines",
)
_UPPER = np.array([65 <= c <= 90 for c in range(256)], float)
_DIGIT = np.array([48 <= c <= 57 for c in range(256)], float)
_SYMBOL = np.array([c in b"#$%&*<>@\\^_`{|}~=+/" for c in range(256)], float)
_STOP = np.array([c in b".,;:" for c in range(256)], float)
_OTHER = np.array([c in b"!?\"'()[]-" for c in range(256)], float)
PIECE = 1 << 22


def measure(text: str | None) -> list[float]:
    """The measures of one text, in the order of MEASURES."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(MEASURES)
    n = len(words)
    raw = text.encode()
    by_byte = np.zeros(256)
    for at in range(0, len(raw), PIECE):
        by_byte += np.bincount(np.frombuffer(raw[at : at + PIECE], np.uint8), minlength=256)
    chars = sum(map(len, words))
    shares = [float(by_byte @ kind) / chars for kind in (_UPPER, _DIGIT, _SYMBOL, _STOP, _OTHER)]
    lines = [line for line in text.split("\n") if line]
    return [
        float(np.log1p(n)),
        chars / n,
        len(set(words)) / n**0.8,  # new words come slower in a longer text
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(len(w) <= 3 for w in words) / n,
        *shares,
        float(np.log1p(len(text) / len(lines))),
        1 - len(set(lines)) / len(lines),
    ]


@dataclass
class QualityModel:
    edges: list[np.ndarray]
    base: float
    tables: np.ndarray  # measures x bins
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pairs x bins x bins

    def bins(self, measures: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, measures[:, k], side="right") for k, e in enumerate(self.edges)], 1)

    def predict(self, measures: np.ndarray) -> np.ndarray:
        """Probability that each row is of good quality."""
        bins = self.bins(measures)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(1)
        for table, (a, b) in zip(self.pair_tables, self.pairs):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _gain(error: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.where(weight >= LEAST, error**2 / (weight + 1), 0)


def _stump(error: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values per bin of the tree with three leaves that fits the binned errors best."""
    e, w = np.concatenate([[0], error.cumsum()]), np.concatenate([[0], weight.cumsum()])
    i, j = np.triu_indices(len(error) + 1)
    spans = [(0 * i, i), (i, j), (j, np.full_like(j, len(error)))]
    best = int(np.argmax(sum(_gain(e[b] - e[a], w[b] - w[a]) for a, b in spans)))
    values = np.zeros(len(error))
    for a, b in spans:
        a, b = a[best], b[best]
        if w[b] - w[a] >= LEAST:
            values[a:b] = (e[b] - e[a]) / (w[b] - w[a] + 1)
    return values


def _quadrants(error: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the tree that splits once on either measure."""
    e, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (error, weight))
    parts = lambda s: (s, s[:, -1:] - s, s[-1:] - s, s[-1, -1] - s[-1:] - s[:, -1:] + s)
    gains = sum(_gain(a, b) for a, b in zip(parts(e), parts(w)))
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    values = np.zeros_like(error)
    for rows in (slice(0, i), slice(i, None)):
        for columns in (slice(0, j), slice(j, None)):
            if (total := weight[rows, columns].sum()) >= LEAST:
                values[rows, columns] = error[rows, columns].sum() / (total + 1)
    return float(gains[i, j]), values


def fit(measures: np.ndarray, good: np.ndarray) -> QualityModel:
    """Fit the tables to measures (rows x MEASURES) and labels 0 or 1."""
    width = len(MEASURES)
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(measures[:, k], cuts)) if len(good) else np.zeros(0) for k in range(width)]
    mean = (good.sum() + 1) / (len(good) + 2)
    model = QualityModel(edges, float(np.log(mean / (1 - mean))), np.zeros((width, BINS)), [], np.zeros((0, BINS, BINS)))
    if len(np.unique(good)) < 2:
        return model
    bins = model.bins(measures)
    total = np.full(len(good), model.base)

    def left_over(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(cell, good - chance, size), np.bincount(cell, chance * (1 - chance), size)

    for _ in range(CYCLES):
        for k in range(width):
            step = RATE * _stump(*left_over(bins[:, k], BINS))
            model.tables[k] += step
            total += step[bins[:, k]]
    cells = {(a, b): bins[:, a] * BINS + bins[:, b] for a, b in combinations(range(width), 2)}
    square = lambda pair: [x.reshape(BINS, BINS) for x in left_over(cells[pair], BINS * BINS)]
    model.pairs = sorted(cells, key=lambda pair: -_quadrants(*square(pair))[0])[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(PAIR_CYCLES):
        for k, pair in enumerate(model.pairs):
            step = RATE * _quadrants(*square(pair))[1]
            model.pair_tables[k] += step
            total += step.reshape(-1)[cells[pair]]
    return model


def measures(text: Column | str) -> Column:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([measure(t) for t in texts])

    return F.pandas_udf(run, "array<double>")(text)


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model on documents joined to ``labels`` (``doc_id`` and ``quality``, 0 or 1).

    Above ``SAMPLE_ROWS`` labelled rows, a hash of the id thins them to about that many.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, SAMPLE_ROWS / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    rows = documents.where(chosen).select("doc_id", measures("text").alias("m")).join(known.where(chosen), "doc_id")
    found = rows.select("m", "quality").toPandas()
    table = np.stack(found["m"]) if len(found) else np.zeros((0, len(MEASURES)))
    return fit(table, found["quality"].to_numpy(float))


def quality(model: QualityModel, text: Column | str) -> Column:
    """Probability of good quality for each text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.predict(np.array([measure(t) for t in texts])) if len(texts) else [], dtype=float)

    return F.pandas_udf(run, "double").asNondeterministic()(text)
