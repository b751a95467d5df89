"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and read as words between single gaps; every run of one to
three characters that holds a letter is hashed into one of ``BINS`` features.
Training counts the features per language with a Spark aggregate. The result, a
matrix of log probabilities with one row per feature and one column per language,
is small and of fixed height, so each Python worker holds it whole and scores a
batch of texts as one sparse product in numpy.

Defined results: a text that is null or has no letter gets ``und`` with score 0;
rows without a language label teach nothing; without any labelled row every text
gets ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BINS = 1 << 16
UNKNOWN = "und"
ROWS_PER_LANGUAGE = 20_000  # expected size of the training sample of one language
PIECE = 1 << 19  # characters worked on at once, which bounds a worker's memory


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about PIECE characters, long ones cut up, with their row numbers."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        text = text.lower() if text else ""
        for at in range(0, len(text), PIECE):
            rows.append(row)
            parts.append(text[at : at + PIECE])
            size += len(parts[-1])
            if size >= PIECE:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def features(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature number and part number of every n-gram in the parts."""
    codes = np.frombuffer("\n".join(parts).encode("utf-32-le"), np.uint32)
    part = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) + 1 for p in parts])[: len(codes)]
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one gap after each word
    c = np.where(letter, codes, 0)[keep].astype(np.uint64)
    part = part[keep]
    c = np.concatenate([np.zeros(1, np.uint64), c])
    part = np.concatenate([np.zeros(1, np.int32), part])
    pair = c[:-1] * np.uint64(1 << 21) + c[1:]
    triple = pair[:-1] * np.uint64(1 << 21) + c[2:]
    inner = c[1:-1] != 0  # a gap in the middle would join two words
    grams = [(c + np.uint64(1), c != 0, part), (pair, pair != 0, part[1:]), (triple, inner, part[1:-1])]
    spread = np.uint64(0x9E3779B97F4A7C15)
    bins = [((g[ok] + np.uint64(n)) * spread) >> np.uint64(48) for n, (g, ok, _) in enumerate(grams)]
    return np.concatenate(bins).astype(np.int64), np.concatenate([p[ok] for _, ok, p in grams])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for rows, parts in _pieces(batch.column("text").to_pylist()):
            bins, part = features(parts)
            owner = np.array([langs[r] for r in rows])
            for lang in set(owner.tolist()):
                found = np.bincount(bins[(owner == lang)[part]], minlength=BINS)
                counts[lang] = counts.get(lang, 0) + found
    for lang, found in counts.items():
        bins = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": [lang] * len(bins), "bin": bins, "n": found[bins].astype(np.int64)})


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # BINS x languages
    log_prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Likeliest language of each text and its posterior probability."""
        total = np.zeros((len(texts), len(self.languages)))
        seen = np.zeros(len(texts), np.int64)
        for rows, parts in _pieces(texts) if self.languages else ():
            bins, part = features(parts)
            owner = np.asarray(rows)
            for k in range(len(self.languages)):
                np.add.at(total[:, k], owner, np.bincount(part, self.log_prob[bins, k], len(parts)))
            np.add.at(seen, owner, np.bincount(part, minlength=len(parts)))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        total += self.log_prior
        best = total.argmax(1)
        score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        known = seen > 0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def train(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on columns ``text`` and ``lang``.

    A language with more than ``rows_per_language`` rows is thinned to about that
    many by a hash of the text; each chosen text is read whole.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BINS, 0)), np.zeros(0))
    share = F.lit(1.0)
    for lang, n in sizes.items():
        if n > rows_per_language:
            share = F.when(F.col("lang") == lang, rows_per_language / n).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    counts = (
        chosen.mapInArrow(_count, "lang string, bin long, n long")
        .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(sizes)
    table = np.full((BINS, len(languages)), 0.5)
    table[counts["bin"].to_numpy(np.int64), [languages.index(x) for x in counts["lang"]]] += counts["n"].to_numpy(float)
    prior = np.array([sizes[x] for x in languages], float)
    return LanguageModel(languages, np.log(table / table.sum(0)), np.log(prior / prior.sum()))


def identify(model: LanguageModel, text: Column | str) -> Column:
    """Struct of ``lang`` and ``score`` for each text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, value = shared.value.predict(texts.tolist())
            yield pd.DataFrame({"lang": lang, "score": value})

    return F.pandas_udf(score, "lang string, score double").asNondeterministic()(text)
