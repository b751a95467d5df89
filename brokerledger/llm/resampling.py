"""Importance resampling: draw the documents whose words look most like a target text collection's.

Features are runs of words, hashed by CRC-32 into buckets. The corpus and the target are
each counted per bucket; a bucket's gain says how much likelier the target is to use it.
A document's weight is the mean gain of its features, and adding Gumbel noise that hangs
only on its id turns the highest scores into a weighted draw without replacement.

The checksums of a batch are computed together: its distinct features are grouped by
length into matrices of bytes, and all checksums of a matrix advance one column at a time.

Defined results: null texts have no words; a document without features has weight 0; a
row without ``doc_id`` has no score and is never drawn; repeated ids are drawn each on
their own, in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 10_000
PIECE = 1 << 20  # bytes of text worked on at once, which bounds a worker's memory

# Digits, letters and everything beyond ASCII stand in words; A-Z become lower case.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _crc_steps() -> np.ndarray:
    """What each byte does to a CRC-32."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


_STEPS = _crc_steps()


def crc32_all(features: pa.Array) -> np.ndarray:
    """CRC-32 of every value of a binary array."""
    _, offsets, data = features.buffers()
    ends = np.frombuffer(offsets, np.int32)[features.offset : features.offset + len(features) + 1]
    lengths, found = np.diff(ends), np.zeros(len(features), np.uint32)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    order = np.argsort(lengths, kind="stable")
    edges = np.flatnonzero(np.diff(lengths[order])) + 1
    for bucket in np.split(order, edges):
        length = lengths[bucket[0]] if len(bucket) else 0
        # A block of rows at a time, so that long features don't need one huge matrix.
        for rows in np.array_split(bucket, len(bucket) * int(length) // (1 << 24) + 1):
            matrix = data[ends[rows][:, None] + np.arange(length)] if length < PIECE else None
            crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
            for column in range(length):
                byte = data[ends[rows] + column] if matrix is None else matrix[:, column]
                crc = _STEPS[(crc ^ byte) & 0xFF] ^ crc >> 8
            found[rows] = ~crc
    return found


def _word_lists(text: str | None, keep: int) -> Iterator[list[bytes]]:
    """The words of a text in pieces; each piece starts with the last ``keep`` words of the one before."""
    data, at, before = (text or "").encode().translate(_WORD_BYTES), 0, []
    while at < len(data):
        to = data.find(b" ", at + PIECE)
        words = before + data[at : len(data) if to < 0 else to].split()
        yield words
        before = words[len(words) - keep :] if keep else []
        at = len(data) if to < 0 else to


def feature_buckets(texts: list[str | None], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: the bucket and text number of every feature, and the words per text."""
    features, owners, words, size = [], [], np.zeros(len(texts), np.int64), 0

    def hashed():
        coded = pa.array(features, pa.binary()).dictionary_encode()
        bucket = (crc32_all(coded.dictionary) % np.uint32(buckets)).astype(np.int64)
        return bucket[coded.indices.to_numpy()], np.repeat(*np.array(owners).T)

    for number, text in enumerate(texts):
        known = 0
        for piece in _word_lists(text, longest - 1):
            words[number] += len(piece) - known
            count = len(features)
            for n in range(1, longest + 1):
                first = max(0, known - n + 1)  # runs within the repeated words are counted already
                features += piece[first:] if n == 1 else map(b" ".join, zip(*(piece[first + i :] for i in range(n))))
            known = min(longest - 1, len(piece))
            owners.append((number, len(features) - count))
            size += sum(map(len, piece))
            if size >= PIECE:
                yield *hashed(), words
                features, owners, words, size = [], [], np.zeros(len(texts), np.int64), 0
    if owners:
        yield *hashed(), words


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _, _ in feature_buckets(batch.column(0).to_pylist(), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    counts, found = np.zeros(buckets, np.int64), texts.select("text").mapInArrow(count, "bucket long, n long")
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which the target is likelier to use a bucket than the corpus."""
    s, t, every = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [math.floor(1000 * math.log((b + 1) * (s + every) / ((a + 1) * (t + every)))) for a, b in zip(corpus.tolist(), target.tolist())]
    )


def weigh(documents: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features`` and ``weight``, the mean gain of a document's features rounded down."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = len(batch)
            total, features, words = (np.zeros(rows, np.int64) for _ in range(3))
            for bucket, owner, found in feature_buckets(batch.column("text").to_pylist(), longest, len(gain)):
                total += np.bincount(owner, gain[bucket], rows).astype(np.int64)  # whole numbers far below 2^53
                features += np.bincount(owner, minlength=rows)
                words += found
            weight = total // np.maximum(features, 1)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": words, "n_features": features, "weight": weight})

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024
) -> DataFrame:
    """Every document with ``n_features, weight, score`` and its ``rank`` in the draw, null if it wasn't drawn.

    Drawn are ``percent`` of the documents with at least ``least_words`` words.
    """
    gain = gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296.0)))
    scored = weigh(documents, gain, longest).withColumn("score", F.col("weight") + gumbel).checkpoint()

    # Scores are whole numbers in a narrow range, so a count per score finds where the draw ends.
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    sizes = sorted(scored.where(able).groupBy("score").count().collect(), reverse=True)
    drawn, before, ahead = sum(n for _, n in sizes) * percent // 100, 0, []
    for score, n in sizes:
        if before < drawn:
            ahead.append((score, before))
        before += n
    starts = F.broadcast(documents.sparkSession.createDataFrame(ahead, "score long, ahead long"))
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    high = able & (F.col("score") >= ahead[-1][0]) if ahead else F.lit(False)
    columns = ["doc_id", "n_features", "weight", "score"]
    top = scored.where(high).join(starts, "score").withColumn("place", place)
    top = top.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
    return top.unionByName(scored.where(~high).select(*columns, F.lit(None).cast("long").alias("rank")))
