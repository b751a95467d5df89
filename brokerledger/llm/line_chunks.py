"""Removal of repeated passages of several lines, found by content-defined chunks.

Every line is hashed, and a rolling hash runs over each written line and the next. A
chunk reaches as far as its rolling hashes were all seen earlier in the corpus: its
boundaries lie where they stop repeating. They depend on the lines alone, so a passage
that sits at another place, or after other text, is still cut at its first and last line.

Rolling hashes are first compared over the whole corpus. Only for those seen twice is
the text of the first occurrence fetched, and lines go only if they equal it character
by character. The first occurrence, by ``doc_id`` and place, stays: every line taken out
still stands in an earlier place. Where the first occurrence may lose a line to still
earlier ones, a copy of it goes only as part of a passage that takes the same line: else
two lines that no other text holds in a row would be parted everywhere.

Defined results: null and empty texts and texts of one line stay as they are; blank
lines neither part nor make a passage; a passage under ``least_words`` words stays, since
short lines meet by chance; a text that loses every line becomes empty; rows with equal
``doc_id`` and text count as one document.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.rows import row_name

BASE = np.uint64(0x9E3779B97F4A7C15)
LEAST_WORDS = 30


def rolling_hashes(text: str | None) -> tuple[np.ndarray, list[int], list[int]]:
    """Rolling hash of each written line and the next, with the start and end of the two in characters."""
    hashes, starts, ends, at = [], [], [], 0
    for line in text.split("\n") if text else ():
        if line and not line.isspace():
            hashes.append(xxhash.xxh64_intdigest(line))
            starts.append(at)
            ends.append(at + len(line))
        at += len(line) + 1
    each = np.array(hashes, np.uint64)
    return (each[1:] + BASE * each[:-1]).view(np.int64), starts[:-1], ends[1:]


def written_lines(text: str) -> str:
    """The text without its blank lines."""
    return "\n".join(line for line in text.split("\n") if line and not line.isspace())


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, key, start, end = [], [np.zeros(0, np.int64)], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            keys, starts, ends = rolling_hashes(text)
            owner += [row] * len(starts)
            key.append(keys)
            start += starts
            end += ends
        names = batch.column("name").take(pa.array(owner, pa.int64()))
        columns = [names, pa.array(np.concatenate(key)), pa.array(start, pa.int32()), pa.array(end, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["name", "key", "start", "end"])


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches that overlapping spans make up, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def inside(stretches: list[tuple[int, int]], at: int) -> bool:
    """Whether the character at ``at`` lies in one of the ordered stretches."""
    before = bisect_right(stretches, at, key=lambda s: s[0])
    return before > 0 and at < stretches[before - 1][1]


def long_passages(text: str, spans: Iterable[tuple[int, int]], least_words: int) -> list[tuple[int, int]]:
    return [(a, b) for a, b in joined(spans) if len(text[a:b].split()) >= least_words]


def _fetch_lines(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    done = set()  # equal rows meet in one task, and one of them is enough
    for batch in batches:
        keys, lines, heads, tails = [], [], [], []
        columns = (batch.column(c).to_pylist() for c in ("__row", "text", "__firsts", "__repeats"))
        for name, text, firsts, repeats in zip(*columns):
            if (name := tuple(name.values())) not in done:
                done.add(name)
                leaving = long_passages(text, ((r["start"], r["end"]) for r in repeats), least_words)
                keys += [first["key"] for first in firsts]
                lines += [written_lines(text[first["start"] : first["end"]]) for first in firsts]
                heads += [inside(leaving, first["start"]) for first in firsts]
                tails += [inside(leaving, first["end"] - 1) for first in firsts]
        columns = [pa.array(keys, pa.int64()), pa.array(lines, pa.string()), pa.array(heads, pa.bool_()), pa.array(tails, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "lines", "head_leaves", "tail_leaves"])


def repeated_passages(text: str, copies: list[dict], least_words: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Start and end of each passage made up of true copies and long enough to go.

    Each copy has ``start``, ``end`` and ``lines``, the text that it must equal, and tells
    whether the first occurrence may lose its first line (``head_leaves``) or its last.
    """
    true = {
        (c["start"], c["end"], c["head_leaves"], c["tail_leaves"])
        for c in copies if written_lines(text[c["start"] : c["end"]]) == c["lines"]
    }
    passages = long_passages(text, ((a, b) for a, b, _, _ in true), least_words)
    kept_first = joined((a, b) for a, b, head, tail in true if not head and not tail)
    return joined(
        (a, b) for a, b, head, tail in true
        if inside(passages, a) and (not head or inside(kept_first, a)) and (not tail or inside(kept_first, b - 1))
    )


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text less the given spans of whole lines."""
    kept, at = [], 0
    for start, end in sorted(spans):
        if start > at:
            kept.append(text[at : start - 1])
        at = end + 1
    if at <= len(text):
        kept.append(text[at:])
    return "\n".join(kept)


def _cut(batches: Iterator[tuple[pd.Series, pd.Series]], least_words: int) -> Iterator[pd.DataFrame]:
    for texts, copies in batches:
        rows = []
        for text, found in zip(texts, copies):
            spans = repeated_passages(text, found, least_words) if found is not None else []
            rows.append((without_spans(text, spans) if spans else None, len(spans)))
        yield pd.DataFrame(rows, columns=["text", "removed"])


def remove_repeated_chunks(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with every repeated passage of ``least_words`` words or more taken out of ``text``.

    All columns stay. ``removed_chunks`` is added, the number of passages taken out (a
    column of that name is replaced).
    """
    texts = documents.select(row_name().alias("name"), "text")
    name_type = texts.schema["name"].dataType.simpleString()
    hashed = texts.mapInArrow(_hash_lines, f"name {name_type}, key long, start int, end int")
    place = F.struct("name", "start", "end")
    # Written out, so that the joins below read plain tables and Spark can split lines that very many share.
    firsts = hashed.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    copies = hashed.join(firsts, "key").where(place != F.col("first")).select("name", "key", "start", "end").checkpoint()

    # Both joins below need the documents by row, with the same columns, so Spark shuffles the texts once.
    rows = documents.withColumn("__row", row_name())
    first_here = firsts.select(
        F.col("first.name").alias("__name"), F.struct("key", "first.start", "first.end").alias("first"), F.lit(None).alias("repeat")
    )
    repeat_here = copies.select(F.col("name").alias("__name"), F.lit(None).alias("first"), F.struct("start", "end").alias("repeat"))
    wanted = (
        first_here.unionByName(repeat_here).groupBy("__name")
        .agg(F.collect_list("first").alias("__firsts"), F.collect_set("repeat").alias("__repeats"))
        .where(F.size("__firsts") > 0)
    )
    lines = rows.join(wanted, F.col("__row") == F.col("__name")).mapInArrow(
        lambda batches: _fetch_lines(batches, least_words), "key long, lines string, head_leaves boolean, tail_leaves boolean"
    )
    found = (
        copies.join(lines, "key")
        .groupBy(F.col("name").alias("__name")).agg(F.collect_list(F.struct("start", "end", "lines", "head_leaves", "tail_leaves")).alias("__copies"))
    )
    joined = rows.join(found, F.col("__row") == F.col("__name"), "left")

    def cut_out(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        return _cut(batches, least_words)

    cut = F.pandas_udf(cut_out, "text string, removed int").asNondeterministic()
    touched = F.when(F.col("__copies").isNotNull(), F.col("text"))
    return (
        joined.withColumn("__cut", cut(touched, "__copies"))
        .withColumn("text", F.coalesce("__cut.text", "text"))
        .withColumn("removed_chunks", F.col("__cut.removed"))
        .select(*documents.drop("removed_chunks").columns, "removed_chunks")
    )
