"""How far each source's choice of words is from its language's and from other sources'.

Texts are cut at white space, and each task counts how often a chunk stands in each of
its documents. The counts of one chunk then meet in one task, which splits the chunk
into terms once, however many documents hold it, and joins the counts to its terms.
Counts travel as one row per language and word with a list of sources, so a frequent
word adds a few rows per task and never one per document.

A language keeps the terms that at least ``min_documents`` of its documents hold. To
decide that, a row carries the smallest document ids, at most that many: the union of
such lists is long enough exactly if enough documents hold the term.

Shares are whole billionths with one added to every count, so all results are exact.
The divergence of a source with shares p from shares q is the sum of (p - q)² / q, each
summand rounded down. It is worked out for every two sources of a language. The list of
sources is sent to every task: its square is the size of the result, so it stays small.

Defined results: null texts, languages and sources read as empty; a document is a
``doc_id``, and all rows without one count as one document; a source without kept terms
has an equal share for each of them; in a language without kept terms every divergence is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
MIN_DOCUMENTS = 3
PIECE = 1 << 24  # bytes of text that a task counts at once
CELLS = 1 << 21  # shares that a task compares at once

TALLY = "lang int, word binary, sources array<int>, counts array<bigint>, docs array<bigint>"
FOUND = "source int, item string, value bigint"


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of every range, one range after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def _new(*sorted_columns: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before it."""
    differs = np.ones(len(sorted_columns[0]), bool)
    differs[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return differs


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every list, and the flat values."""
    lengths = column.value_lengths().to_numpy()
    return np.cumsum(lengths) - lengths, lengths, column.flatten().to_numpy()


def tally(lang, word: pa.Array, count_row, source, n, doc_row, doc, enough: int) -> tuple[pa.RecordBatch, int]:
    """Counts added up per language, word and source, with the smallest ids of the word's documents.

    ``lang`` and ``word`` name the rows that ``count_row`` and ``doc_row`` refer to.
    Also returns the place of the last row's word in the result.
    """
    word = word.dictionary_encode()
    words = word.dictionary
    keys, row = np.unique(lang.astype(np.int64) * len(words) + word.indices.to_numpy(), return_inverse=True)
    every = np.arange(len(keys) + 1)

    owner = row[count_row]
    order = np.lexsort((source, owner))
    owner, source = owner[order], source[order]
    first = np.flatnonzero(_new(owner, source))
    owner, source, n = owner[first], source[first], np.add.reduceat(n[order], first)

    holder = row[doc_row]
    order = np.lexsort((doc, holder))
    holder, doc = holder[order], doc[order]
    new = _new(holder, doc)
    holder, doc = holder[new], doc[new]
    few = np.arange(len(holder)) - np.searchsorted(holder, holder) < enough

    def lists(owners: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, every), pa.int32()), pa.array(values))

    columns = {
        "lang": (keys // len(words)).astype(np.int32), "word": words.take(pa.array(keys % len(words))).cast(pa.binary()),
        "sources": lists(owner, source.astype(np.int32)), "counts": lists(owner, n), "docs": lists(holder[few], doc[few]),
    }
    return pa.RecordBatch.from_pydict(columns), int(row[-1])


@dataclass(frozen=True)
class Sources:
    """The languages and (language, source) pairs of a corpus, each known by its place in the list."""

    langs: list[str]
    names: list[tuple[str, str]]

    def lang_of(self) -> np.ndarray:
        places = {lang: i for i, lang in enumerate(self.langs)}
        return np.array([places[lang] for lang, _ in self.names])

    def places(self, lang: pa.Array, source: pa.Array) -> np.ndarray:
        """Place of the pair in each row."""
        known = {name: i for i, name in enumerate(self.names)}
        lang, source = lang.dictionary_encode(), source.dictionary_encode()
        table = [[known.get((a, b), -1) for b in source.dictionary.to_pylist()] for a in lang.dictionary.to_pylist()]
        return np.array(table)[lang.indices.to_numpy(), source.indices.to_numpy()]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about PIECE bytes of text each, or a single longer text."""
    for batch in batches:
        ends, at = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()), 0
        while at < len(ends):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PIECE, "right")))
            yield batch.slice(at, to - at)
            at = to


def chunk_counts(batches: Iterator[pa.RecordBatch], enough: int, sources: Sources) -> Iterator[pa.RecordBatch]:
    """Occurrences per source of every white-space chunk, counted document by document."""
    lang_of = sources.lang_of()
    for batch in _pieces(batches):
        parts = pc.ascii_split_whitespace(batch.column("text"))
        chunks = parts.flatten().dictionary_encode()
        code, doc = chunks.indices.to_numpy().astype(np.int64), pc.list_parent_indices(parts).to_numpy()
        real = pc.binary_length(chunks.dictionary).to_numpy() > 0
        code, doc = code[real[code]], doc[real[code]]
        if len(code):
            found, n = np.unique(doc * len(real) + code, return_counts=True)
            doc, word = found // len(real), pa.DictionaryArray.from_arrays(pa.array(found % len(real)), chunks.dictionary)
            source, every = sources.places(batch.column("lang"), batch.column("source"))[doc], np.arange(len(doc))
            yield tally(lang_of[source], word, every, source, n, every, batch.column("doc_id").to_numpy()[doc], enough)[0]


def term_counts(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term, from chunk counts in order of the chunk: each chunk is split once."""
    last, last_terms = None, []
    for batch in batches:
        chunks = batch.column("word").dictionary_encode()
        terms = [
            last_terms if chunk == last else list(Counter(TERM.findall(chunk.lower())).items())
            for chunk in chunks.dictionary.to_pylist()
        ]
        last, last_terms = chunks.dictionary[-1].as_py(), terms[-1]
        size = np.array([len(found) for found in terms])
        flat = [term for found in terms for term in found]
        if not flat:
            continue
        # One row for every term of every chunk row.
        code = chunks.indices.to_numpy()
        row, term = np.repeat(np.arange(len(code)), size[code]), _spread((np.cumsum(size) - size)[code], size[code])
        (starts, lengths, sources), (_, _, counts) = _lists(batch.column("sources")), _lists(batch.column("counts"))
        doc_starts, doc_lengths, docs = _lists(batch.column("docs"))
        every, picked = np.arange(len(row)), _spread(starts[row], lengths[row])
        times = np.repeat(np.array([n for _, n in flat])[term], lengths[row])
        yield tally(
            batch.column("lang").to_numpy()[row], pa.array([t for t, _ in flat], pa.binary()).take(pa.array(term)),
            np.repeat(every, lengths[row]), sources[picked], counts[picked] * times,
            np.repeat(every, doc_lengths[row]), docs[_spread(doc_starts[row], doc_lengths[row])], enough,
        )[0]


def kept_terms(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.RecordBatch]:
    """Counts of the terms that enough documents hold, from term counts in order of language and term."""
    waiting = None

    def kept(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pc.greater_equal(pc.list_value_length(rows.column("docs")), enough))

    for batch in batches:
        rows = pa.concat_batches([waiting, batch.cast(waiting.schema)]) if waiting else batch
        every = np.arange(len(rows))
        (_, held, sources), (_, _, counts), (_, ids, docs) = (_lists(rows.column(c)) for c in ("sources", "counts", "docs"))
        added, at = tally(
            rows.column("lang").to_numpy(), rows.column("word"),
            np.repeat(every, held), sources, counts, np.repeat(every, ids), docs, enough,
        )
        waiting = added.slice(at, 1)  # the next batch may bring more of the last term
        yield from (kept(added.slice(0, at)), kept(added.slice(at + 1)))
    if waiting:
        yield kept(waiting)


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """One more than the whole billionths of count / total, by long division, since the product may not fit."""
    parts, rest = np.zeros(np.broadcast(count, total).shape, np.int64), count
    for _ in range(9):
        parts, rest = parts * 10 + rest * 10 // total, rest * 10 % total
    return parts + 1


@dataclass(frozen=True)
class Shares:
    """What a source's shares are worked out from: its kept occurrences and its language's kept terms."""

    lang_of: np.ndarray
    total: np.ndarray
    terms: np.ndarray

    def of(self, source: np.ndarray, count: np.ndarray) -> np.ndarray:
        return share(count + 1, self.total[source] + self.terms[self.lang_of[source]])


def compare_sources(batches: Iterator[pa.RecordBatch], shares: Shares) -> Iterator[pa.RecordBatch]:
    """Divergence of every source from every other of its language over the terms in ``batches``."""
    sums = {}
    for batch in batches:
        langs = batch.column("lang").to_numpy()
        for lang in np.unique(langs):
            members = np.flatnonzero(shares.lang_of == lang)
            unseen = shares.of(members, np.zeros(len(members), np.int64))
            rows, step = batch.filter(pa.array(langs == lang)), max(1, CELLS // len(members))
            found = sums.setdefault(lang, np.zeros((len(members), len(members)), np.int64))
            for at in range(0, len(rows), step):
                part = rows.slice(at, step)
                (_, lengths, sources), (_, _, counts) = _lists(part.column("sources")), _lists(part.column("counts"))
                table = np.repeat(unseen[:, None], len(part), 1)
                table[np.searchsorted(members, sources), np.repeat(np.arange(len(part)), lengths)] = shares.of(sources, counts)
                for i, own in enumerate(table):
                    found[i] += ((own - table) ** 2 // table).sum(1)
    for lang, found in sums.items():
        members = np.flatnonzero(shares.lang_of == lang).astype(np.int32)
        for source, values in zip(members, found):
            yield pa.RecordBatch.from_pydict({"source": np.full(len(members), source), "item": members.astype(str).tolist(), "value": values})


def strong_terms(batches: Iterator[pa.RecordBatch], shares: Shares) -> Iterator[pa.RecordBatch]:
    """Terms that a source uses more than its language does."""
    lang_total = np.zeros(len(shares.terms), np.int64)
    np.add.at(lang_total, shares.lang_of, shares.total)
    for batch in batches:
        lang = batch.column("lang").to_numpy()
        (starts, lengths, sources), (_, _, counts) = _lists(batch.column("sources")), _lists(batch.column("counts"))
        whole = np.add.reduceat(counts, starts) if len(counts) else counts
        row, p = np.repeat(np.arange(len(lang)), lengths), shares.of(sources, counts)
        q = share(whole + 1, lang_total[lang] + shares.terms[lang])[row]
        more = p > q
        item = batch.column("word").take(pa.array(row[more])).cast(pa.string())
        yield pa.RecordBatch.from_pydict({"source": sources[more], "item": item, "value": (p - q)[more] ** 2 // q[more]})


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def list_sources(documents: DataFrame) -> Sources:
    names = sorted((r[0], r[1]) for r in documents.select(_text("lang"), _text("source")).distinct().collect())
    return Sources(sorted({lang for lang, _ in names}), names)


def vocabulary(documents: DataFrame, sources: Sources, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per language and kept term, with its occurrences in each source that has it."""
    def step(function, *more):
        return lambda batches: function(batches, min_documents, *more)

    no_id = F.lit(-(1 << 63))
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("doc_id"), *map(_text, ("lang", "source", "text")))
    chunks = texts.mapInArrow(step(chunk_counts, sources), TALLY).repartition("word").sortWithinPartitions("word")
    terms = chunks.mapInArrow(step(term_counts), TALLY).repartition("lang", "word").sortWithinPartitions("lang", "word")
    return terms.mapInArrow(step(kept_terms), TALLY).drop("docs")


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = 200) -> DataFrame:
    """Per language and source: ``pair`` rows with the divergence from each other source, and ``term``
    rows with the terms that the source uses more than its language does, the ``top_terms`` strongest."""
    sources = list_sources(documents)
    kept = vocabulary(documents, sources, min_documents).checkpoint()
    terms, total = np.zeros(len(sources.langs), np.int64), np.zeros(len(sources.names), np.int64)
    for lang, n in kept.groupBy("lang").count().collect():
        terms[lang] = n
    uses = kept.select(F.explode(F.arrays_zip("sources", "counts")).alias("use"))
    for source, n in uses.groupBy("use.sources").agg(F.sum("use.counts")).collect():
        total[source] = n
    shares = Shares(sources.lang_of(), total, terms)

    spark = documents.sparkSession
    places = [(i, lang, source) for i, (lang, source) in enumerate(sources.names)]
    named = spark.createDataFrame(places, "place int, lang string, source string")
    other = named.select(F.col("place").alias("other"), "lang", F.col("source").alias("item"))
    summed = kept.mapInArrow(lambda batches: compare_sources(batches, shares), FOUND).groupBy("source", "item").agg(F.sum("value").alias("value"))
    summed = summed.select(F.col("source").alias("place"), F.col("item").cast("int").alias("other"), "value")
    pairs = named.join(other, "lang").where("place != other").join(summed, ["place", "other"], "left")
    strong = kept.mapInArrow(lambda batches: strong_terms(batches, shares), FOUND)
    order = F.desc("value"), F.col("item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    ranked = strong.withColumn("rank", F.row_number().over(Window.partitionBy("source").orderBy(*order))).where(F.col("rank") <= top_terms)
    ranked = ranked.withColumnRenamed("source", "place").join(named, "place")
    return pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))).unionByName(
        ranked.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    )
