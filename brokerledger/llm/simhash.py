"""Near duplicates by SimHash, searched with vantage-point trees.

A text's fingerprint takes, for each of 64 bits, the majority over the hashes of
its word shingles. Equal fingerprints are first reduced to one row. A
vantage-point tree built on a bounded sample then cuts the fingerprints into
shards by their Hamming distance from chosen points. Two fingerprints that differ
in at most ``max_bits`` bits have distances from any vantage point that differ by
no more than that (the triangle bound), so only those just outside a boundary are
also sent inside, and every close pair meets in at least one shard. Within a shard
the same kind of tree leads down to small blocks that are compared in full. A
block reports each member's group, never its pairs, and connected components join
the groups.

Defined results: a null or blank text has fingerprint zero and is linked like any
other; texts shorter than a shingle count as one shingle; a null ``doc_id`` never
becomes the name of a group unless the group has no other; repeated rows link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerledger.llm.components import connected_components
from brokerledger.llm.rows import row_name

SAMPLE = 16_384  # fingerprints on which the tree over all shards is built
SHARD_ROWS = 20_000  # fingerprints aimed at for one shard
BLOCK = 512  # fingerprints compared in full
STEP = 1 << 19  # shingles hashed at once
LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each of the 64 bits set; eight bits are counted per word."""
    lanes = (hashes >> np.arange(8, dtype=np.uint64)[:, None]) & LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    return sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64).T.reshape(64)


def fingerprint(text: str | None, words_each: int) -> int:
    """The SimHash of one text as an unsigned 64-bit number."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change and only ASCII blanks split
    if not words:
        return 0
    k = min(words_each, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: len(words) - k + 1], ends[k - 1 :]
    del words
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), STEP):
        a, b = starts[at : at + STEP].tolist(), ends[at : at + STEP].tolist()
        counts += _bit_counts(np.array([digest(joined[i:j], 42) for i, j in zip(a, b)], np.uint64))
    bits = counts * 2 > len(starts)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, words_each: int) -> Column:
    """The SimHash of each text as a bigint with the same 64 bits."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words_each) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(run, "long").asNondeterministic()(text)


def _split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage point and radius that cut the points about evenly, with the fewest just outside."""
    best = None
    for at in {0, len(points) // 3, 2 * len(points) // 3}:
        distance = np.bitwise_count(points ^ points[at])
        within = np.cumsum(np.bincount(distance, minlength=65 + max_bits)) / len(points)
        for radius in range(64):
            if 0.2 <= within[radius] <= 0.8:
                cost = max(within[min(radius + max_bits, 64)], 1 - within[radius])
                if cost < 0.95 and (best is None or cost < best[0]):
                    best = (cost, points[at], radius, distance)
    return best and best[1:]


def build_tree(points: np.ndarray, leaves: int, max_bits: int) -> list | None:
    """Nested [vantage point, radius, inside, outside]; None is a leaf."""
    if leaves < 2 or len(points) < 16 or not (found := _split(points, max_bits)):
        return None
    vantage, radius, distance = found
    inside = distance <= radius
    share = max(1, min(leaves - 1, round(leaves * inside.mean())))
    return [
        vantage, radius,
        build_tree(points[inside], share, max_bits), build_tree(points[~inside], leaves - share, max_bits),
    ]


def route(tree: list | None, points: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Shard numbers with the points that live there or lie just outside their boundary."""
    stack, leaf = [(tree, points, np.ones(len(points), bool))], 0
    while stack:
        node, held, home = stack.pop()
        if node is None:
            yield leaf, held
            leaf += 1
            continue
        vantage, radius, inside, outside = node
        distance = np.bitwise_count(held ^ vantage).astype(np.int16)
        # A guest may have its partner on either side; a resident only meets guests from outside.
        near = distance <= radius + max_bits
        far = np.where(home, distance > radius, distance > radius - max_bits)
        stack.append((outside, held[far], home[far]))
        stack.append((inside, held[near], (home & (distance <= radius))[near]))


def _groups_in_full(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each point the index of its group's first member, every pair compared."""
    root = np.arange(len(points))
    if len(points) <= BLOCK:
        close = np.bitwise_count(points[:, None] ^ points) <= max_bits
        if close.sum() == len(points):
            return root
        while True:
            new = np.where(close, root, len(points)).min(axis=1)
            if (new == root).all():
                return root
            root = new
    waiting = np.arange(len(points))  # dense points that no radius parts: grow one group at a time
    while len(waiting):
        first, waiting = waiting[0], waiting[1:]
        reach = [first]
        while reach:
            close = np.bitwise_count(points[waiting] ^ points[reach.pop()]) <= max_bits
            root[waiting[close]] = first
            reach.extend(waiting[close].tolist())
            waiting = waiting[~close]
    return root


def close_groups(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays of points and of the group member that stands for each, from every block of a tree."""
    stack = [points]
    while stack:
        held = stack.pop()
        if len(held) > BLOCK and (found := _split(held, max_bits)):
            _, radius, distance = found
            stack += [held[distance <= radius + max_bits], held[distance > radius]]
            continue
        root = _groups_in_full(held, max_bits)
        other = root != np.arange(len(held))
        yield held[other], held[root[other]]


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """``node`` and ``root`` for the distinct values in ``fingerprint`` that have a close neighbour."""
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"]
    tree = build_tree(sample.to_numpy(np.int64).view(np.uint64), max(1, total // SHARD_ROWS), max_bits)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, held in route(tree, frame["fingerprint"].to_numpy(np.int64).view(np.uint64), max_bits):
                yield pd.DataFrame({"shard": np.full(len(held), shard), "fingerprint": held.view(np.int64)})

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        # Sorted, so that a task that runs again reports the same links.
        found = [*close_groups(np.unique(frame["fingerprint"].to_numpy(np.int64)).view(np.uint64), max_bits)]
        a, b = (np.concatenate([f[k] for f in found]).view(np.int64) for k in (0, 1))
        return pd.DataFrame({"a": a, "b": b}).drop_duplicates()

    dealt = prints.mapInPandas(deal, "shard long, fingerprint long")
    return connected_components(dealt.groupBy("shard").applyInPandas(search, "a long, b long"))


def near_duplicates(documents: DataFrame, words_each: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint`` (bigint), ``root`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits. ``text_key`` is the xxHash64 of the text, which tells
    apart rows that share a ``doc_id``; ``root`` is the fingerprint that stands for the group.
    """
    prints = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), fingerprints("text", words_each).alias("fingerprint")
    ).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = link_fingerprints(classes.select("fingerprint"), max_bits)
    placed = classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    named = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(placed.join(named, "root").drop("first"), "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "root", "component_id"
    )


def keep_one(documents: DataFrame, words_each: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    The smallest ``doc_id`` stays. Of rows that share it, one with the smallest
    ``text_key`` stays.
    """
    groups = near_duplicates(documents, words_each, max_bits)
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "text_key")
    best = groups.groupBy("root").agg(F.min(name).alias("__best")).select("__best")
    alike = Window.partitionBy("__best").orderBy(F.lit(1))
    return (
        documents.join(best, row_name() == F.col("__best"))
        .withColumn("__copy", F.row_number().over(alike))
        .where("__copy = 1").select(*documents.columns)
    )
