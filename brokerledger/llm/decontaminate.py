"""Search for benchmark items in a corpus: n-gram seeds, then Smith-Waterman.

Words are runs of letters and digits in lower case, in any alphabet; in scripts written
without spaces every character is a word. A document and an item that share a run of
``GRAM`` words become candidates, wherever in the item the run stands. A shorter item,
such as a bare answer, is found where a line of a document holds just its words.
Each shared run marks a stretch of the document, which is aligned word by word with the
item; changed, added and dropped words lower the score. Stretches that hold too few of
the item's words to reach the wanted score, as where only a common phrase is shared,
are not aligned.

While the corpus is read, a bitmap of fixed size (``SLOTS`` bits, whatever the size of
the benchmark) tells n-grams that no item has. The rest is joined exactly.

Defined results: null and empty texts and items without a word match nothing; repeated items are reported once per ``item_id``; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.llm.rows import row_name

GRAM = 4
SLOTS = 1 << 24
MATCH, MISMATCH, GAP = 2, -1, -1
SAME_ITEM = 0.6  # score from which a document counts as contaminated

_BLANKS = bytes(c if c >= 128 or c == 10 or chr(c).isalnum() else 32 for c in range(256))
# Beyond ASCII: a character that is a word by itself, or one that belongs to no word.
_APART = regex.compile(
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])|[^\p{L}\p{M}\p{N}\x00-\x7F]"
)


def line_codes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of the text, and the number of words in each line."""
    text = (text or "").lower()
    if not text.isascii():
        text = _APART.sub(r" \1 ", text)
    lines = [line.split() for line in text.encode().translate(_BLANKS).split(b"\n")]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    return np.fromiter(map(crc32, chain.from_iterable(lines)), np.uint64, sizes.sum()), sizes


def run_hashes(words: list[np.ndarray]) -> np.ndarray:
    """A number below 2**63 for each run of words, given the runs' first words, their second words and so on."""
    mixed = np.full(len(words[0]), len(words), np.uint64)
    for codes in words:
        mixed = (mixed + codes) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(1)).view(np.int64)


def seeds(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of each run of GRAM words and of each shorter line."""
    last = max(len(codes) - GRAM + 1, 0)
    hashes, places = [run_hashes([codes[k : last + k] for k in range(GRAM)])], [np.arange(last)]
    if sizes.min() < GRAM:
        starts = np.cumsum(sizes) - sizes
        for size in range(1, GRAM):
            places.append(at := starts[sizes == size])
            hashes.append(run_hashes([codes[at + k] for k in range(size)]))
    return np.concatenate(hashes), np.concatenate(places)


def slots(found: np.ndarray) -> np.ndarray:
    return found & (SLOTS - 1)


def _find_grams(batches: Iterator[pa.RecordBatch], known: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, gram, at = [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            codes, sizes = line_codes(text)
            if known is None:  # an item counts as one line
                sizes = np.array([len(codes)])
            found, place = seeds(codes, sizes)
            if known is not None:
                some = known[slots(found)]
                found, place = found[some], place[some]
            if len(place):
                owner.append(np.full(len(place), row))
                gram.append(found)
                at.append(place)
        flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (owner, gram, at)]
        columns = [batch.column("name").take(pa.array(flat[0])), pa.array(flat[1]), pa.array(flat[2])]
        yield pa.RecordBatch.from_arrays(columns, ["name", "gram", "at"])


def _slot_bitmap(item_grams: DataFrame) -> np.ndarray:
    """One flag for each slot that holds an n-gram of some item."""
    slot = F.col("gram").bitwiseAND(SLOTS - 1) + 1
    parts = (
        item_grams.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    )
    known = np.zeros(SLOTS, bool)
    for part in parts:
        bits = np.unpackbits(np.frombuffer(part["bits"], np.uint8), bitorder="little")
        known[(part["part"] - 1) * len(bits) : part["part"] * len(bits)] = bits
    return known


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of the two word sequences, 1 if the passage holds the whole item."""
    steps = np.arange(len(passage) + 1) * GAP
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new - steps) + steps  # gaps in the item, however long
        best = max(best, int(row.max()))
    return best / (MATCH * len(item))


def _align(batches: Iterator[pa.RecordBatch], same_item: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owner, items, scores = [], [], []
        for row, (text, wanted) in enumerate(zip(batch.column("text").to_pylist(), batch.column("items").to_pylist())):
            codes, _ = line_codes(text)
            for one in wanted:
                item, _ = line_codes(one["text"])
                reach, score, end = len(item) // 2 + 8, 0.0, 0
                stretches: list[list[int]] = []
                for start in sorted(one["starts"]):
                    if not stretches or start - reach > end:
                        stretches.append([start - reach, 0])
                    stretches[-1][1] = end = start + len(item) + reach
                for a, b in stretches:
                    passage = codes[max(a, 0) : b]
                    if np.isin(item, passage).mean() >= same_item:  # no alignment scores above this share
                        score = max(score, alignment_score(item, passage))
                owner.append(row)
                items.append(one["item_id"])
                scores.append(score)
        item_type = batch.column("items").type.value_type.field("item_id").type
        columns = [batch.column("name").take(pa.array(owner, pa.int64())), pa.array(items, item_type), pa.array(scores, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, ["name", "item_id", "score"])


def find_items(documents: DataFrame, benchmark: DataFrame, same_item: float = SAME_ITEM) -> DataFrame:
    """``name`` (see :mod:`~brokerledger.llm.rows`), ``item_id`` and ``score`` of each item found in a document."""
    texts = documents.select(row_name().alias("name"), "text")
    items = benchmark.where("text is not null").select(row_name("item_id").alias("name"), "text").distinct()
    name_type, item_type = (x.schema["name"].dataType.simpleString() for x in (texts, items))
    item_grams = items.mapInArrow(
        lambda batches: _find_grams(batches, None), f"name {item_type}, gram long, at long"
    ).withColumnsRenamed({"name": "item", "at": "item_at"}).checkpoint()
    known = SparkSession.active().sparkContext.broadcast(_slot_bitmap(item_grams))
    found = texts.mapInArrow(
        lambda batches: _find_grams(batches, known.value), f"name {name_type}, gram long, at long"
    )
    pairs = (
        found.join(item_grams, "gram")
        .groupBy("name", "item").agg(F.collect_set(F.floor((F.col("at") - F.col("item_at")) / 8) * 8).alias("starts"))
        .join(items.select(F.col("name").alias("item"), "text"), "item")
        .groupBy("name")
        .agg(F.collect_list(F.struct(F.col("item.id").alias("item_id"), "text", "starts")).alias("items"))
    )
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    scored = texts.join(pairs, "name").mapInArrow(
        lambda batches: _align(batches, same_item), f"name {name_type}, item_id {id_type}, score double"
    )
    return scored.groupBy("name", "item_id").agg(F.max("score").alias("score")).where(F.col("score") >= same_item)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, same_item: float = SAME_ITEM) -> DataFrame:
    """The documents in which no benchmark item was found."""
    found = find_items(documents, benchmark, same_item).select(F.col("name").alias("__found")).distinct()
    return documents.join(found, row_name() == F.col("__found"), "left_anti")
