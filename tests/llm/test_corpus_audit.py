"""Source audit, tokens and importance resampling against plain versions, on small made-up rows; odd web pages."""

import base64
import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from brokerledger.llm import byte_bpe, html_text, queries, resampling, source_audit

DOCS = "doc_id long, text string, lang string, source string, rank long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "River river, stone-wall stone 7th (window) Ärger ärger naïve 日本 don't x=y E5 end.  joined up \x1c".split(" ")


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source); the clashing column ``rank`` must not matter."""
    return spark.createDataFrame([(*r, 5) for r in rows], DOCS)


def some_rows(seed, count):
    pick = random.Random(seed)
    rows = [
        (i, " ".join(pick.choices(WORDS, k=pick.randrange(40))), pick.choice(["en", "de", None]), pick.choice(["a", "b", "ç", None]))
        for i in range(count)
    ]
    odd = [(900, None, "en", "a"), (901, "", "fr", "only"), (902, " \n\t ", "en", "empty"), (None, "River stone", "de", "a")]
    return rows + odd + rows[:3] + [(903, "stone " * 3000, "en", "a"), (904, "x" * 50000, "en", "b")]


# Source audit


def plain_audit(rows, least=3, top=200):
    counts, holders = defaultdict(Counter), defaultdict(lambda: defaultdict(set))
    for doc_id, text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        for term in terms:
            holders[lang or ""][term].add(doc_id)
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, docs in holders[lang].items() if len(docs) >= least]
        sources = [s for held, s in counts if held == lang]

        def shares(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 1) // (total + len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // q
        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(apart(own[s][t], own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(own[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_audit_equals_a_plain_reading_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "PIECE", 500)
    rows = some_rows(1, 150)
    got = source_audit.audit_sources(documents(spark, rows), top_terms=3)
    assert {tuple(r) for r in got.collect()} == plain_audit(rows, top=3)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]


def test_audit_merges_counts_that_arrive_in_many_batches():
    def batch(lang, word, sources, counts, docs):
        columns = {"lang": pa.array([lang], pa.int32()), "word": pa.array([word], pa.binary()), "sources": pa.array([sources], pa.list_(pa.int32()))}
        return pa.RecordBatch.from_pydict(columns | {"counts": [counts], "docs": [docs]})

    parts = [batch(0, b"a", [0], [1], [1]), batch(0, b"a", [1], [2], [1, 2]), batch(0, b"a", [0], [4], [9]), batch(0, b"b", [0], [1], [1, 2])]
    found = [r for b in source_audit.kept_terms(iter(parts), 3) for r in b.to_pylist()]
    assert found == [{"lang": 0, "word": b"a", "sources": [0, 1], "counts": [5, 2], "docs": [1, 2, 9]}]


def test_shares_are_exact_beyond_what_a_product_can_hold():
    count, total = np.array([1, 7 * 10**15, 10**17]), np.array([3, 9 * 10**16 + 1, 10**17])
    assert source_audit.share(count, total).tolist() == [1 + 10**9 * c // t for c, t in zip(count.tolist(), total.tolist())]


def test_audit_of_nothing_is_empty(spark):
    assert source_audit.audit_sources(documents(spark, [])).collect() == []


# Tokens


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=table, special_tokens={})


def test_tokens_equal_those_of_the_library(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "PIECE", 50)
    monkeypatch.setattr(byte_bpe, "KNOWN", 2000)
    monkeypatch.setattr(byte_bpe, "PIECES", 100)
    machine, pick = byte_bpe.Transducer({t: r for t, r in library._mergeable_ranks.items()}), random.Random(3)
    signs = ["a", "b", "e", "th", "in", "ing", " ", "  ", "\n", " ", "é", "ß", "日本", "語", "1", "23", "'s", "...", "==", "🙂", "\x00", "E"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(1, 120))) for _ in range(1500)]
    texts += ["", "a" * 20000, " " * 3000 + "x", "ab" * 5000, "<|endoftext|>", "\n" * 99]
    for text in texts:
        ids = machine.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert machine.decode(ids) == text


def test_encoded_column_decodes_to_the_same_texts(spark, ranks, library):
    rows = some_rows(2, 40)
    both = documents(spark, rows).select("text", byte_bpe.encode("text", ranks).alias("ids"))
    for text, ids, back, whole in both.select("*", byte_bpe.decode("ids", ranks), byte_bpe.round_trip("text", ranks)).collect():
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert back == (text or "") and whole == (ids, back)


def test_bytes_that_are_no_text_decode_to_replacement_characters(ranks):
    machine = byte_bpe.transducer(ranks)
    assert machine.decode(np.array([machine.ranks[b"\xe6"], machine.ranks[b"a"]], "<u4")) == "�a"


# Importance resampling


def plain_resampling(rows, target, longest, buckets=10_000, percent=10, least=20):
    def read(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    texts, corpus, wanted = [read(r[1]) for r in rows], Counter(), Counter()
    for _, found in texts:
        corpus.update(found)
    for text in target:
        wanted.update(read(text)[1])
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets))))
    out = []
    for (doc_id, *_), (words, found) in zip(rows, texts):
        weight, score = sum(map(gain, found)) // max(1, len(found)), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None, words])
    able = sorted((r for r in out if r[5] >= least and r[3] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100]):
        row[4] = rank + 1
    return Counter(tuple(r[:5]) for r in out)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_reading(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "PIECE", 300)
    rows, target = some_rows(5, 200), ["River stone window", None, "", "7th end"]
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(documents(spark, rows), wanted, longest=longest)
    assert Counter(map(tuple, got.collect())) == plain_resampling(rows, target, longest)


def test_checksums_of_all_lengths_and_of_cut_arrays():
    values = [b"", b"a", b"bb", b"a", "ß日本".encode(), b"z" * 1000, b"cc"]
    assert resampling.crc32_all(pa.array(values, pa.binary())).tolist() == [zlib.crc32(v) for v in values]
    assert resampling.crc32_all(pa.array(values, pa.binary()).slice(2, 3)).tolist() == [zlib.crc32(v) for v in values[2:5]]


def test_resampling_of_nothing_is_empty(spark):
    empty = documents(spark, [])
    assert resampling.resample(empty, empty).collect() == []


# Pages


def test_text_in_a_table_outside_its_cells_stands_before_the_table(spark):
    pages = [
        "<p>a<table>stray<tr><td>cell", "<table><tr><td>one<td>two</tr>loose <tbody>more<tr>row text<th>head</table>after",
        "<table hidden>gone<tr><td>gone</table>",
    ]
    frame = spark.createDataFrame([(i, page) for i, page in enumerate(pages)], "n int, html string")
    got = [r.text for r in frame.select("n", html_text.extract_text("html").alias("text")).orderBy("n").collect()]
    assert [" ".join(text.split()) for text in got] == ["a stray cell", "loose more row text one two head after", ""]
    assert "stray\ncell" in got[0]


def test_time_grows_with_the_length_of_a_nested_page_only():
    def seconds(count):
        builder, start = html_text.TreeBuilder(), time.process_time()
        builder.feed("<div><span>" * count + "<p>x</p></b>" * count)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40000) < 5
