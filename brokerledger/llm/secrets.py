"""Secret scan: fixed patterns, and formats learned by grammar inference.

Three patterns find assigned credentials, access keys and long hex strings. Their
values in a bounded sample of documents are the labelled credentials. Each kind's
values are put into a prefix tree with counts; states whose continuations agree
within the Hoeffding bound are merged, which folds the tree into a small
probabilistic automaton of the format. The same is done with ordinary long strings
of the sample. Every long string in every text is then scored: one that a credential
automaton finds much likelier than the automaton of ordinary strings, and about as
likely as its own training values, is reported as ``learned``.

Defined results: a null text has no spans; a learned span never overlaps one that a
pattern found; without labelled values only the patterns report.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Patterns in reporting order, with the group whose length counts and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ), 2, 12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ORDINARY = "ordinary"
LEARNED = "learned"
SAMPLE_ROWS = 20_000  # documents whose strings may teach
VALUES_PER_KIND = 1_000  # strings an automaton is inferred from
LONGEST = 128  # characters of a string that an automaton reads in training
AGREEMENT = 0.05  # chance that two states with equal continuations are kept apart
ALPHABET = 65  # characters a candidate can hold, and the end of the string
MARGIN = 0.7  # bits per character by which a format must beat ordinary strings


def pattern_spans(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of every pattern match, by start and then kind."""
    found = [
        (m.start(), order, m.end(), kind, m[group])
        for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return [(start, end, kind, value) for start, _, end, kind, value in sorted(found)]


@dataclass
class Automaton:
    """States with, for each character, how often it was seen and where it leads; "" ends a string."""

    counts: list[dict[str, int]]
    targets: list[dict[str, int]]
    floor: float = -math.inf  # score of the least likely of nearly all training values

    def bits(self, value: str) -> float:
        """Mean log2 probability per character."""
        state, total = 0, 0.0
        for char in [*value, ""]:
            seen = self.counts[state]
            total += math.log2((seen.get(char, 0) + 0.1) / (sum(seen.values()) + 0.1 * ALPHABET))
            state = self.targets[state].get(char, state)
        return total / (len(value) + 1)


def _agree(counts: list[dict[str, int]], a: int, b: int) -> bool:
    """Whether two states' next characters may come from one distribution (Hoeffding)."""
    n, m = sum(counts[a].values()), sum(counts[b].values())
    if not n or not m:
        return True
    bound = math.sqrt(0.5 * math.log(2 / AGREEMENT)) * (1 / math.sqrt(n) + 1 / math.sqrt(m))
    return all(abs(counts[a].get(c, 0) / n - counts[b].get(c, 0) / m) < bound for c in {*counts[a], *counts[b]})


def infer(values: list[str]) -> Automaton:
    """Merge compatible states of the values' prefix tree into a probabilistic automaton."""
    counts, targets = [defaultdict(int)], [{}]
    for value in values:
        state = 0
        for char in value[:LONGEST]:
            counts[state][char] += 1
            if char not in targets[state]:
                targets[state][char] = len(counts)
                counts.append(defaultdict(int))
                targets.append({})
            state = targets[state][char]
        counts[state][""] += 1

    def alike(a: int, b: int) -> bool:
        """Both states and all that follows them agree."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if not _agree(counts, a, b):
                return False
            pairs += [(targets[a][c], t) for c, t in targets[b].items() if c in targets[a]]
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            for char, n in counts[b].items():
                counts[a][char] += n
            for char, target in targets[b].items():
                if char in targets[a]:
                    pairs.append((targets[a][char], target))
                else:
                    targets[a][char] = target

    kept = [0]
    while True:
        edges = [(s, c, t) for s in kept for c, t in targets[s].items() if t not in kept]
        if not edges:
            break
        source, char, state = max(edges, key=lambda e: counts[e[0]][e[1]])
        for other in kept:
            if alike(other, state):
                targets[source][char] = other
                fold(other, state)
                break
        else:
            kept.append(state)
    number = {state: k for k, state in enumerate(kept)}
    model = Automaton(
        [dict(counts[s]) for s in kept], [{c: number[t] for c, t in targets[s].items()} for s in kept]
    )
    scores = sorted(map(model.bits, values))
    if scores:
        model.floor = scores[len(scores) // 50]
    return model


def _free_candidates(text: str, spans: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """Long strings that no pattern match touches."""
    at = 0
    ends, reach = [], 0
    for start, end, _, _ in spans:
        reach = max(reach, end)
        ends.append((start, reach))
    for match in CANDIDATE.finditer(text):
        while at < len(ends) and ends[at][1] <= match.start():
            at += 1
        if at == len(ends) or ends[at][0] >= match.end():
            yield match


def labelled_values(documents: DataFrame) -> DataFrame:
    """``kind`` and ``value`` of the pattern matches and of ordinary long strings."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                spans = pattern_spans(text)
                rows += [(kind, value) for _, _, kind, value in spans]
                rows += [(ORDINARY, m[0]) for m in _free_candidates(text, spans)]
            yield pd.DataFrame(rows, columns=["kind", "value"])

    return documents.where("text is not null").select("text").mapInPandas(run, "kind string, value string")


def learn_formats(documents: DataFrame) -> dict[str, Automaton]:
    """One automaton for each kind of credential and one for ordinary strings.

    About ``SAMPLE_ROWS`` documents, chosen by a hash of the text, are read whole; of
    each kind's distinct values the ``VALUES_PER_KIND`` with the lowest hash teach.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    values = labelled_values(chosen).distinct().checkpoint()
    models = {}
    for kind in (*PATTERNS, ORDINARY):
        rows = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(VALUES_PER_KIND)
        found = [row["value"] for row in rows.select("value").collect()]
        if found:
            models[kind] = infer(found)
    return models


def text_spans(text: str | None, models: dict[str, Automaton]) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret in a text, by start."""
    spans = pattern_spans(text or "")
    formats = [model for kind, model in models.items() if kind != ORDINARY]
    plain = models.get(ORDINARY)
    found = [(start, end, kind) for start, end, kind, _ in spans]
    for match in _free_candidates(text or "", spans) if formats else ():
        usual = plain.bits(match[0]) if plain else -math.log2(ALPHABET)
        if any((score := model.bits(match[0])) > usual + MARGIN and score >= model.floor - MARGIN for model in formats):
            found.append((match.start(), match.end(), LEARNED))
    return sorted(found, key=lambda s: s[0])


def find_secrets(text: Column | str, models: dict[str, Automaton]) -> Column:
    """Array of (start, end, kind) in code points, end exclusive, for each text."""
    shared = SparkSession.active().sparkContext.broadcast(models)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([
                [{"start": a, "end": b, "kind": kind} for a, b, kind in text_spans(text, shared.value)] for text in texts
            ])

    kind = "array<struct<start:int,end:int,kind:string>>"
    return F.pandas_udf(run, kind).asNondeterministic()(text)
