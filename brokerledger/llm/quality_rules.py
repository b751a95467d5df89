"""Quality rules by how far a text's make-up strays from its language's.

Every text is reduced to two histograms: how its characters fall into classes, and
how often the commonest words of each language occur in it. The reference of a
language is the sum of these histograms over all documents labelled with it. A text
passes if some language's reference lies within the allowed Jensen-Shannon distance,
for characters and for common words. Few words stray further by chance alone, so the
allowed distance of common words widens in short texts. Counts of words, marks and
repeats come with each verdict, and two of them reject a text outright.

All of it is built from Spark's own functions: no text passes through Python.

Defined results: a null text has no words and fails; texts under ``LEAST_WORDS`` words
fail; without labelled documents only the counts decide; equal rows get equal results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words inside repeated runs of three
CHARACTER_LIMIT = 0.3  # Jensen-Shannon distances, between 0 and 1
WORD_LIMIT = 0.2  # for texts of LONG_TEXT words or more
LONG_TEXT = 200
NOISE_ALLOWED = 1.5  # times the expected sampling noise that a shorter text has on top
PLACE_BITS = 28  # of a word's place in its text, packed below its hash

# The six commonest words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is",
    "der", "die", "und", "den", "von", "zu",
    "de", "la", "le", "et", "les", "des",
    "que", "el", "en", "y", "los", "se",
)


def covered_words(places: str) -> Column:
    """Number of words covered by the runs of three whose starts are in the sorted array ``places``."""
    covered = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)


def text_counts(documents: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns with each text's counts and its histograms ``characters`` and ``common``."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    split = documents.select(
        *keep,
        text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")).alias("words"),
    )

    # A run of three words is a hash with its place in the low bits: sorted, runs with equal high bits are neighbours.
    def packed(i: Column) -> Column:
        run = F.xxhash64(*[F.get("words", i + k) for k in range(3)])
        return F.shiftleft(F.shiftright(run, PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long"))

    last = F.size("words") - 3
    runs = F.when(last >= 0, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), packed)))
    sorted_runs = split.withColumn("runs", F.coalesce(runs, F.array().cast("array<bigint>")))

    def beside(runs: str, same) -> Column:
        """The runs that are the same as the one before or after them."""
        at = lambda i: F.get(runs, i)
        equal = lambda run, other: F.coalesce(same(run, other), F.lit(False))
        return F.filter(runs, lambda run, i: equal(run, at(i + 1)) | ((i > 0) & equal(run, at(F.greatest(i - 1, F.lit(0))))))

    # Different runs can share the high bits and stand between equal ones, so what is left is sorted by the whole hash.
    def placed(run: Column) -> Column:
        place = run.bitwiseAND((1 << PLACE_BITS) - 1).cast("int")
        return F.struct(F.xxhash64(*[F.get("words", place + k) for k in range(3)]).alias("hash"), place.alias("place"))

    def same_words(run: Column, other: Column) -> Column:
        equal = run["hash"] == other["hash"]
        for k in range(3):  # the words themselves decide
            equal = equal & (F.get("words", run["place"] + k) == F.get("words", other["place"] + k))
        return equal

    alike = beside("runs", lambda run, other: F.shiftright(run, PLACE_BITS) == F.shiftright(other, PLACE_BITS))
    likely = sorted_runs.withColumn("runs", alike).withColumn("runs", F.sort_array(F.transform("runs", placed)))
    found = likely.withColumn("places", F.sort_array(F.transform(beside("runs", same_words), lambda run: run["place"])))

    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    count = lambda pattern: F.length(F.regexp_replace("text", F.lit(f"[^{pattern}]+"), F.lit("")))
    counted = found.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", F.lit(r"[ \t-\r]+"), F.lit(""))).cast("long").alias("word_chars"),
        count(SYMBOLS).cast("long").alias("n_symbols"),
        count(r"\p{Lu}").alias("n_capitals"),
        count(r"0-9").alias("n_digits"),
        count(r".,;:!?").alias("n_stops"),
        lines.alias("lines"),
        covered_words("places").alias("n_repeat_words"),
        F.filter("words", lambda w: w.isin(*COMMON_WORDS)).alias("frequent"),
    )
    times = lambda word: F.size(F.filter("frequent", lambda w: w == word)).cast("double")
    marks = [F.col(c).cast("double") for c in ("n_symbols", "n_capitals", "n_digits", "n_stops")]
    return counted.select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.array(*marks, F.greatest(F.lit(0.0), F.col("word_chars") - sum(marks))).alias("characters"),
        F.array(
            *[times(word) for word in COMMON_WORDS],
            (F.col("n_words") - F.size("frequent")).cast("double"),
        ).alias("common"),
    )


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and a reference that sums to one."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)

    def part(count: Column, q: Column) -> Column:
        p = count / F.greatest(total, F.lit(1.0))
        bits = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return (bits(p) + bits(q)) / 2

    parts = F.zip_with(counts, reference, part)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)))


def sampling_noise(reference: Column, words: Column) -> Column:
    """Expected squared distance from the reference of so many words drawn from it."""
    part = lambda q: F.least(q / 2, (1 - q) / (8 * math.log(2) * words))  # q / 2 if the word is not drawn at all
    return F.aggregate(reference, F.lit(0.0), lambda total, q: total + part(q))


def word_limit(reference: Column, words: Column) -> Column:
    """Allowed distance of common words in a text of so many words."""
    extra = sampling_noise(reference, F.greatest(words, F.lit(1))) - sampling_noise(reference, F.lit(LONG_TEXT))
    return F.when(words < LONG_TEXT, F.sqrt(WORD_LIMIT**2 + NOISE_ALLOWED * extra)).otherwise(WORD_LIMIT)


def language_references(counts: DataFrame) -> list[tuple[Column, Column]]:
    """Character and common-word shares of each value of ``lang`` over all its documents."""
    sizes = {"characters": 5, "common": len(COMMON_WORDS) + 1}
    sums = counts.where("lang is not null").groupBy("lang").agg(
        *[F.array(*[F.sum(F.col(name)[k]) for k in range(n)]).alias(name) for name, n in sizes.items()]
    )
    shares = lambda values: F.array(*[F.lit(v / max(sum(values), 1.0)) for v in values])
    return [(shares(row["characters"]), shares(row["common"])) for row in sums.orderBy("lang").collect()]


def judge(documents: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``character_distance``, ``word_distance``, ``base_failed`` and ``kept`` of each document.

    The distances are those to the language nearest by characters and by common words.
    """
    counts = text_counts(documents, "doc_id", "lang").checkpoint()
    references = language_references(counts)
    characters = [distance(F.col("characters"), r[0]) for r in references]
    common = [
        F.struct(distance(F.col("common"), r[1]).alias("distance"), word_limit(r[1], F.col("n_words")).alias("limit"))
        for r in references
    ]
    farthest = F.struct(F.lit(1.0).alias("distance"), F.lit(WORD_LIMIT).alias("limit"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    usual = (F.col("character_distance") <= CHARACTER_LIMIT) & (F.col("nearest.distance") <= F.col("nearest.limit"))
    return (
        counts.withColumn("character_distance", F.array_min(F.array(*characters, F.lit(1.0))))
        .withColumn("nearest", F.array_min(F.array(*common, farthest)))
        .withColumn("word_distance", F.col("nearest.distance"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (usual if references else F.lit(True)))
        .drop("lang", "characters", "common", "nearest")
    )
