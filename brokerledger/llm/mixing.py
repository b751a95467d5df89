"""Document rates that bring a corpus to target weights per domain.

A classifier learned from a labelled table gives every document a probability for
each domain, so a document can count towards several. The rates then solve a least
squares problem: choose ``rate >= 0`` for each document so that the expected tokens
of each domain, ``sum(rate * tokens * probability)``, match its target. The fit
starts at rate 1 and takes projected-gradient steps. One step needs only the totals
per domain, which Spark sums over all documents; the rates themselves never leave
the table.

The classifier is multinomial naive Bayes over hashed words. Its weights are one row
per hash bin, so their size is fixed. Evidence counts with the square root of the
document's length, because words in a text depend on each other; probabilities stay
soft where a text is mixed.

Defined results: null and blank texts have no tokens, the domains' overall shares as
probabilities and rate 1; without labelled rows all domains are equally likely; a
domain that no document belongs to can't reach its target and is left out of the fit;
rows with equal ``doc_id`` and text get the same rate.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerledger.llm.rows import row_name

BINS = 1 << 14
ROWS_LABELLED = 20_000  # expected size of the training sample
STEPS = 50
CLOSE = 1e-6  # largest miss of a domain total, as a share of all tokens, at which the fit ends


def word_bins(table: DataFrame, *keep: str) -> DataFrame:
    """One row per word with its hash bin."""
    words = table.select(*keep, F.explode(F.split(F.lower("text"), r"[ \t-\r]+")).alias("word")).where("word <> ''")
    return words.select(*keep, F.pmod(F.xxhash64("word"), F.lit(BINS)).cast("int").alias("bin"))


def domain_weights(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[float]]:
    """Log probabilities per bin (``bin``, one column per domain) and the domains' log shares.

    ``labelled`` has ``doc_id`` and ``domain``. Above ``ROWS_LABELLED`` rows, a hash of
    the id thins it to about that many.
    """
    known = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    share = min(1.0, ROWS_LABELLED / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)
    texts = documents.where(chosen).select("doc_id", "text").join(known.where(chosen).select("doc_id", "domain"), "doc_id")
    texts = texts.select("domain", "text").checkpoint()
    rows = {r["domain"]: r["count"] for r in texts.groupBy("domain").count().collect()}
    counts = word_bins(texts, "domain").groupBy("bin").pivot("domain", domains).count()
    every = documents.sparkSession.range(BINS).select(F.col("id").cast("int").alias("bin"))
    smooth = every.join(counts, "bin", "left").select(
        "bin", *[(F.coalesce(F.col(f"`{d}`"), F.lit(0)) + 0.5).alias(str(k)) for k, d in enumerate(domains)]
    ).checkpoint()
    totals = smooth.agg(*[F.sum(str(k)) for k in range(len(domains))]).first()
    weights = smooth.select("bin", *[F.ln(F.col(str(k)) / totals[k]).alias(f"w{k}") for k in range(len(domains))])
    n = sum(rows.values()) + len(domains)
    return weights, [float(np.log((rows.get(d, 0) + 1) / n)) for d in domains]


def domain_shares(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``name``, ``copies``, ``tokens`` of all copies and the probabilities ``p0``, ``p1`` ... of every document."""
    weights, priors = domain_weights(documents, labelled, domains)
    found = word_bins(documents.select(row_name().alias("name"), "text"), "name")
    evidence = (
        found.join(F.broadcast(weights), "bin")  # BINS rows, whatever the corpus
        .groupBy("name")
        .agg(F.count("*").alias("tokens"), *[F.avg(f"w{k}").alias(f"e{k}") for k in range(len(domains))])
    )
    names = documents.select(row_name().alias("name")).groupBy("name").agg(F.count("*").alias("copies"))
    table = names.join(evidence, "name", "left").withColumn("tokens", F.coalesce("tokens", F.lit(0)))
    length = F.sqrt(F.col("tokens") / F.col("copies"))
    logs = [F.coalesce(F.col(f"e{k}") * length, F.lit(0.0)) + F.lit(p) for k, p in enumerate(priors)]
    kept = ("name", "copies", "tokens")
    table = table.select(*kept, *[x.alias(f"l{k}") for k, x in enumerate(logs)])
    top = F.greatest(*[F.col(f"l{k}") for k in range(len(domains))])
    table = table.select(*kept, *[F.exp(F.col(f"l{k}") - top).alias(f"x{k}") for k in range(len(domains))])
    whole = sum((F.col(f"x{k}") for k in range(1, len(domains))), F.col("x0"))
    return table.select(*kept, *[(F.col(f"x{k}") / whole).alias(f"p{k}") for k in range(len(domains))])


def fit_rates(shares: DataFrame, targets: list[float]) -> Column:
    """The fitted rate as an expression over the columns of ``shares``.

    ``targets`` are shares of all tokens. The gradient of each domain is scaled by the
    domains' overlap, so a few steps do. It is a K x K matrix for K domains.
    """
    size = len(targets)
    probability = [F.col(f"p{k}") for k in range(size)]
    rate = F.lit(1.0)
    for _ in range(STEPS):
        mass = F.col("tokens") * F.lit(1.0)
        totals = [F.sum(mass * F.col("rate") * p) for p in probability]
        overlap = [F.sum(F.when(F.col("rate") > 0, mass * p * q).otherwise(0.0)) for p in probability for q in probability]
        sums = shares.withColumn("rate", rate).agg(F.sum(mass), *totals, *overlap).first()
        if not sums[0]:
            break
        values = np.array(sums[1:], float) / sums[0]
        miss = np.array(targets) - values[:size]
        matrix = values[size:].reshape(size, size)
        miss[np.diag(matrix) <= 0] = 0
        if np.abs(miss).max() < CLOSE:
            break
        step = np.linalg.lstsq(matrix, miss, rcond=1e-9)[0]
        rate = F.greatest(F.lit(0.0), sum((p * float(s) for p, s in zip(probability, step)), rate))
    return rate


def document_rates(documents: DataFrame, labelled: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """The documents with ``tokens``, ``domains`` (a map of probabilities) and ``rate``.

    ``weights`` gives the wanted share of tokens per domain; they are scaled to sum to
    one, and the corpus keeps its total. Columns with these names are replaced.
    """
    domains = sorted(weights)
    targets = [weights[d] / sum(weights.values()) for d in domains]
    shares = domain_shares(documents, labelled, domains).checkpoint()
    rate = fit_rates(shares, targets)
    as_map = F.create_map(*[x for k, d in enumerate(domains) for x in (F.lit(d), F.col(f"p{k}"))])
    own = (F.col("tokens") / F.col("copies")).cast("long")
    found = shares.select(F.col("name").alias("__name"), own.alias("__tokens"), as_map.alias("__domains"), rate.alias("__rate"))
    return documents.join(found, row_name() == F.col("__name")).select(
        *documents.drop("tokens", "domains", "rate").columns,
        F.col("__tokens").alias("tokens"),
        F.col("__domains").alias("domains"),
        F.col("__rate").alias("rate"),
    )
