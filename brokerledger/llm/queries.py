"""Named corpus queries: each takes a session and a tables folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.llm import (
    byte_bpe,
    chat,
    decontaminate,
    html_text,
    language,
    line_chunks,
    mixing,
    quality_model,
    quality_rules,
    resampling,
    secrets,
    simhash,
    source_audit,
)
from brokerledger.sources.tables import read_table


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; one third of the documents is held out of training."""
    documents = read_table(spark, tables, "documents", ["doc_id", "text", "lang"])
    model = language.train(documents.where("doc_id is not null").where(~held_out(3, 1)))
    found = documents.select("doc_id", held_out(3, 1).alias("held_out"), language.identify(model, "text").alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest document reachable over near-equal fingerprints."""
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    return simhash.near_duplicates(documents, words_each=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of every conversation's turns and trainable text, read back from its formatted examples."""
    examples = chat.format_examples(conversations).select(
        "conv_id",
        F.struct("example_no", chat.unescape(F.col("reply")).alias("reply")).alias("trained"),
        F.length(chat.example_text(F.col("context"), F.col("reply"))).cast("long").alias("chars"),
        F.when(F.col("is_last"), chat.example_text(F.col("context"), F.col("reply"))).alias("whole"),
    )
    back = examples.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("trained")).alias("trained"),
        F.sum("chars").alias("formatted_chars"),
        F.max("whole").alias("whole"),
    )
    read = back.select(
        "conv_id", "formatted_chars", chat.read_turns(F.col("whole")).alias("turns"),
        F.array_join("trained.reply", "").alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of several lines that an earlier document holds."""
    return line_chunks.remove_repeated_chunks(read_table(spark, tables, "documents"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each document and benchmark item whose text it holds, exactly or edited, with the alignment score."""
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    found = decontaminate.find_items(documents, read_table(spark, tables, "benchmark"))
    return found.select(F.col("name.id").alias("doc_id"), "item_id", "score")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Visible text of every web page."""
    pages = read_table(spark, tables, "pages", ["page_id", "html"])
    return pages.select("page_id", html_text.extract_text("html").alias("text"))


# Wanted share of tokens in the training mix, by the quality that the labels table gives a document.
DOMAIN_WEIGHTS = {"good": 0.95, "poor": 0.05}


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` from the quality labels."""
    domain = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Reading rate of every document that brings the corpus to the wanted share of each domain."""
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    labelled = labelled_domains(read_table(spark, tables, "labels"))
    return mixing.document_rates(documents, labelled, DOMAIN_WEIGHTS).drop("text")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    models = secrets.learn_formats(documents)
    found = documents.select("doc_id", secrets.find_secrets("text", models).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS],
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != secrets.LEARNED)), 256).alias("base_sha256"),
        listed("found").alias("spans"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; one fifth of the documents is held out of training."""
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables, "labels", ["doc_id", "quality"]).where(~held_out(5, 0))
    model = quality_model.train(documents, labels)
    scored = documents.select("doc_id", held_out(5, 0).alias("held_out"), quality_model.quality(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, tables, "documents", ["doc_id", "text", "lang"]))


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Divergence between the sources of each language, and the terms that set each source apart."""
    return source_audit.audit_sources(read_table(spark, tables, "documents", ["doc_id", "text", "lang", "source"]))


RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to.

    The folder of the rank file comes from the environment variable ``TOKENIZER_DIR``.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    tokens = documents.select("doc_id", byte_bpe.round_trip("text", ranks).alias("t"))
    return tokens.select(
        "doc_id",
        (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("t.text").cast("binary"), 256).alias("decoded_sha256"),
    )


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Weight and score of every document's likeness to the benchmark texts, with the rank of those drawn."""
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    return resampling.resample(documents, read_table(spark, tables, "benchmark", ["text"]))
