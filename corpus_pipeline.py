"""The corpus pipeline: from raw documents to a weighted training mix.

Each stage is a function of (spark, docs, tables) that works on all that the stage
before it kept. ``run`` writes every stage's result as Parquet to the shared folder in
``spark.checkpoint.dir`` and reads it again, so a lost executor costs at most the stage
it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerledger.llm import decontaminate, language, line_chunks, mixing, queries, simhash
from brokerledger.sources.store import new_run_dir
from brokerledger.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents written in a language; texts that are null or have no letter go."""
    found = docs.withColumn("__language", language.identify(language.train(docs), "text"))
    return found.where(F.col("__language.lang") != language.UNKNOWN).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents less the passages that an earlier one holds; those with nothing of their own go."""
    left = line_chunks.remove_repeated_chunks(docs)
    own = (F.col("removed_chunks") == 0) | F.col("text").rlike(r"\S")
    return left.where(own).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``."""
    return simhash.keep_one(docs, words_each=3, max_bits=2)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables, "benchmark"))


def weighted_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with the ``rate`` at which a trainer reads each; those at rate zero go."""
    labelled = queries.labelled_domains(read_table(spark, tables, "labels"))
    rates = mixing.document_rates(docs, labelled, queries.DOMAIN_WEIGHTS)
    return rates.where("rate > 0").select(*docs.drop("rate").columns, "rate")


STAGES = [
    ("language", known_language),
    ("line dedup", new_lines),
    ("near duplicates", one_of_each),
    ("decontamination", unseen_by_benchmarks),
    ("mixing", weighted_mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = read_table(spark, tables, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
