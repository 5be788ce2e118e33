"""A corpus pipeline: filter, deduplicate, decontaminate and mix documents.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps; ``folder`` holds the other corpus
tables (``labels``, ``benchmark``). ``run`` writes each stage's result as Parquet and reads it for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import decontaminate, exact_dedup, ngram_join, queries, source_mix, toxicity
from depotflow.llm.tables import read_corpus_table, stored, with_row_keys


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, spark, folder))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text, the one with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, read_corpus_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights: documents the mix takes, with how often in a last column, ``copies``.

    If the documents have such a column themselves, the last one is ``copies_taken``.
    """
    name = "copies" if "copies" not in docs.columns else "copies_taken"
    rows = with_row_keys(docs)
    mixed = source_mix.mix_rows(rows.select("row", "doc.doc_id", "doc.text", "doc.source"), F.array("source"), queries.SOURCE_WEIGHTS, F.col("row"))
    taken = mixed.filter("copies > 0").select("row", F.col("copies").alias("times"))
    return rows.join(taken, "row").select("doc.*", F.col("times").alias(name))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_duplicates),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
