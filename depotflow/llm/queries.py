"""The corpus operators applied to the tables of a folder; each function takes ``(spark, folder)``.

Folds are fixed by a hash of the document id, so that scores can be judged on documents whose labels were never seen.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm import (
    conversation_trie, decontaminate, embedding_dedup, exact_dedup, language_model, license_scan, ngram_join, quality, source_mix, token_alignment,
    token_counts, toxicity, url_filter,
)
from depotflow.llm.tables import read_corpus_table, stored

#: Sources in code-point order get these weights in turn.
SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text."""
    return exact_dedup.exact_duplicates(read_corpus_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a word-shingle similarity of 0.8 or more."""
    return ngram_join.near_duplicates(read_corpus_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontaminate.benchmark_leaks(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; fold 2 of 4 is held out from training."""
    docs, held_out = read_corpus_table(spark, folder, "documents"), fold(4) == 2
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality.quality_scores(docs, quality.train_quality(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.CUT_SCORE).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document."""
    return license_scan.scan_licenses(read_corpus_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; fold 1 of 5 is held out from training."""
    docs, held_out = read_corpus_table(spark, folder, "documents"), fold(5) == 1
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxicity_model(docs: DataFrame, spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model of a corpus; fold 0 of 5 is held out from training."""
    labels = read_corpus_table(spark, folder, "labels").filter(fold(5) != 0)
    return toxicity.train_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    scores = toxicity.toxicity_scores(docs, toxicity_model(docs, spark, folder))
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL."""
    return url_filter.judge_urls(read_corpus_table(spark, folder, "pages"), url_filter.rule_table(spark, URL_RULES))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_counts.tokens_by_section(read_corpus_table(spark, folder, "documents"), vocabulary)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    mixed = source_mix.mix_sources(read_corpus_table(spark, folder, "documents"), F.array("source"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", F.col("pattern_size").alias("source_size"), "target", "taken", "copies")


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of conversation prefixes, with openings shared among conversations of the same hundred.

    Conversations of a real service start from shared system prompts and templates. Here each one takes up to five
    opening turns from the first conversation of its hundred, by a hash of its id.
    """
    turns = conversation_trie.ordered_turns(read_corpus_table(spark, folder, "conversations"))
    turns = stored(turns, "ordered-turns")
    taken = F.crc32(F.col("conv_id").cast("string")) % 6
    shared = conversation_trie.share_openings(turns, F.col("conv_id") - F.col("conv_id") % 100, taken)
    return conversation_trie.prefix_trie(shared, turns.select("conv_id").distinct())


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(read_corpus_table(spark, folder, "embeddings"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece vocabulary correspond, with both in the folder that TOKENIZER_DIR names."""
    vocabulary = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    return token_alignment.align_tokens(read_corpus_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"),
                                        vocabulary("piece_bpe_32k.model"))
