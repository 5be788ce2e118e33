"""Benchmark leaks, licenses, URLs and section tokens."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from depotflow.llm import decontaminate, license_scan, queries, token_counts, url_filter
from depotflow.llm.words import blocks
from tests.llm.conftest import DOCS, prose


def test_leaks_with_edits(spark, corpus, empty):
    item = prose(5000, 30)
    edited = item[:40] + "#" + item[41:90] + item[92:]  # one character changed, two left out
    broken = " ".join(item.split()[::-1])
    before = prose(1, 50)
    docs = corpus.unionByName(spark.createDataFrame([
        (900, f"{before} {item.upper()}  {before}", None, None, None), (901, before + "\n" + edited, None, None, None),
        (902, broken, None, None, None), (903, item[:len(item) // 2], None, None, None), (904, item.replace(" ", " \n "), None, None, None)], DOCS))
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (4, prose(6000, 40))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontaminate.benchmark_leaks(docs, items).collect()}
    assert got == {(900, 1): 0, (901, 1): 3, (904, 1): 0}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).select("doc_id").collect()} >= {902, 903, 300, 305}
    assert decontaminate.benchmark_leaks(empty, items).count() == decontaminate.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_leaks_among_many_short_texts_and_items():
    texts = [prose(i, 12) for i in range(3000)]
    index = decontaminate.ItemIndex(list(enumerate(texts)))
    block, = blocks(pa.array(texts))
    assert sorted(index.search(block)) == [(i, i, 0) for i in range(3000)]


def test_licenses(spark, corpus):
    docs = corpus.limit(0).unionByName(spark.createDataFrame([
        (1, "Free, under the MIT-License! Also under the mit license.", None, None, None),
        (2, "Licensed under the Apach License, Version 2", None, None, None), (3, None, None, None, None),
        (4, "summit license cc by ncx", None, None, None), (5, "CC BY-NC 4.0", None, None, None)], DOCS))
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in license_scan.scan_licenses(docs).collect()}
    assert got == {1: (10, 2, 1, 6, "mit", "mit"), 2: (7, 0, None, None, "", "apache-2"), 3: (0, 0, None, None, "", ""),
                   4: (5, 0, None, None, "", ""), 5: (5, 1, 0, 0, "cc-by-nc", "cc-by-nc")}


def test_urls(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("b.com", "/", "block")]
    urls = ["http://A.org/x?q", "https://w.a.org/x/y#z", "http://a.org", "http://a.org?/x", "x://ba.org/x", "http://b.com/x", None, "b.com/", "http://b.com:80/"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls + urls[:1])], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, url_filter.rule_table(spark, rules)).collect()}
    assert got == {0: ("a.org", "/x", "a.org/x", "block"), 1: ("w.a.org", "/x/y", "a.org/x/y", "allow"), 2: ("a.org", "", None, "allow"),
                   3: ("a.org", "", None, "allow"), 4: ("ba.org", "/x", "org/", "allow"), 5: ("b.com", "/x", "b.com/", "block"),
                   6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("b.com:80", "/", None, "allow"), 9: ("a.org", "/x", "a.org/x", "block")}


def test_verdicts_on_pages(spark, tmp_path):
    wanted = {"http://example.org/en/2": ("org/", "allow"), "http://example.org/es/1": ("example.org/es/", "block"),
              "http://www.example.org/en/12": ("example.org/en/1", "block"), "http://a.com/fr/": ("com/fr/", "allow"),
              "http://a.com/de/x": ("com/de/", "block"), "http://a.com/en/1": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(wanted)), "page_id long, url string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: (r.rule, r.verdict) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == dict(enumerate(wanted.values()))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary")
def test_section_tokens(spark, corpus):
    got = token_counts.tokens_by_section(corpus, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    totals = got.groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max("doc_tokens").alias("all"), F.sum("n_chars").alias("chars")).collect()
    size = {r.doc_id: len(r.text or "") for r in corpus.collect()}
    assert {r.doc_id: r.chars for r in totals} == size and all(r.n == r["all"] for r in totals)
    assert token_counts.attribute(token_counts.np.array([2, 3, 1]), token_counts.np.array([0, 3])).tolist() == [2, 1]
