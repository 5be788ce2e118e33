"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np

import corpus_pipeline
from depotflow.llm import exact_dedup, ngram_join
from depotflow.llm.components import connected_components
from tests.llm.conftest import DOCS, prose

SPACE = "[\x20\x09-\x0D]+"


def shingles(text):
    words = [w for w in re.split(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in sets.items():
        for j, y in sets.items():
            if i < j and x and y and 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(x), top(i)) for i, x in sets.items()}


def test_exact_groups(spark, corpus, empty):
    groups = defaultdict(list)
    for r in corpus.collect():
        groups[re.sub(SPACE, " ", r.text or "")].append(r.doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(corpus.repartition(5)).collect()} == want
    kept = exact_dedup.drop_exact_duplicates(corpus)
    assert kept.columns == corpus.columns and {r.doc_id for r in kept.collect()} == {min(ids) for ids in groups.values()}
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_text_without_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()), key=repr)
    assert got == [(4, 4, 3, True), (4, 4, 3, True), (None, 4, 3, False), (None, None, 1, True)]


def test_one_row_of_each_text_reaches_the_mix(spark):
    """Made-up rows: a table taken in twice, texts without ids, and an id that names two texts."""
    texts = [(i, prose(i, 20), "s0") for i in range(1, 5)]
    rows = texts + texts + [(None, prose(9, 20), "s0")] * 2 + [(None, texts[0][1], "s0"), (4, prose(8, 20), "s0"), (2, prose(8, 20), "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = sorted([*texts, (None, prose(9, 20), "s0"), (2, prose(8, 20), "s0")], key=repr)
    once = exact_dedup.drop_exact_duplicates(docs)
    near = ngram_join.drop_near_duplicates(once)
    mixed = corpus_pipeline.mix_sources(spark, near, "")
    for kept in (once, near, mixed.select(*docs.columns)):
        assert sorted(map(tuple, kept.collect()), key=repr) == want
    assert {r.copies for r in mixed.collect()} == {1}


def test_near_components(spark, corpus, empty):
    want = components({r.doc_id: r.text for r in corpus.collect()})
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(corpus).collect()} == want
    kept = ngram_join.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns and {r.doc_id for r in kept.collect()} == {top for _, top in want.values()}
    assert ngram_join.near_duplicates(empty).count() == 0


def test_pairs_at_the_threshold(spark):
    """Pairs whose similarity is just at or below 0.8, of many sizes."""
    rows, i = [], 0
    for size in (9, 10, 14, 23, 40, 77, 150, 401):
        words = prose(size, size + 4).split()
        for cut in (size // 5 - 1, size // 5, size // 5 + 1):
            rows += [(i, " ".join(words + [f"pair{i}"]), None, None, None), (i + 1, " ".join(words[max(0, cut):] + [f"pair{i}"]), None, None, None)]
            i += 2
    want = components({r[0]: r[1] for r in rows})
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(5)
    for size in [*range(1, 70), 127, 128, 129, 255, 256, 600, 1023, 1024]:
        for _ in range(20):
            whole = np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
            part = np.sort(draw.permutation(whole)[:-(-len(whole) * 4 // 5)])
            assert set(ngram_join.signatures(whole).tolist()) & set(ngram_join.signatures(part).tolist())


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}
