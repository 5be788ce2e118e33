"""Classifiers, the language model and the source mix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotflow.llm import language_model, quality, source_mix, toxicity
from tests.llm.conftest import DOCS, prose


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: half of those with label 1 hold a made-up insult, the others name a group and have no such word."""
    rows = []
    for i in range(400):
        words = prose(i, 40).split()
        bad = i % 4 == 0
        if bad:
            words[i % 40] = "zorgface" if i % 8 else "muslims"
        rows.append((i, " ".join(words), None, None, int(bad)))
    return spark.createDataFrame(rows, DOCS)


def test_toxicity_and_neutral_mentions(spark, labelled, empty):
    labels = labelled.filter("doc_id % 5 <> 0").select("doc_id", F.col("kept").alias("label"))
    model = toxicity.train_toxicity(labelled, labels)
    got = toxicity.toxicity_scores(labelled, model).filter("doc_id % 5 = 0 AND doc_id % 8 <> 0").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in got)
    neutral = spark.createDataFrame([(1, "muslims " + prose(9, 20), None, None, None), (2, prose(9, 20), None, None, None), (3, None, None, None, None)], DOCS)
    plain = toxicity.train_toxicity(labelled, labels, penalty=0.0)
    score = lambda m: {r.doc_id: r.score for r in toxicity.toxicity_scores(neutral, m).collect()}
    assert score(model)[1] - score(model)[2] < 0.5 * (score(plain)[1] - score(plain)[2])
    assert toxicity.toxicity_scores(empty, model).count() == 0
    assert toxicity.swapped("Muslims and men") == "christians and women"


def test_quality_learns_from_every_labelled_text(spark):
    """Bad texts, made up for this test, come last in the order of hashed ids, behind 20,500 good ones."""
    ids = spark.range(20_700).orderBy(F.xxhash64("id"), "id").collect()
    rows = [(r.id, f"A calm line about item {r.id} of the list." if k < 20_500 else f"@@## {r.id} !!!! $$$$", int(k < 20_500)) for k, r in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train_quality(docs, docs.select("doc_id", "label"))
    wrong = quality.quality_scores(docs, model).join(docs, "doc_id").filter((F.col("score") >= quality.CUT_SCORE).cast("int") != F.col("label"))
    assert wrong.count() == 0


def test_quality_orders_texts(spark, empty):
    rows = [(i, prose(i, 60) if i % 3 else prose(i, 60).upper().replace(" ", "!! "), None, None, int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows + [(999, None, None, None, None)], DOCS)
    model = quality.train_quality(docs, docs.filter("doc_id < 200").select("doc_id", F.col("kept").alias("label")))
    got = quality.quality_scores(docs, model).join(docs.select("doc_id", "kept"), "doc_id").collect()
    assert len(got) == 301 and all((r.score >= 0.7) == r.kept for r in got if r.doc_id < 300)
    assert quality.quality_scores(empty, model).count() == 0


def test_language_model_predicts_and_sums_to_one(spark, corpus, empty):
    model = language_model.train_language_model(corpus.filter("doc_id % 2 = 0"))
    got = language_model.score_texts(corpus, model).collect()
    assert len(got) == corpus.count() and all(r.score < 0 for r in got)
    assert {r.doc_id: r.n_tokens for r in got if r.doc_id >= 300} == {300: 1, 301: 1, 302: 1, 303: 2, 304: 2, 305: 60_001, 306: 5}
    copies = [r for r in got if 100 <= r.doc_id < 140 and r.doc_id % 2]
    assert sum(r.score for r in copies) > sum(r.base_score for r in copies)
    words = model.words.collect()
    base = sum(w.base for w in words) + float(model.totals.root(np.zeros(1), np.zeros(1))[0])
    assert base == pytest.approx(1, abs=0.05)
    assert language_model.score_texts(empty, model).count() == 0
    assert all(r.n_known == 0 for r in language_model.score_texts(corpus, language_model.train_language_model(empty)).collect())


def test_language_model_learns_the_order_of_long_words(spark):
    """Made-up texts in which each long word always has the same one after it."""
    cycle = [f"longword{i:02}" for i in range(40)]
    texts = [" ".join(cycle[(i + k) % 40] for k in range(30)) for i in range(40)]
    model = language_model.train_language_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    ordered = cycle[:20]
    asked = [(1, " ".join(ordered)), (2, " ".join([ordered[0], *ordered[-2:0:-1], ordered[-1]]))]
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert got[1].base_score == pytest.approx(got[2].base_score) and got[1].score > got[2].score + 10
    assert model.pairs.count() == 120  # 40 starts, 40 ends and 40 steps of the cycle


def test_mix_meets_targets(spark, corpus, empty):
    got = source_mix.mix_sources(corpus, F.array("source"), [5, 2, 1]).collect()
    assert got and sorted(r.doc_id for r in got) == sorted(r.doc_id for r in corpus.collect())
    by_target = {}
    for r in got:
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
        by_target.setdefault((r.pattern_size, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 0.02 * target + 10 for (size, target), taken in by_target.items() if size < 50_000)
    again = source_mix.mix_sources(corpus.repartition(7), F.array("source"), [5, 2, 1]).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    assert source_mix.mix_sources(empty, F.array("source"), [1]).count() == 0


def test_quotas_and_overlapping_sources(spark):
    def quotas(sizes, weights):
        table = spark.createDataFrame([(f"s{k:05}", size) for k, size in enumerate(sizes)], "source string, size long")
        return [r.target for r in source_mix.source_targets(table, weights).orderBy("place").collect()]

    assert quotas([10, 10, 80], [1, 1, 0.0]) == [30.0, 30.0, 0.0]
    assert quotas([100, 100], [3, 1]) == [150.0, 50.0]
    # The shared pattern serves the second source, so that nothing is repeated.
    assert source_mix.route([100, 100], [[0], [0, 1]], [100, 100]) == [100, 100]
    assert source_mix.route([100, 50], [[0], [0, 1]], [200, 100]) == [200, 100]


def test_mix_of_documents_in_several_sources(spark):
    """Made-up texts of ten words: 40 in a, 40 in a and b, 20 in c, and some in no source."""
    owners = [["a"]] * 40 + [["a", "b"]] * 40 + [["c"]] * 20 + [[], None]
    docs = spark.createDataFrame([(k, "w " * 10, own) for k, own in enumerate(owners)], "doc_id long, text string, own array<string>")
    got = source_mix.mix_sources(docs, F.col("own"), [1]).collect()
    taken = lambda docs: sum(r.taken for r in got if r.doc_id in docs)
    # The three sources count 800, 400 and 200 words, and each is to get a third of them all.
    assert abs(taken(range(80)) - 2 * 1400 / 3) < 10 and abs(taken(range(80, 100)) - 1400 / 3) < 10 and taken([100, 101]) == 0


def test_long_texts_and_many_sources_keep_the_mix_on_target(spark):
    """Made-up sizes: picks come near the target for every seed, though one text holds a sixth of its source."""
    import numpy as np

    for seed in range(20):
        draw = np.random.default_rng(seed)
        sizes = np.append(draw.integers(200, 600, 6_000), 600_000)
        classes, steps = np.log2(sizes).astype(int), draw.integers(0, source_mix.STEPS, len(sizes))
        order = np.lexsort((steps, -classes))
        last = dict(source_mix.last_steps(classes[order], steps[order], sizes[order], 1_500_000))
        taken = sum(size for size, own, step in zip(sizes.tolist(), classes.tolist(), steps.tolist()) if step <= last[own])
        assert abs(taken - 1_500_000) < 15_000
    many = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.col("id").cast("string").alias("source"))
    got = source_mix.mix_sources(many, F.array("source"), [2, 1]).agg(F.sum("taken"), F.count("*")).first()
    assert got[1] == 50_000 and abs(got[0] - 150_000) <= 50_000
