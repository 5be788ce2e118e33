"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over words and word beginnings is trained on labelled texts. Each training text that names an identity
group is also read with the group swapped for another of its kind, and the loss grows with the square of the change in
score. So the model can't lean on the mention of a group, and neutral texts about one aren't rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tables import id_and_text, rows_kept, stored
from depotflow.llm.training import descend, labelled_texts, sigmoid
from depotflow.llm.words import NON_ALNUM, Block, WordHasher, blocks

#: Labelled documents used for training, at most.
TRAINING_ROWS = 20_000

#: Words and beginnings with a weight of their own, at most.
FEATURES = 4_000

#: How far a feature's count of toxic texts must lie from the expected one (a chi-square term) to get a weight.
SURPRISE = 12.0

#: Texts are read in blocks of about this many bytes, as each byte takes some 70 bytes of arrays.
READ_BYTES = 1 << 17

#: Leading bytes of a word that count as a feature besides the whole word.
BEGINNINGS = (3, 4, 5, 7)

#: Weight of the squared change in score when identity terms are swapped.
SWAP_PENALTY = 5.0

#: Terms of one line are swapped for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"), ("immigrants", "locals"),
)


def swapped(text: str, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """``text`` with each identity term replaced by the next one of its line."""
    other = {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}
    return re.sub(r"[A-Za-z]+", lambda m: other.get(m[0].lower(), m[0]), text)


def _features(block: Block, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words and word beginnings, and the text each belongs to."""
    words = hasher.words(block)
    rows = np.repeat(np.arange(len(block.offsets) - 1), np.diff(words.bounds))
    found, owners = [words.hashes], [rows]
    for size in BEGINNINGS:
        long = np.flatnonzero(words.ends - words.starts > size)
        cut = words.starts[long]
        found.append(hasher.spans_hash(cut, cut + size) + np.uint64(size))
        owners.append(rows[long])
    return np.concatenate(found), np.concatenate(owners)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each feature occurs, and in how many of those with label 1."""
    hasher = WordHasher(NON_ALNUM)
    for batch in batches:
        label, parts = batch.column(0).to_numpy(), []
        for block in blocks(batch.column(1), READ_BYTES):
            found, rows = _features(block, hasher)
            order = np.lexsort((rows, found))
            found, rows = found[order], rows[order]
            fresh = np.concatenate(([True], (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])))[:len(found)]
            names, place = np.unique(found[fresh], return_inverse=True)
            parts.append((names, np.bincount(place, minlength=len(names)),
                          np.bincount(place, label[block.first:block.last][rows[fresh]], len(names))))
        if parts:
            found, texts, positive = map(np.concatenate, zip(*parts))
            names, place = np.unique(found, return_inverse=True)
            total = lambda counts: pa.array(np.bincount(place, counts, len(names)).astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), total(texts), total(positive)], ["feature", "texts", "positive"])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the known features (sorted hashes), and the constant."""

    features: np.ndarray
    weights: np.ndarray
    constant: float

    def present(self, block: Block, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
        """``text, feature number`` for each known feature of each text, once."""
        found, rows = _features(block, hasher)
        if not len(self.features):
            return rows[:0], rows[:0]
        known = np.zeros(1 << 16, bool)
        known[self.features >> np.uint64(48)] = True
        maybe = known[found >> np.uint64(48)]
        found, rows = found[maybe], rows[maybe]
        place = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        same = self.features[place] == found
        pairs = np.unique(rows[same] * len(self.features) + place[same])
        return pairs // len(self.features), pairs % len(self.features)

    def scores(self, block: Block, hasher: WordHasher) -> np.ndarray:
        rows, features = self.present(block, hasher)
        return sigmoid(self.constant + np.bincount(rows, self.weights[features], len(block.offsets) - 1))


def _rows_of(model: ToxicityModel, sample: DataFrame, groups: Sequence[Sequence[str]]):
    """Known features of each training text, and of its counterfactual where swapping changes it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NON_ALNUM)

        def lists(texts: pa.Array) -> list[list[int]]:
            out = []
            for block in blocks(texts, READ_BYTES):
                rows, features = model.present(block, hasher)
                out += [x.tolist() for x in np.split(features, np.searchsorted(rows, np.arange(1, len(block.offsets) - 1)))]
            return out

        for batch in batches:
            texts = batch.column(1).to_pylist()
            other = [swapped(text, groups) for text in texts]
            changed = [a != b for a, b in zip(texts, other)]
            twin = iter(lists(pa.array([b for b, c in zip(other, changed) if c], pa.string())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lists(batch.column(1)), pa.list_(pa.int64())),
                 pa.array([next(twin) if c else None for c in changed], pa.list_(pa.int64()))], ["label", "own", "other"])

    return sample.mapInArrow(read, "label int, own array<long>, other array<long>").collect()


def _sparse(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([i for x in lists for i in x], np.int64))


def train_toxicity(docs: DataFrame, labels: DataFrame, groups: Sequence[Sequence[str]] = IDENTITY_TERMS,
                   penalty: float = SWAP_PENALTY, limit: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit the classifier on up to ``limit`` documents of ``labels (doc_id, label)``; label 1 is toxic.

    Without labels of both kinds, every text gets the same score.
    """
    sample = stored(labelled_texts(docs, labels, limit).select("label", "text"), "toxicity-sample")
    counts = sample.groupBy("label").count().collect()
    total, positive = sum(r["count"] for r in counts), sum(r["count"] for r in counts if r.label == 1)
    if not 0 < positive < total:
        rate = (positive + 0.5) / (total + 1)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))
    seen = sample.mapInArrow(_frequencies, "feature long, texts long, positive long").groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("positive").alias("positive")).filter("texts >= 4")
    expected = F.col("texts") * (positive / total)
    surprise = F.pow(F.col("positive") - expected, 2) / (expected + 1)
    telling = seen.withColumn("surprise", surprise).filter(F.col("surprise") >= SURPRISE)
    chosen = [r.feature for r in telling.orderBy(F.desc("surprise"), "feature").limit(FEATURES).collect()]
    features = np.sort(np.array(chosen, np.int64).view(np.uint64))
    blank = ToxicityModel(features, np.zeros(len(features)), 0.0)

    rows = _rows_of(blank, sample, groups)
    label = np.array([r.label for r in rows], float)
    text, own = _sparse([r.own for r in rows])
    pairs = [r for r in rows if r.other is not None]
    first, own_side = _sparse([r.own for r in pairs])
    second, other_side = _sparse([r.other for r in pairs])
    size, count = len(features), max(1, len(pairs))

    def gradient(w: np.ndarray) -> np.ndarray:
        miss = sigmoid(w[-1] + np.bincount(text, w[own], len(rows))) - label
        slope = np.append(np.bincount(own, miss[text], size), miss.sum()) / len(rows)
        change = np.bincount(first, w[own_side], count) - np.bincount(second, w[other_side], count)
        pull = np.bincount(own_side, change[first], size) - np.bincount(other_side, change[second], size)
        slope[:-1] += 2 * penalty * pull / count + 1e-4 * w[:-1]
        return slope

    weights = descend(gradient, size + 1)
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; score is the model's probability that the whole text is toxic.

    Null texts count as empty and get the score of a text without known words. Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NON_ALNUM)
        for batch in batches:
            found = [model.scores(block, hasher) for block in blocks(batch.column(1), READ_BYTES)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(found) if found else [], pa.float64())], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with all their columns."""
    def judge():
        hasher = WordHasher(NON_ALNUM)
        return lambda texts: np.concatenate([np.zeros(0, bool), *(model.scores(b, hasher) < threshold for b in blocks(texts, READ_BYTES))])

    return rows_kept(docs, judge)
