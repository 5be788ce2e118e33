"""Quality scores from pairwise preferences (Bradley-Terry).

A document's strength is linear in simple text statistics. The model learns from pairs of a good and a bad document:
the chance that the good one wins is the logistic function of the difference in strength. Strengths only order
documents, so the line between good and bad is drawn at a quantile: the share of bad documents among the labelled ones.

Every labelled document is used. They are dealt at random into groups of about ``GROUP_ROWS``, and each good document
is compared with all bad ones of its group. Newton steps fit the weights: a step is one pass over the groups' statistics,
of which only sums reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tables import id_and_text, small_batches, stored
from depotflow.llm.training import labelled_texts, sigmoid
from depotflow.llm.words import SPACES, Block, blocks

#: Labelled documents that are compared with each other.
GROUP_ROWS = 1_000

#: Newton steps, at most; the fit ends once a step gains next to nothing.
STEPS = 25

#: Weight of the penalty on large weights.
PENALTY = 1e-4

#: Score of a document at the quantile that separates bad from good ones.
CUT_SCORE = 0.7

#: Classes of bytes: other, white space, a-z, A-Z, 0-9, beyond ASCII, then a class for each group of marks.
_MARKS = (b".,", b";:?", b"!", b"'\"`", b"()[]{}<>", b"|", b"@#$%^&*+=~_\\", b"/-")
KINDS = 6 + len(_MARKS)
KIND = np.zeros(256, np.uint8)
KIND[SPACES] = 1
KIND[97:123] = 2
KIND[65:91] = 3
KIND[48:58] = 4
KIND[128:] = 5
for _number, _marks in enumerate(_MARKS, 6):
    KIND[list(_marks)] = _number

#: Statistics of a text.
SIZE = KINDS * KINDS + 4


def text_statistics(block: Block) -> np.ndarray:
    """A row for each text: how often each kind of byte follows each other, how much its lines and words repeat."""
    texts = len(block.offsets) - 1
    kind, sizes = KIND[block.data].astype(np.int64), np.diff(block.offsets)
    rows = np.repeat(np.arange(texts), sizes)
    follows = rows[1:] == rows[:-1]
    steps = np.bincount((rows[1:] * KINDS * KINDS + kind[:-1] * KINDS + kind[1:])[follows], minlength=texts * KINDS * KINDS)
    shares = np.sqrt(steps.reshape(texts, -1) / np.maximum(1, sizes - 1)[:, None])
    rest = np.zeros((texts, 4))
    data = block.data.tobytes()
    for k in range(texts):
        text = data[block.offsets[k]:block.offsets[k + 1]]
        words, lines = text.split(), text.split(b"\n")
        different = len(set(words))
        rest[k] = (1 - different / max(1, len(words)), 1 - len(set(lines)) / len(lines),
                   np.log1p(len(words)) / 10, different / max(1, len(words)) ** 0.8)
    return np.concatenate([shares, rest], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Standardisation and weights of the statistics, and the strength that separates bad from good."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def scaled(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip((statistics - self.mean) / self.spread, -8, 8)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        return sigmoid(self.scaled(statistics) @ self.weights - self.cut + np.log(CUT_SCORE / (1 - CUT_SCORE)))


def _grouped_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``label, row`` for each group of labelled documents: their labels and statistics, packed one after the other."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(2)):
                rows = text_statistics(block).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [*(c[block.first:block.last] for c in batch.columns[:2]), pa.array([r.tobytes() for r in rows], pa.binary())],
                    ["group", "label", "row"])

    def pack(rows: pa.Table) -> pa.Table:
        label = rows.column("label").to_numpy().astype(np.int32).tobytes()
        return pa.table({"label": pa.array([label], pa.binary()), "row": pa.array([b"".join(rows.column("row").to_pylist())], pa.binary())})

    groups = 1 + labels.count() // GROUP_ROWS
    texts = labelled_texts(docs, labels).select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"), "label", "text")
    rows = texts.mapInArrow(read, "group long, label int, row binary")
    return stored(rows.groupBy("group").applyInArrow(pack, "label binary, row binary"), "quality-statistics")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labels and statistics of each group."""
    for batch in batches:
        for label, row in zip(*batch.columns):
            yield np.frombuffer(label.as_py(), np.int32), np.frombuffer(row.as_py(), np.float32).reshape(-1, SIZE).astype(float)


def _summed(groups: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``terms(label, statistics)`` over all groups."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(label, seen) for label, seen in _unpacked(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    with small_batches(groups.sparkSession):
        return groups.mapInArrow(add, "total binary").rdd.map(lambda r: np.frombuffer(r.total)).treeReduce(np.add)


def _fit(groups: DataFrame, blank: QualityModel) -> np.ndarray:
    """Weights under which good documents most likely win against the bad ones of their group."""
    def comparisons(w: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        def terms(label: np.ndarray, seen: np.ndarray) -> np.ndarray:
            """Number of pairs, their loss, its slope and its curvature."""
            x = blank.scaled(seen)
            good, bad = x[label == 1], x[label == 0]
            win = sigmoid((good @ w)[:, None] - bad @ w)
            miss, doubt = 1 - win, win * (1 - win)
            both = good.T @ doubt @ bad
            curve = (good.T * doubt.sum(1)) @ good + (bad.T * doubt.sum(0)) @ bad - both - both.T
            return np.concatenate(([win.size, -np.log(win).sum()], miss.sum(0) @ bad - miss.sum(1) @ good, curve.ravel()))
        return terms

    weights = best = np.zeros(SIZE)
    least = np.inf
    for _ in range(STEPS):
        pairs, loss, *rest = np.split(_summed(groups, comparisons(weights)), [1, 2, 2 + SIZE])
        if not pairs[0]:
            break
        slope, curve = rest[0] / pairs[0] + PENALTY * weights, rest[1].reshape(SIZE, SIZE) / pairs[0] + PENALTY * np.eye(SIZE)
        loss = loss[0] / pairs[0] + PENALTY / 2 * weights @ weights
        if loss > least:  # the step went too far
            weights = (weights + best) / 2
            continue
        gain, least, best = least - loss, loss, weights
        if gain < 1e-6:
            break
        weights = best - np.linalg.solve(curve, slope)
    return best


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit strengths on all documents of ``labels (doc_id, label)``; label 1 is good and 0 is bad."""
    groups = _grouped_statistics(docs, labels)
    if groups.isEmpty():
        return QualityModel(np.zeros(SIZE), np.ones(SIZE), np.zeros(SIZE), 1.0)
    rows, good, bad, *sums = np.split(_summed(groups, lambda label, seen: np.concatenate(
        ([len(label), (label == 1).sum(), (label == 0).sum()], seen.sum(0), (seen * seen).sum(0)))), [1, 2, 3, 3 + SIZE])
    if not good[0] or not bad[0]:  # nothing to compare: all documents score alike
        return QualityModel(np.zeros(SIZE), np.ones(SIZE), np.zeros(SIZE), 0.0 if good[0] else 1.0)
    mean = sums[0] / rows[0]
    spread = np.sqrt(np.maximum(0, sums[1] / rows[0] - mean * mean)) + 1e-3
    blank = QualityModel(mean, spread, np.zeros(SIZE), 0.0)
    model = replace(blank, weights=_fit(groups, blank))

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, seen in _unpacked(batches):
            yield pa.RecordBatch.from_arrays([pa.array(model.scaled(seen) @ model.weights)], ["strength"])

    # Halfway between the last document below the line and the first above it.
    with small_batches(groups.sparkSession):
        strength = groups.mapInArrow(strengths, "strength double")
        below = strength.agg(F.percentile_approx("strength", float(bad[0] / rows[0]), 100_000)).first()[0]
        above = strength.filter(F.col("strength") > below).agg(F.min("strength")).first()[0]
    return replace(model, cut=below if above is None else (below + above) / 2)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: 0.7 at the separating quantile, higher for better whole texts.

    Null texts count as empty and get the score of a text whose statistics are all zero. Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(text_statistics(block)) for block in blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(found) if found else [], pa.float64())], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")
