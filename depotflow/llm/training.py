"""Labelled documents to train on, and how models are fitted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tables import broadcast_if_small, id_and_text


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int | None = None) -> DataFrame:
    """``doc_id, label, text`` of the documents of ``labels (doc_id, label)``.

    With a ``limit``, up to so many labels are taken in a fixed random order. Rows without id or label are left out.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna().distinct()
    if limit is None:
        chosen = broadcast_if_small(known)
    else:
        chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit))
    return id_and_text(docs).join(chosen, "doc_id").select("doc_id", "label", "text")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def descend(gradient, size: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Minimise a smooth loss from zero by Adam steps with a falling rate; ``gradient(weights)`` is its slope."""
    weights, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        slope = gradient(weights)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope * slope
        pace = rate * (1 - (step - 1) / steps)
        weights -= pace * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights
