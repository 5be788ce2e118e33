"""Prefix sums along a linked list whose links are rows of a table.

Each round sorts the list's segments into blocks and joins those whose successor lies in the same block, so a segment
stands for ever more links. Once few are left, one block holds them all. Going back through the rounds, each link adds
what comes before its segment to what comes before it within the segment.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tables import stored

#: Segments that one task joins at a time: about 100 MB.
BLOCK = 500_000


def join_chains(ids: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each segment of a block: its chain's first segment, the weight before it in the chain, whether it is the last.

    Segments are given by number; ``following`` names the next one by id, and ``weights`` has a row for each of them.
    """
    order = np.argsort(ids)
    place = np.minimum(np.searchsorted(ids[order], following), len(ids) - 1)
    after = order[place]
    linked = ids[after] == following
    first, before = np.arange(len(ids)), np.zeros_like(weights)
    first[after[linked]] = np.flatnonzero(linked)
    before[after[linked]] = weights[linked]
    while True:  # each step doubles how far back a segment looks
        further = first[first]
        if (further == first).all():
            return first, before, ~linked
        before = before + before[first]
        first = further


def prefix_sums(links: DataFrame, values: Sequence[str], block: int = BLOCK) -> DataFrame:
    """``id`` and, for each of ``values``, ``{value}_before``: the sum over all links before this one.

    ``links`` holds ``id, next`` and the ``values`` (longs): one list, whose last link has a null ``next``. Ids are not
    negative. It goes fastest if most links lie near their successor in order of id, and each round removes about a
    quarter of the segments whatever their order.
    """
    names = list(values)
    schema = "id long, chain long, is_end boolean, next long, " + ", ".join(f"{v}_before long, {v} long" for v in names)

    def chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            ids, following = table.column(0).to_numpy(), table.column(1).to_numpy()
            weights = np.stack([table.column(2 + k).to_numpy() for k in range(len(names))], axis=1)
            first, before, is_end = join_chains(ids, following, weights)
            total = before + weights
            sums = [pa.array(np.ascontiguousarray(x[:, k])) for k in range(len(names)) for x in (before, total)]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(ids[first]), pa.array(is_end), pa.array(following), *sums],
                ["id", "chain", "is_end", "next", *(f"{v}{end}" for v in names for end in ("_before", ""))])

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= block:
                yield joined(held)
                held, rows = [], 0
        if rows:
            yield joined(held)

    segments = links.select("id", F.coalesce("next", F.lit(-1)).alias("next"), *names)
    ordered = segments.repartitionByRange("id").sortWithinPartitions("id")
    rounds = []
    while True:
        level = stored(ordered.mapInArrow(chains, schema), "list-ranking")
        rounds.append(level)
        segments = level.filter("is_end").select(F.col("chain").alias("id"), "next", *names)
        left = segments.count()
        if left <= 1:
            break
        if left <= block:
            ordered = segments.coalesce(1)
        else:
            # Half of the segments, drawn anew each round, go where their successor sorts if that one stays at its own id.
            moves = F.xxhash64("id", F.lit(len(rounds))) % 2 == 0
            ordered = (segments.withColumn("place", F.when(moves & (F.col("next") >= 0), F.col("next")).otherwise(F.col("id")))
                       .repartitionByRange("place", "id").sortWithinPartitions("place", "id").drop("place"))
    sums = [f"{v}_before" for v in names]
    known = rounds.pop().select("id", *sums)
    while rounds:
        start = known.select(F.col("id").alias("chain"), *(F.col(s).alias(f"{s}_chain") for s in sums))
        known = rounds.pop().join(start, "chain").select("id", *((F.col(s) + F.col(f"{s}_chain")).alias(s) for s in sums))
    return known
