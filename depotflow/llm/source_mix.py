"""Mix sources to target weights by a min-cost flow.

Documents may belong to several sources. They are counted by membership pattern (the set of sources), so the flow has
one node a pattern and one a source, whatever the number of documents. Words flow from patterns to the quotas of their
sources; each further repetition of a pattern costs more, so the flow repeats as little and as evenly as the targets
allow. Each group of sources that share documents has a flow of its own.

Documents are then picked in a seeded random order until each pattern's share is met. Long ones are picked first, so
that shorter ones make up for what a long one adds or leaves open.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.components import connected_components
from depotflow.llm.scans import running_totals
from depotflow.llm.tables import stored
from depotflow.llm.words import BLOCK_BYTES, WordHasher, blocks

#: A document is taken this often at most.
MOST_REPEATS = 3

#: Steps of the seeded order in which a pattern's documents are picked.
STEPS = 1 << 12


def word_counts(docs: DataFrame, sources: Column, row: Column, seed: int) -> DataFrame:
    """``row, doc_id, step, size, sources``: words (runs without ASCII white space) of each text, its sources as an array,
    and its step of the seeded order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes = [np.diff(np.searchsorted(hasher.spans(block)[0], block.offsets)) for block in blocks(batch.column(4), BLOCK_BYTES // 8)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), batch.column(3)],
                ["row", "doc_id", "step", "size", "sources"])

    # Documents without an id are told apart by their text.
    place = F.when(F.col("doc_id").isNull(), F.xxhash64("text", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    rows = docs.select(row.alias("row"), "doc_id", F.pmod(place, F.lit(STEPS)).alias("step"), sources.alias("sources"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(count, "row long, doc_id long, step long, size long, sources array<string>")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float = MOST_REPEATS) -> DataFrame:
    """``sizes (source, size)`` with each source's ``place`` in code-point order, null last, and its ``target``.

    All words are shared out by weight. What exceeds ``most`` times a source's size goes to the others by weight, so
    each gets its weight times one common level, up to that limit. Raising the level takes a sum over sources a round.
    """
    named = sizes.select("source", "size", F.col("source").isNull().alias("unnamed"), F.coalesce("source", F.lit("")).alias("name"),
                         F.lit(0).cast("long").alias("all"), F.lit(1).cast("long").alias("place"))
    placed = running_totals(stored(named, "mix-sources"), "all", ["unnamed", "name"], ["place"]).select("source", "size", "place")
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("place") - 1) % len(weights)).cast("int"))
    placed = stored(placed.withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0)), "mix-weights")
    limit, level = F.col("size") * float(most), 0.0
    while True:
        full = limit < F.col("weight") * level
        total, held, free = placed.agg(F.sum("size"), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = (total - held) / free if free else level
        if raised <= level:
            return placed.select("source", "size", "place", F.least(limit, F.col("weight") * level).alias("target"))
        level = raised


def route(sizes: Sequence[int], members: Sequence[Sequence[int]], quota: Sequence[float], most: int = MOST_REPEATS) -> list[int]:
    """Words to take from each pattern, repeats counted, at least cost: the n-th repetition of a word costs n.

    ``members[p]`` lists the sources that pattern p can serve. The flow meets every quota that capacity allows.
    """
    start, end, first_source = 0, 1, 2 + len(sizes)
    arcs, out = [], [[] for _ in range(first_source + len(quota))]

    def arc(a: int, b: int, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, r, c])

    for p, size in enumerate(sizes):
        for repeat in range(most):
            arc(start, 2 + p, size, repeat)
        for j in members[p]:
            arc(2 + p, first_source + j, size * most, 0)
    for j, words in enumerate(quota):
        arc(first_source + j, end, round(words), 0)

    while True:  # push along the cheapest path that has room
        cost, by, queue = {start: 0}, {}, deque([start])
        while queue:
            a = queue.popleft()
            for k in out[a]:
                b, room, c = arcs[k]
                if room > 0 and cost[a] + c < cost.get(b, 1 << 60):
                    cost[b], by[b] = cost[a] + c, k
                    queue.append(b)
        if end not in by:
            break
        path, b = [], end
        while b != start:
            path.append(by[b])
            b = arcs[by[b] ^ 1][0]
        room = min(arcs[k][1] for k in path)
        for k in path:
            arcs[k][1] -= room
            arcs[k ^ 1][1] += room
    taken = [0] * len(sizes)
    for k in out[start]:
        taken[arcs[k][0] - 2] += arcs[k ^ 1][1]
    return taken


def _flows(patterns: DataFrame) -> DataFrame:
    """``pattern, words``: the words to take from each of ``patterns (pattern, size, places, targets)``."""
    shared = patterns.filter(F.size("places") > 1)
    links = shared.select(F.col("places")[0].alias("a"), F.explode("places").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("place"), "component")
    grouped = stored(patterns.withColumn("place", F.col("places")[0]).join(groups, "place", "left"), "mix-groups")

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pattern", ignore_index=True)
        quota = {place: target for own in zip(group["places"], group["targets"]) for place, target in zip(*own)}
        number = {place: k for k, place in enumerate(sorted(quota))}
        words = route(group["size"].tolist(), [sorted(number[p] for p in places) for places in group["places"]], [quota[p] for p in number])
        return pd.DataFrame({"pattern": group["pattern"], "words": words})

    alone = grouped.filter("component IS NULL").select("pattern", F.round(F.col("targets")[0]).cast("long").alias("words"))
    flows = grouped.filter("component IS NOT NULL").groupBy("component").applyInPandas(solve, "pattern string, words long")
    return alone.unionByName(flows)


def last_steps(classes: np.ndarray, steps: np.ndarray, sizes: np.ndarray, rest: int) -> Iterator[tuple[int, int]]:
    """Up to which step each size class of a pattern is picked once more, so that together they come near ``rest`` words.

    Takes the words of each class and step, with the longest documents' class first and steps ascending. Each class aims
    at its share of the words, and at what the classes before it missed.
    """
    share, missed = rest / sizes.sum(), 0.0
    edges = np.concatenate([[0], np.flatnonzero(np.diff(classes)) + 1, [len(classes)]])
    for start, end in zip(edges[:-1], edges[1:]):
        sums = np.append(0, np.cumsum(sizes[start:end]))
        wanted = share * sums[-1] + missed
        best = int(np.abs(sums - wanted).argmin())
        missed = wanted - sums[best]
        yield int(classes[start]), int(steps[start + best - 1]) if best else -1


def _picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``last_steps`` of each pattern of a batch of ``pattern, rest, held``."""
    for batch in batches:
        patterns, rests, held, found = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), []
        bounds, (order, steps, sizes) = held.offsets.to_numpy(), (held.values.field(k).to_numpy() for k in range(3))
        for k, (pattern, rest) in enumerate(zip(patterns, rests)):
            own = slice(bounds[k], bounds[k + 1])
            found += [(pattern, size_class, step) for size_class, step in last_steps(-order[own], steps[own], sizes[own], rest)]
        columns = list(zip(*found)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.int64()))],
                                         ["pattern", "class", "last_step"])


def mix_sources(docs: DataFrame, sources: Column, weights: Sequence[float], seed: int = 0) -> DataFrame:
    """How often to take each document so that every source's words come near its target.

    ``sources`` is an array expression over ``docs``: the sources a document belongs to, null being a source too.
    Sources in code-point order, null last, get ``weights`` in turn, repeating; together their targets equal all words
    of the corpus, none above 3 times its source's size. Returns ``doc_id, size, pattern_size, target, copies, taken``:
    the text's words, those of all documents with the same sources, the (summed) target of its sources, and how often
    and with how many words it is taken. Null text has no words and is never taken. Rows with a repeated id or none are
    documents of their own. Equal input and seed give equal results. An empty table gives an empty result.
    """
    return mix_rows(docs, sources, weights, F.monotonically_increasing_id(), seed).drop("row")


def mix_rows(docs: DataFrame, sources: Column, weights: Sequence[float], row: Column, seed: int = 0) -> DataFrame:
    """``mix_sources`` with one more column, ``row``: the number by which ``docs`` tells its rows apart."""
    # Arrays with nulls can't be join keys that match, so text stands in.
    key = F.to_json(F.struct("sources"), {"ignoreNullFields": "false"})
    counted = word_counts(docs, sources, row, seed).withColumn("sources", F.array_distinct("sources"))
    counted = stored(counted.withColumn("pattern", key).withColumn("class", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int")), "mix-sizes")
    patterns = stored(counted.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")), "mix-patterns")
    members = patterns.select("pattern", F.col("size").alias("pattern_size"), F.explode("sources").alias("source"))
    targets = source_targets(members.groupBy("source").agg(F.sum("pattern_size").alias("size")), weights)
    own = members.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    held = F.sort_array(F.collect_list(F.struct("place", "target")))
    wanted = stored(own.groupBy("pattern", F.col("pattern_size").alias("size")).agg(held.alias("held")).select(
        "pattern", "size", F.col("held.place").alias("places"), F.col("held.target").alias("targets")), "mix-targets")
    plan = stored(wanted.join(_flows(wanted), "pattern").filter("size > 0").select(
        "pattern", F.col("size").alias("pattern_size"), F.aggregate("targets", F.lit(0.0), lambda a, b: a + b).alias("target"),
        F.expr("words div size").alias("all_copies"), (F.col("words") % F.col("size")).alias("rest")), "mix-plan")

    by_step = counted.filter("size > 0").groupBy("pattern", "class", "step").agg(F.sum("size").alias("size"))
    # At most STEPS rows for each size class of a pattern, however many documents it has.
    held = F.sort_array(F.collect_list(F.struct((-F.col("class")).alias("order"), "step", "size"))).alias("held")
    picked = by_step.join(plan.filter("rest > 0").select("pattern", "rest"), "pattern").groupBy("pattern", "rest").agg(held).mapInArrow(
        _picked, "pattern string, class int, last_step long")
    # One row for each pattern and size class; the documents, a third of which may have one source, don't move for them
    # as long as Spark finds the table small.
    planned = counted.join(plan, "pattern", "left").join(stored(picked, "mix-steps"), ["pattern", "class"], "left")
    copies = F.when(F.col("size") > 0, F.coalesce("all_copies", F.lit(0)) + F.coalesce((F.col("step") <= F.col("last_step")).cast("long"), F.lit(0)))
    return planned.withColumn("copies", F.coalesce(copies, F.lit(0)).cast("long")).select(
        "row", "doc_id", "size", F.coalesce("pattern_size", F.lit(0)).alias("pattern_size"), F.coalesce("target", F.lit(0.0)).alias("target"),
        "copies", (F.col("copies") * F.col("size")).alias("taken"))
