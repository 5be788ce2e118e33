"""Near duplicates among embeddings, found by spherical-cap filters.

A filter is a direction on the sphere, and a vector belongs to it if their angle is small enough. Vectors close to each
other tend to share a filter, others don't. Directions are all combinations of a few short random codes, one for each
block of coordinates, so a vector finds its filters among millions without trying each. Vectors that share a filter are
compared exactly. Filters made of the same words are alike, so there are several sets of codes, each for axes turned anew.

The number of filters grows with the table, so that a filter holds few unrelated vectors at every size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.components import connected_components
from depotflow.llm.tables import stored

#: Vectors link from this cosine on.
COSINE = 0.9

#: Filters that two vectors at just this cosine share on average. More find more pairs, and cost in proportion.
SHARED = 7.0

#: Unrelated vectors that a filter holds on average.
STRANGERS = 0.2

#: Vectors of a filter that one task compares with each other; a larger filter is cut into blocks, compared two by two.
MEMBERS = 2_000

#: Sets of codes, each with its own axes.
TURNS = 16

#: Words of a code, at most, where the vectors are long enough for another block of at least 16 coordinates.
CODE_WORDS = 2_048


def _cap_shares(width: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For angles up to 90 degrees: share of directions within it of a vector, and within it of two at that cosine."""
    angle = np.linspace(0, np.pi / 2, 1_001)
    density = lambda power, x: np.sin(x) ** power
    step = angle[1]
    cap = np.cumsum(density(width - 2, angle)) * step / (2 * density(width - 2, angle).sum() * step)
    # Around the first vector, directions at angle x lie within the cap of the second if they turn far enough to it.
    turn = np.linspace(0, np.pi, 2_001)
    turned = np.cumsum(density(width - 3, turn))
    turned /= turned[-1]
    sine, both = np.sqrt(1 - cosine ** 2), np.zeros(len(angle))
    share = density(width - 2, angle) / (2 * density(width - 2, angle).sum())
    for k in range(1, len(angle)):
        need = (np.cos(angle[k]) - np.cos(angle[1:k + 1]) * cosine) / (np.sin(angle[1:k + 1]) * sine)
        both[k] = share[1:k + 1] @ np.interp(np.arccos(np.clip(need, -1, 1)), turn, turned)
    return angle, cap, both


@dataclass(frozen=True)
class CapFilters:
    """Sets of random product codes for vectors of one length, and the cosine from which a vector belongs to a filter."""

    rotations: list[np.ndarray]
    codes: list[list[np.ndarray]]
    least: float

    def members(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``row, filter`` for every filter of every row of ``vectors`` (unit length)."""
        found = [self._members(vectors @ rotation[:vectors.shape[1]], codes) for rotation, codes in zip(self.rotations, self.codes)]
        return np.concatenate([r for r, _ in found]), np.concatenate([f * len(found) + k for k, (_, f) in enumerate(found)])

    def _members(self, turned: np.ndarray, codes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        fits = [block @ code.T for block, code in zip(np.array_split(turned, len(codes), axis=1), codes)]
        rest = np.cumsum([f.max(axis=1) for f in fits[::-1]], axis=0)[::-1]
        rows, found, reached = np.arange(len(turned)), np.zeros(len(turned), np.int64), np.zeros(len(turned))
        for k, fit in enumerate(fits):
            ahead = rest[k + 1] if k + 1 < len(fits) else np.zeros(len(turned))
            parts = []
            for a in range(0, len(rows), 4_096):  # all words of this code that can still reach the cosine
                r = rows[a:a + 4_096]
                here, word = np.nonzero(fit[r] >= (self.least - reached[a:a + 4_096] - ahead[r])[:, None])
                parts.append((r[here], found[a + here] * fit.shape[1] + word, reached[a + here] + fit[r[here], word]))
            rows, found, reached = (np.concatenate(x) for x in zip(*parts)) if parts else (rows, found, reached)
        return rows, found


def cap_filters(length: int, vectors: int, cosine: float = COSINE, shared: float = SHARED) -> CapFilters:
    """Filters for ``vectors`` vectors of ``length`` numbers. Shorter ones than 32 count as if padded with zeros."""
    width = max(32, length)
    angle, cap, both = _cap_shares(width, cosine)
    k = max(2, int(np.searchsorted(cap, min(0.01, STRANGERS / max(1, vectors)))))
    count = max(2.0, shared / both[k] / TURNS)
    blocks = 1 if count <= CODE_WORDS else 2
    while count ** (1 / blocks) > CODE_WORDS and width // (blocks + 1) >= 16:
        blocks += 1
    draw = np.random.default_rng(length)
    rotations, codes = [], []
    for _ in range(TURNS):
        rotations.append(np.linalg.qr(draw.standard_normal((width, width)))[0])
        codes.append([])
        for part in np.array_split(np.arange(width), blocks):
            words = draw.standard_normal((int(np.ceil(count ** (1 / blocks))), len(part)))
            codes[-1].append(words / np.linalg.norm(words, axis=1, keepdims=True) * np.sqrt(len(part) / width))
    return CapFilters(rotations, codes, float(np.cos(angle[k])))


def _units(values: np.ndarray, rows: int) -> np.ndarray:
    """Rows of a flat array, scaled to length 1 in double precision."""
    vectors = values.astype(np.float64).reshape(rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _memberships(vectors: DataFrame, count: int, cosine: float) -> DataFrame:
    """``filter, vec_id`` for every filter of every vector; vectors of different length share none."""
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, CapFilters] = {}
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths, bounds = lists.value_lengths().to_numpy(), lists.offsets.to_numpy()
            for length in np.unique(lengths):
                if length not in known:
                    known[length] = cap_filters(int(length), count, cosine)
                here = np.flatnonzero(lengths == length)
                for a in range(0, len(here), 256):
                    some = here[a:a + 256]
                    flat = lists.values.to_numpy()[(bounds[some][:, None] + np.arange(length)).ravel()]
                    rows, found = known[length].members(_units(flat, len(some)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), length, np.int32)), pa.array(found), pa.array(ids[some[rows]])], ["length", "filter", "vec_id"])

    return vectors.select("vec_id", "embedding").mapInArrow(members, "length int, filter long, vec_id long")


def _compare(cosine: float):
    """Compare the vectors that meet in each filter, or in two blocks of it.

    A pair that shares several filters counts in the first one only.
    """
    def links(x: np.ndarray, copies: np.ndarray, ids: np.ndarray, sides: np.ndarray, one_block: bool, here: int,
              lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        close = x @ x.T >= cosine
        close &= ~np.eye(len(x), dtype=bool) if one_block else sides[:, None] != sides
        root = ids.copy()
        if not close.any():
            return np.zeros(len(x), np.int64), root
        while True:  # the smallest id that a vector reaches through links found here
            least = np.minimum(root, np.where(close, root, np.iinfo(np.int64).max).min(axis=1))
            if (least == root).all():
                break
            root = least
        earlier = [f[f < here] for f in lists]
        names, place = np.unique(np.concatenate(earlier), return_inverse=True)
        if len(names):
            holds = np.zeros((len(x), len(names)), np.float32)
            holds[np.repeat(np.arange(len(x)), [len(f) for f in earlier]), place] = 1
            close &= holds @ holds.T == 0
        return close @ copies, root

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
            where, first, second, side, ids, copies = (table.column(c).to_numpy() for c in ("filter", "first", "second", "side", "vec_id", "copies"))
            vectors, filters = table.column("embedding").combine_chunks(), table.column("filters").combine_chunks()
            bounds, values = vectors.offsets.to_numpy(), vectors.values.to_numpy()
            places, lists = filters.offsets.to_numpy(), filters.values.to_numpy()
            out = []
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 1:
                    n, root = links(_units(values[bounds[a]:bounds[b]], b - a), copies[a:b], ids[a:b], side[a:b], first[a] == second[a], where[a],
                                    [lists[places[k]:places[k + 1]] for k in range(a, b)])
                    some = (n > 0) | (root != ids[a:b])
                    out.append((ids[a:b][some], n[some], root[some]))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "links", "root"])

        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = (table if held is None else pa.concat_tables([held, table])).combine_chunks()
            keys = np.stack([held.column(c).to_numpy() for c in ("length", "filter", "first", "second")])
            starts = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)
            if len(starts) > 1:
                yield found(held, starts)
                held = held.slice(starts[-1])
        if held is not None:
            yield found(held.combine_chunks(), np.array([0, len(held)]))

    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors (vec_id, embedding)``.

    Two vectors link if their cosine is at least ``cosine``, in double precision. ``n_links`` counts the others that a
    vector links to, and ``component_id`` is the smallest id it reaches over links; that vector alone is ``kept``.
    Filters miss a few of the links nearest to the limit (about 4% of those just at it), and nothing below it links.

    Equal vectors are compared as one. Vectors that are null, empty or all zero, that hold null or non-finite numbers,
    or that have no id link with nothing. Vectors of different length don't link. Other columns are ignored.
    """
    number = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    sound = F.col("vec_id").isNotNull() & F.coalesce(F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", sound.alias("sound"),
                                 F.xxhash64("embedding").alias("hash")), "vectors")
    same = ["hash", "embedding"]
    classes = stored(rows.filter("sound").groupBy(*same).agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vector-classes")
    distinct = classes.select(F.col("first_id").alias("vec_id"), "embedding", "copies")

    members = stored(_memberships(distinct, classes.count(), cosine), "vector-filters")
    shared = members.groupBy("length", "filter").agg(F.count("*").alias("n")).filter("n > 1")
    met = stored(members.join(shared, ["length", "filter"]), "vector-meetings")
    carried = distinct.join(met.groupBy("vec_id").agg(F.collect_list("filter").alias("filters")), "vec_id")
    cut = F.ceil(F.col("n") / MEMBERS)
    blocks = met.withColumn("block", F.pmod(F.xxhash64("vec_id"), cut)).withColumn("other", F.explode(F.sequence(F.lit(0), cut - 1)))
    blocks = blocks.select("length", "filter", "vec_id", F.col("block").alias("side"),
                           F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    keys = ["length", "filter", "first", "second"]
    meetings = blocks.join(carried, "vec_id").repartition(*keys).sortWithinPartitions(*keys)
    links = stored(meetings.mapInArrow(_compare(cosine), "vec_id long, links long, root long"), "vector-links")
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    names = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    classes = (classes.join(counts.withColumnRenamed("vec_id", "first_id"), "first_id", "left")
               .join(names.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first_id").alias("component_id"), F.lit(True).alias("sound")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(stored(classes, "vector-components"), [*same, "sound"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
