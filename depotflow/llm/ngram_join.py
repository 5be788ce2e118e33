"""Near-duplicate documents by an exact Jaccard join on word shingles, with PartEnum signatures.

**Signatures.** Sets of similar size share a band. In a band the domain of shingle hashes is cut into equal ranges,
and each range in which a set has shingles gives one signature: a hash of all the set's shingles in it. Two sets at
similarity 0.8 or more differ in at most a quarter of either's shingles, and each difference spoils one range at most.
So a set of n shingles needs the signatures of its first n // 4 + 1 filled ranges: one of them is whole, and the other
set has the same signature among its own.

**From signatures to links.** Sets that share a signature are candidates. Comparing all of them with each other would
grow with the square of a group of copies, so the join works in two passes. First, each bucket's sets are compared
only with its best connected member, the likely original of a group of copies, and the links found are contracted to
components. Then only sets that share a bucket but not a component are compared with each other, if a sketch that
bounds their difference from below allows a link. Both passes confirm links on whole texts, so the components are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.components import connected_components
from depotflow.llm.tables import broadcast_if_small, id_and_text, one_of_each, stored
from depotflow.llm.words import WordHasher, mix, text_sets

#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80

#: Longs in a set's sketch, of 64 bits each.
SKETCH = 8

_SET_SCHEMA = "doc_id long, n_shingles long, set_id long, outline binary, " + ", ".join(f"s{i} long" for i in range(SKETCH))


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles)))[0].astype(np.int64))


def _folded(outline: np.ndarray, size: int) -> np.ndarray:
    """The outline that the same set would have with ``size`` bytes."""
    return np.bitwise_xor.reduce(outline.reshape(-1, size))


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, name and parity sketches of each document's set.

    A sketch bit is the parity of the number of shingles hashed to it, so two sketches differ in no more bits than the
    sets in shingles. The outline has at least a bit for each shingle; the sketch is the outline folded to a fixed size.
    """
    hasher = WordHasher()
    for batch in batches:
        sizes, names, outlines, sketch = [], [], [], np.zeros((len(batch), SKETCH * 8), np.uint8)
        for row, shingles in enumerate(text_sets(batch.column(1), hasher)):
            sizes.append(len(shingles))
            names.append(_set_id(shingles))
            bits = max(SKETCH * 64, 1 << len(shingles).bit_length())
            parity = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
            outline = np.packbits(parity.astype(np.uint8))
            outlines.append(outline.tobytes())
            sketch[row] = _folded(outline, SKETCH * 8)
        sketch = sketch.view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(outlines, pa.binary()),
             *(pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(SKETCH))],
            ["doc_id", "n_shingles", "set_id", "outline", *(f"s{i}" for i in range(SKETCH))])


def _ranges(top: int) -> int:
    """Ranges of the domain for sets of fewer than ``top`` shingles.

    Enough that the chance of a set filling fewer than a quarter of them is below 1e-9: small sets get nearly a range
    for each shingle, large ones a range for every three at most.
    """
    return top * top * top if top <= 32 else top if top <= 64 else top // 2 if top <= 128 else top // 3


def signatures(shingles: np.ndarray) -> np.ndarray:
    """The PartEnum signatures of a sorted set; none for an empty set."""
    size = len(shingles)
    if not size:
        return shingles
    found, need = [], size // 4 + 1
    level = size.bit_length()
    for band in (level, level + 1) if (size * 5 // 4).bit_length() > level else (level,):
        ranges = ((shingles >> np.uint64(32)) * np.uint64(_ranges(1 << band))) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], ranges[1:] != ranges[:-1])))
        sums = np.add.reduceat(shingles, first)[:need]
        found.append(mix(sums + np.uint64(band)))
    return np.concatenate(found)


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``signature, set_id`` of all documents; equal sets of one task give their rows once."""
    hasher, seen = WordHasher(), set()
    for batch in batches:
        rows, names = [], []
        for shingles in text_sets(batch.column(0), hasher):
            name = _set_id(shingles)
            if name not in seen:
                seen.add(name)
                rows.append(signatures(shingles))
                names.append(np.full(len(rows[-1]), name, np.int64))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows).view(np.int64)), pa.array(np.concatenate(names))],
                                             ["signature", "set_id"])


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose outlines don't rule a link out."""
    for batch in batches:
        keep = []
        sizes = np.add(batch.column("a_size").to_numpy(), batch.column("b_size").to_numpy()).tolist()
        for both, x, y in zip(sizes, batch.column("a_outline").to_pylist(), batch.column("b_outline").to_pylist()):
            size = min(len(x), len(y))
            x, y = (_folded(np.frombuffer(z, np.uint8), size) for z in (x, y))
            differ = int.from_bytes((x ^ y).tobytes(), "little").bit_count()
            keep.append(differ * (100 + PERCENT) <= (100 - PERCENT) * both)
        yield batch.select(["a", "b", "a_doc", "b_doc"]).filter(pa.array(keep, pa.bool_()))


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs ``a, b, text_a, text_b`` whose texts link."""
    hasher = WordHasher()
    for batch in batches:
        keep = []
        for x, y in zip(text_sets(batch.column(2), hasher), text_sets(batch.column(3), hasher)):
            common = len(x) + len(y) - len(np.union1d(x, y))
            keep.append(common > 0 and 100 * common >= PERCENT * (len(x) + len(y) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _buckets(text: DataFrame) -> DataFrame:
    """``signature, set_id`` of every signature that different sets share."""
    rows = text.select("text").mapInArrow(_signature_rows, "signature long, set_id long")
    shared = Window.partitionBy("signature")
    rows = rows.withColumn("low", F.min("set_id").over(shared)).withColumn("high", F.max("set_id").over(shared))
    return rows.filter("low <> high").select("signature", "set_id").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, text: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of set names whose sets link, compared on one text of each."""
    one = lambda name: sets.select(F.col("set_id").alias(name), F.col("doc_id").alias(f"{name}_doc"),
                                   F.col("n_shingles").alias(f"{name}_size"), F.col("outline").alias(f"{name}_outline"))
    near = (pairs.join(one("a"), "a").join(one("b"), "b")
            .filter(100 * F.least("a_size", "b_size") >= PERCENT * F.greatest("a_size", "b_size")))
    near = stored(near.mapInArrow(_possible, "a long, b long, a_doc long, b_doc long"), "near-candidates")
    needed = near.select(F.explode(F.array("a_doc", "b_doc")).alias("doc_id")).distinct()
    text = text.join(broadcast_if_small(needed), "doc_id")
    own = lambda name: text.select(F.col("doc_id").alias(f"{name}_doc"), F.col("text").alias(f"{name}_text"))
    return (near.join(own("b"), "b_doc").join(own("a"), "a_doc")
            .select("a", "b", "a_text", "b_text").mapInArrow(_linked, "a long, b long"))


def _difference() -> Column:
    """A lower bound of the number of shingles in which sets x and y differ."""
    return sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(SKETCH)), F.lit(0))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; a document's set holds its
    distinct five-word shingles, or its whole word sequence if that is shorter. Documents link when their sets have a
    Jaccard similarity of at least 0.8; ``component_id`` is the smallest id reachable over links. Documents without
    words (null or blank text) have 0 shingles and link with nothing. Ids must be unique and not null; other columns
    are ignored. An empty table gives an empty result.
    """
    text = id_and_text(docs)
    facts = stored(text.mapInArrow(_facts, _SET_SCHEMA), "near-sets")
    own = [F.first(c).alias(c) for c in ("outline", *(f"s{i}" for i in range(SKETCH)))]
    sets = stored(facts.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), *own), "near-distinct-sets")

    buckets = stored(_buckets(text), "near-buckets")
    # The set that shares most signatures leads its buckets: copies differ from their original less than from each other.
    sizes = buckets.groupBy("signature").agg(F.count("*").alias("size"))
    weight = buckets.join(sizes, "signature").groupBy("set_id").agg(F.sum("size").alias("weight"))
    ranked = buckets.join(weight, "set_id").select("signature", "set_id", F.struct("weight", "set_id").alias("rank"))
    lead = ranked.groupBy("signature").agg(F.max("rank")["set_id"].alias("lead"))
    pairs = (buckets.join(lead, "signature").filter("set_id <> lead")
             .select(F.col("lead").alias("a"), F.col("set_id").alias("b")).distinct())
    links = stored(_verified(pairs, sets, text), "near-links")
    first = connected_components(links)

    # What is still apart: sets that share a bucket but not a component.
    named = buckets.join(first.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "signature", "set_id", F.coalesce("component", "set_id").alias("component"))
    mixed = named.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high")
    apart = named.join(mixed.select("signature"), "signature").join(sets.drop("doc_id", "outline"), "set_id")
    apart = stored(apart, "near-apart")
    x, y = apart.alias("x"), apart.alias("y")
    smaller, larger = F.least("x.n_shingles", "y.n_shingles"), F.greatest("x.n_shingles", "y.n_shingles")
    # At similarity 0.8 the difference is a ninth of both sizes together.
    possible = ((F.col("x.signature") == F.col("y.signature")) & (F.col("x.set_id") < F.col("y.set_id"))
                & (F.col("x.component") != F.col("y.component")) & (100 * smaller >= PERCENT * larger)
                & (_difference() * (100 + PERCENT) <= (100 - PERCENT) * (smaller + larger)))
    rest = x.join(y, possible).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    tested = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = _verified(rest.join(tested, ["a", "b"], "left_anti"), sets, text)
    whole = connected_components(links.unionByName(more))

    groups = sets.select("set_id", "doc_id").join(whole.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    member = groups.join(smallest, "component").select("set_id", "component_id")
    return facts.select("doc_id", "n_shingles", "set_id").join(member, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates of smaller id: one document of each component stays.

    Ids may be null or repeated. Documents without words all stay.
    """
    return one_of_each(docs, lambda rows: near_duplicates(rows).select("doc_id", F.col("component_id").alias("group")))
