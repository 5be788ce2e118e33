"""A trie of conversation prefixes, summed over subtrees by an Euler tour.

Conversations that start with the same turns share a path from the root, and what is saved by encoding shared prefixes
once adds up over subtrees. Each node gets an arc on entering and one on leaving. The list of arcs is ranked by joining
chains of them, and a subtree's sums are differences between prefix sums at its two arcs.

Turns are compared by 128-bit hashes. Texts are read once and never shuffled, except for their first characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.list_ranking import BLOCK, prefix_sums
from depotflow.llm.scans import running_totals
from depotflow.llm.tables import stored

#: Rows of one turn number are ordered by role, then by this many characters of text, then by a hash.
TIE_CHARACTERS = 64


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role_and_text (two hashes), chars`` of each turn, with places from 1.

    ``conversations`` holds ``conv_id, turn, role, text``. Null turns come first; null roles and texts count as empty.
    Rows without ``conv_id`` are left out. Repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, TIE_CHARACTERS).alias("head"),
        F.xxhash64(role, text).alias("hash_a"), F.xxhash64(F.lit(1), text, role).alias("hash_b"),
        F.char_length(text).cast("long").alias("chars"), F.lit(1).cast("long").alias("place"))
    placed = running_totals(stored(turns, "turns"), "conv_id", ["turn", "role", "head", "hash_a", "hash_b"], ["place"])
    return placed.select("conv_id", "place", "hash_a", "hash_b", "chars")


def share_openings(turns: DataFrame, donor: Column, taken: Column) -> DataFrame:
    """Replace each conversation's first turns by those of another one.

    ``turns`` is as from ``ordered_turns``. ``donor`` and ``taken`` are expressions of ``conv_id``: whose first turns a
    conversation takes, and how many. It takes all of a shorter donor's and none of an absent one's, and then goes on
    with its own turns after as many as it was to take.
    """
    turns = turns.withColumn("donor", donor).withColumn("taken", taken)
    takers = turns.select("conv_id", "donor", "taken").distinct()
    most = takers.groupBy(F.col("donor").alias("conv_id")).agg(F.max("taken").alias("most"))
    given = stored(turns.select("conv_id", "place", "hash_a", "hash_b", "chars").join(most, "conv_id").filter("place <= most").drop("most"),
                   "openings").withColumnRenamed("conv_id", "donor")
    opening = takers.join(given, "donor").filter("place <= taken")
    lengths = given.groupBy("donor").agg(F.max("place").alias("given"))
    own = turns.filter("place > taken").join(lengths, "donor", "left").withColumn(
        "place", F.col("place") - F.col("taken") + F.least("taken", F.coalesce("given", F.lit(0))))
    columns = ["conv_id", "place", "hash_a", "hash_b", "chars"]
    return opening.select(*columns).union(own.select(*columns))


def _digests(members: DataFrame) -> DataFrame:
    """``key_a, key_b, ends_sha256``: SHA-256 of the conversations of each key, ascending and joined by commas.

    A key's ids are joined piece by piece in sorted partitions. Only the pieces of a key meet, and stream through the hash.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece(found: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                                              ["key_a", "key_b", "first_id", "ids"])
        key, ids, found = None, [], []
        for batch in batches:
            for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) != key or len(ids) == 50_000:
                    if ids:
                        found.append((*key, ids[0], ",".join(map(str, ids))))
                    key, ids = (a, b), []
                ids.append(conv_id)
            if found:
                yield piece(found)
                found = []
        if ids:
            yield piece([(*key, ids[0], ",".join(map(str, ids)))])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            found = []
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == key:
                    digest.update(b",")
                else:
                    if key:
                        found.append((*key, digest.hexdigest()))
                    key, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield result(found)
        if key:
            yield result([(*key, digest.hexdigest())])

    def result(found: list) -> pa.RecordBatch:
        a, b, digests = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())],
                                          ["key_a", "key_b", "ends_sha256"])

    order = ["key_a", "key_b", "conv_id"]
    joined = members.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        pieces, "key_a long, key_b long, first_id long, ids string")
    return joined.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "first_id").mapInArrow(
        hashed, "key_a long, key_b long, ends_sha256 string")


def _siblings(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each node's next sibling, and each parent's first child and number of children.

    Children are compared within stretches of node numbers, then the stretches: no task gets all children of a parent.
    """
    children = nodes.filter("parent IS NOT NULL").select("parent", "node", F.shiftright("node", 33).alias("stretch"))
    near = children.withColumn("sibling", F.lead("node").over(Window.partitionBy("parent", "stretch").orderBy("node")))
    groups = children.groupBy("parent", "stretch").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("n"))
    groups = stored(groups.withColumn("further", F.lead("first").over(Window.partitionBy("parent").orderBy("stretch"))), "siblings")
    far = groups.select(F.col("last").alias("node"), "further")
    after = near.join(far, "node", "left").select("node", F.coalesce("sibling", "further").alias("sibling"))
    return after, groups.groupBy("parent").agg(F.min("first").alias("first_child"), F.sum("n").alias("n_children"))


def prefix_trie(turns: DataFrame, conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` holds ``conv_id, place, hash_a, hash_b, chars`` with places from 1, and ``conversations`` each ``conv_id``
    once, also those without turns. A node's members are the conversations that start with its turns. Returns:

    - ``conv_id``, the smallest member, and ``depth``: together the node's key; ``parent_conv_id``, null for the root;
    - ``n_convs``, ``n_children``, and ``n_leaves``, the nodes without children in its subtree, itself included;
    - ``saved_tokens``: over its subtree, the characters of each node's last turn for each member but one;
    - ``ends_sha256``: a digest of the members that end here, ascending and joined by commas;
    - ``enter`` and ``leave``: places on the tour. A node's subtree is all nodes that enter between its own two.

    No conversations give no rows.
    """
    key = [F.xxhash64("place", "hash_a", "hash_b").alias("key_a"), F.xxhash64("hash_b", "place", "hash_a").alias("key_b")]
    paths = stored(running_totals(stored(turns.select("conv_id", "place", "chars", *key), "paths"), "conv_id", ["place"], ["key_a", "key_b"]), "paths")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    none = F.lit(0).cast("long")
    found = paths.groupBy("key_a", "key_b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("place").alias("depth"), F.min("chars").alias("chars"),
        F.min("key_a_before").alias("parent_a"), F.min("key_b_before").alias("parent_b"))
    found = found.unionByName(root.select(
        none.alias("key_a"), none.alias("key_b"), "conv_id", "n_convs", none.alias("depth"), none.alias("chars"),
        F.lit(None).cast("long").alias("parent_a"), F.lit(None).cast("long").alias("parent_b")))
    found = stored(found, "trie-nodes")
    numbered = stored(found.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
                      .withColumn("node", F.monotonically_increasing_id()), "trie-numbers")
    above = numbered.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("node").alias("parent"),
                            F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(numbered.join(above, ["parent_a", "parent_b"], "left").drop("parent_a", "parent_b"), "trie-parents")
    siblings, families = _siblings(nodes)
    nodes = stored(
        nodes.join(siblings, "node", "left").join(families.withColumnRenamed("parent", "node"), "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-links")

    enter, leave = lambda node: F.col(node) * 2, lambda node: F.col(node) * 2 + 1
    zero = F.lit(0).cast("long")
    arcs = nodes.select(F.explode(F.array(
        F.struct(enter("node").alias("id"), F.coalesce(enter("first_child"), leave("node")).alias("next"), F.lit(1).cast("long").alias("place"),
                 (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")),
        F.struct(leave("node").alias("id"), F.coalesce(enter("sibling"), leave("parent")).alias("next"), F.lit(1).cast("long").alias("place"),
                 zero.alias("leaves"), zero.alias("saved")))).alias("arc")).select("arc.*")
    sums = prefix_sums(stored(arcs, "trie-arcs"), ["place", "leaves", "saved"], block)
    # A node's arcs are a row each: what the second has before it and the first has not lies in the subtree.
    within = lambda name: (F.max(f"{name}_before") - F.min(f"{name}_before"))
    subtrees = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(
        within("leaves").alias("n_leaves"), within("saved").alias("saved_tokens"),
        F.min("place_before").alias("enter"), F.max("place_before").alias("leave"))

    last = F.max(F.struct("place", "key_a", "key_b"))
    ends = conversations.select("conv_id").join(paths.groupBy("conv_id").agg(last.alias("last")), "conv_id", "left").select(
        "conv_id", F.coalesce("last.key_a", zero).alias("key_a"), F.coalesce("last.key_b", zero).alias("key_b"))
    digests = _digests(stored(ends, "trie-ends"))
    return nodes.join(subtrees, "node").join(digests, ["key_a", "key_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"), "enter", "leave")
