"""Exact deduplication by sorting content.

Texts are range-partitioned by their bytes at splitters that Spark samples, sorted within each partition (spilling to
disk), and compared with their neighbour in full. Equal texts are adjacent, and the smallest id of a run stays.

The range key ends with the id, so a text that fills a third of the table spans many partitions. Runs cut at a
partition's edge are joined again from two small rows a partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tables import id_and_text, one_of_each, stored

#: Splitters are sampled on this many leading characters and a hash, so that long texts never reach the driver.
PREFIX = 32

_RUN_SCHEMA = "doc_id long, digest binary, first_id long, copies long, edge long"


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of a sorted partition: its run's digest, smallest id and length.

    ``edge`` is the partition's number in its first and last run, which may go on in the next partition. Only the ids
    of one run are held, not its texts.
    """
    part = TaskContext.get().partitionId()
    last, ids, outer = None, [], True

    def rows(edge: bool) -> pa.RecordBatch:
        n, first = len(ids), min((i for i in ids if i is not None), default=None)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([hashlib.sha256(last).digest()] * n, pa.binary()),
             pa.array([first] * n, pa.int64()), pa.array([n] * n, pa.int64()),
             pa.array([part if edge else None] * n, pa.int64())],
            ["doc_id", "digest", "first_id", "copies", "edge"])

    waiting, held = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_buffer().to_pybytes()
            if text != last and ids:
                waiting.append(rows(outer))
                held += len(ids)
                ids, outer = [], False
                if held >= 10_000:
                    yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                    waiting, held = [], 0
            last = text
            ids.append(doc_id)
    if ids:
        waiting.append(rows(True))
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when identical after replacing each run of ASCII white space by one space. Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``. Null text counts as empty, and all empty texts are one group.
    Other columns of ``docs`` are ignored. A repeated id with the same text counts once per row, and each of its rows
    is ``kept`` if the id is. A row without an id counts in its group and is ``kept`` only if no row of the group has
    one. An empty table gives an empty result.
    """
    text = id_and_text(docs).select("doc_id", F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", " ").alias("text"))
    keyed = text.select("doc_id", F.encode("text", "UTF-8").alias("content"), F.substring("text", 1, PREFIX).alias("head"),
                        F.xxhash64("text").alias("hash"))
    order = ["head", "hash", "content", "doc_id"]
    # Spark samples only these short keys; a hot text is split between partitions by id.
    ordered = keyed.repartitionByRange("head", "hash", "doc_id").sortWithinPartitions(*order)
    runs = stored(ordered.select("doc_id", "content").mapInArrow(_runs, _RUN_SCHEMA), "exact-dedup")
    cut = (runs.filter("edge IS NOT NULL").groupBy("digest", "edge")
           .agg(F.min("first_id").alias("first_id"), F.max("copies").alias("copies"))
           .groupBy("digest").agg(F.min("first_id").alias("all_first"), F.sum("copies").alias("all_copies")))
    # At most two runs a partition are in ``cut``: its size is bound by the number of partitions.
    joined = runs.join(F.broadcast(cut), "digest", "left")
    keep = F.coalesce("all_first", "first_id")
    return joined.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("all_copies", "copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with all its columns: the one with the smallest id.

    Of rows that repeat an id and its text, or have no id, one stays too.
    """
    return one_of_each(docs, lambda rows: exact_duplicates(rows).select("doc_id", F.col("text_sha256").alias("group")))
