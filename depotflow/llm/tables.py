"""Corpus tables and where operators keep intermediate ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.plans.workspace import run_folder


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Rows pass to Python in batches of about this size. Spark's default of 64 MB holds a batch of texts several times over.
BATCH_BYTES = 2 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit batches to ``BATCH_BYTES`` for the jobs planned within, and restore the session's own limit afterwards."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` as Parquet in the cluster's shared folder and return the table read back.

    This cuts lineage: tasks that lose an executor reread the table instead of recomputing it.
    """
    folder = run_folder(frame.sparkSession, job)
    with small_batches(frame.sparkSession):
        frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns that text operators read; null text counts as empty. Other columns are dropped at once."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


#: Ids up to this many are broadcast: 16 MB of longs.
BROADCAST_IDS = 2_000_000


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """``ids``, written and counted, with a broadcast hint if there are few; a longer list is left to Spark's joins."""
    ids = stored(ids, "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def rows_kept(docs: DataFrame, judge: Callable[[], Callable[[pa.Array], np.ndarray]]) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns, in one pass.

    ``judge()`` is called once a task and returns a function from a column of texts, null ones as empty, to whether each
    stays. Rows are judged by their text alone, so ids can be null or repeated.
    """
    place, names = docs.columns.index("text"), docs.columns
    plain = docs.toDF(*(f"c{k}" for k in range(len(names))))  # a name may hold a dot

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stays = judge()
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):  # few rows at a time: they are copied on the way out
                part = batch.slice(start, 1_000)
                yield part.filter(pa.array(stays(pc.fill_null(part.column(place), "")), pa.bool_()))

    return plain.mapInArrow(keep, plain.schema).toDF(*names)


def quoted(name: str) -> str:
    """A column's name as Spark reads it in an expression, dots included."""
    return "`" + name.replace("`", "``") + "`"


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``row, doc``: a unique number for each row of ``docs``, and its columns. Ids can be null or repeated.

    The table is written, so that a row keeps its number however often it is read.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(docs[quoted(c)] for c in docs.columns)).alias("doc")), "rows")


def one_of_each(docs: DataFrame, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group, with all its columns; a row without an id only if none has one.

    ``group`` takes ``doc_id, text`` with unique ids and returns ``doc_id, group``.
    """
    rows = with_row_keys(docs)
    groups = stored(group(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "group"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))["row"]
    kept = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("group").agg(first.alias("row"))
    gone = groups.select("row").join(kept.select("row"), "row", "left_anti")
    return rows.join(broadcast_if_small(gone), "row", "left_anti").select("doc.*")
