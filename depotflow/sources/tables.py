"""Typed access to the five delivery tables.

Every read passes the declared schema, so Spark never samples files to infer
one, and the Parquet reader can push filters and prune columns from the first
query on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.schema import SCHEMAS, TABLE_NAMES


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in ``folder``: ``{folder}/{name}.{fmt}``."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


# How CSV exports are read: quotes inside a value are doubled, values may span lines and keep outer spaces, an empty
# value is null and a quoted empty one is empty text. Spark gives both as null unless the quoted one reads as
# something else, so it reads as a marker that no text holds.
_EMPTY_TEXT = "\ufdd0empty\ufdd0"
CSV_OPTIONS = {"header": "true", "multiLine": "true", "lineSep": "\n", "escape": '"', "emptyValue": _EMPTY_TEXT}


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one delivery table with its declared schema.

    Parquet is read with the schema directly. For CSV and JSON lines every
    column is read as text and converted with ``try_cast``, so a malformed date
    or number becomes null instead of failing the job (the not-null checks then
    report it). Since a CSV value may span lines, one task reads a whole CSV
    file: large exports should come as many files.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt not in ("csv", "json"):
        raise ValueError(f"unsupported format {fmt!r}")
    reader = spark.read.schema(", ".join(f"`{f.name}` STRING" for f in schema.fields))
    if fmt == "csv":
        raw = reader.options(**CSV_OPTIONS).csv(path)
        raw = raw.select(*[F.when(F.col(c) == _EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) for c in raw.columns])
    else:
        raw = reader.json(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


# Rows of the delivery tables are narrow, and their ids shrink up to a hundredfold in files and shuffles. A task that takes
# Spark's defaults, 128 MB of a file or 64 MB of shuffled data, has gigabytes to sort or to group.
# Many attempts share the placeholder package; a join splits their partition from 16 MB on, not Spark's 256 MB.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}

# Spark merges small shuffle partitions but doesn't split large ones, so their number has to grow with the tables.
BYTES_PER_PARTITION = 4 << 20
PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Written tables take about a third less room than with Spark's default, snappy.
CODEC = {"spark.sql.parquet.compression.codec": "zstd"}


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files under ``path``; 0 if there are none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(place) or [])


def bound_task_memory(spark: SparkSession, input_bytes: int = 0) -> None:
    """Give tasks less data at a time, unless the session sets amounts of its own, and no more of it as tables grow.

    Shuffles start with a partition for each ``BYTES_PER_PARTITION`` of ``input_bytes``, or more if the session says so.
    """
    for setting, size in TASK_SIZES.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, size)
    partitions = input_bytes // BYTES_PER_PARTITION
    if partitions > int(spark.conf.get(PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(PARTITIONS, str(partitions))


def compress_written_tables(spark: SparkSession) -> None:
    """Write Parquet with ``CODEC``, unless the session names a codec."""
    for setting, codec in CODEC.items():
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, codec)


@dataclass(frozen=True)
class Tables:
    """The five delivery tables of one data set, as DataFrames."""

    delivery_stations: DataFrame
    drivers: DataFrame
    routes: DataFrame
    packages: DataFrame
    delivery_attempts: DataFrame

    def items(self):
        return [(name, getattr(self, name)) for name in TABLE_NAMES]

    def replace(self, **frames: DataFrame) -> "Tables":
        current = dict(self.items())
        current.update(frames)
        return Tables(**current)


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    """Read all five tables from ``folder``, one ``{name}.{fmt}`` each."""
    bound_task_memory(spark, sum(stored_bytes(spark, table_path(folder, name, fmt)) for name in TABLE_NAMES))
    compress_written_tables(spark)
    return Tables(**{name: read_table(spark, table_path(folder, name, fmt), name, fmt) for name in TABLE_NAMES})
