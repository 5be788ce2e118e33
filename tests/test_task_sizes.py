"""How much data one task takes."""

from __future__ import annotations

from pyspark.sql import functions as F

from depotflow.operators.quality import validate_attempts
from depotflow.schema import DELIVERY_ATTEMPTS, PACKAGES, SCHEMAS
from depotflow.sources.tables import BYTES_PER_PARTITION, PARTITIONS, TASK_SIZES, bound_task_memory, load_tables, stored_bytes


def test_reading_the_tables_bounds_the_data_of_a_task(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    own, default = spark.newSession(), spark.newSession()
    shuffled = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    own.conf.set(shuffled, "1m")
    for session in (own, default):
        load_tables(session, str(tmp_path))
    assert {key: default.conf.get(key) for key in TASK_SIZES} == TASK_SIZES
    assert own.conf.get(shuffled) == "1m"


def test_shuffles_start_with_more_partitions_for_larger_tables(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "10")
    bound_task_memory(session, 5 * BYTES_PER_PARTITION)
    assert session.conf.get(PARTITIONS, None) is None
    bound_task_memory(session, 1_000 * BYTES_PER_PARTITION)
    bound_task_memory(session, 500 * BYTES_PER_PARTITION)
    assert session.conf.get(PARTITIONS) == "1000"


def test_the_size_of_a_table_is_that_of_its_files(spark, tmp_path):
    (tmp_path / "t.parquet").mkdir()
    for name in ("a", "b"):
        (tmp_path / "t.parquet" / name).write_bytes(b"12345")
    assert stored_bytes(spark, str(tmp_path / "t.parquet")) == 10
    assert stored_bytes(spark, str(tmp_path / "missing.parquet")) == 0


def test_attempts_on_one_unknown_package_are_split_over_tasks(spark):
    session = spark.newSession()
    for setting, value in {"autoBroadcastJoinThreshold": "-1", "shuffle.partitions": "20", "adaptive.coalescePartitions.enabled": "false",
                           "adaptive.advisoryPartitionSizeInBytes": "4k", "adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k"}.items():
        session.conf.set(f"spark.sql.{setting}", value)
    shared = F.when(F.col("id") % 2 == 0, 1_000).otherwise(F.col("id"))
    values = {"attempt_id": F.col("id"), "package_id": shared, "recorded_at": F.lit("2026-01-05 09:00:00")}
    attempts = session.range(0, 20_000, 1, 8).select(
        *(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DELIVERY_ATTEMPTS))
    packages = session.range(1, 20_000, 2).select(
        *((F.col("id") if f.name == "package_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in PACKAGES))
    checked = validate_attempts(attempts, packages)
    assert sum(row.rule == "unknown_package" for row in checked.collect()) == 10_000
    assert "skew=true" in checked._jdf.queryExecution().executedPlan().toString()
