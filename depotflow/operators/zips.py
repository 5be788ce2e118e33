"""What is known about a destination zip: which zips fail alike, and what drivers keep noting there."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.expressions import failed_flag
from depotflow.operators._sql import CURRENT_ATTEMPTS_CTE
from depotflow.operators.failures import clean_zip
from depotflow.schema import FAILURE_REASONS


def failure_profiles(attempts: DataFrame, packages: DataFrame, min_first_attempts: int = 200) -> DataFrame:
    """Per zip with enough first attempts, the share of them that failed for each known reason.

    ``attempts`` are current attempts. They are summed per package before the join, so the placeholder id that many
    share becomes one row.
    """
    first = attempts.where("attempt_number = 1").groupBy("package_id").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(F.when(F.col("failure_reason") == r, failed_flag()).otherwise(0)).alias(r) for r in FAILURE_REASONS))
    per_zip = (
        first.join(packages.select("package_id", clean_zip(F.col("dest_zip")).alias("dest_zip")), "package_id")
        .where("dest_zip IS NOT NULL")
        .groupBy("dest_zip").agg(*(F.sum(c).alias(c) for c in ("n", *FAILURE_REASONS)))
    )
    return per_zip.where(F.col("n") >= min_first_attempts).select("dest_zip", *((F.col(r) / F.col("n")).alias(r) for r in FAILURE_REASONS))


def nearest(points: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``rows``, the ``k`` nearest other points in order, and their distances."""
    squares = sum((points[rows, d, None] - points[None, :, d]) ** 2 for d in range(points.shape[1]))
    squares[np.arange(len(rows)), rows] = np.inf
    found = np.argpartition(squares, k - 1, axis=1)[:, :k]
    squares = np.take_along_axis(squares, found, 1)
    order = np.argsort(squares, axis=1)
    return np.take_along_axis(found, order, 1), np.sqrt(np.take_along_axis(squares, order, 1))


def similar_zips(attempts: DataFrame, packages: DataFrame, min_first_attempts: int = 200, k: int = 5) -> DataFrame:
    """For each zip, the ``k`` zips whose first attempts fail for the most similar reasons, nearest first.

    ``distance`` is the Euclidean distance of two profiles. A zip has five digits, so there are at most 100,000
    profiles (5 MB) however many packages there are: every task gets them all and searches exactly for its own zips.
    """
    spark = attempts.sparkSession
    profiles = failure_profiles(attempts, packages, min_first_attempts).toPandas().sort_values("dest_zip")
    shared = spark.sparkContext.broadcast((profiles["dest_zip"].to_numpy(object), profiles[list(FAILURE_REASONS)].to_numpy(float)))
    count = min(k, len(profiles) - 1)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, points = shared.value
        for batch in batches:
            for start in range(0, len(batch), 32):  # 32 zips against all others take some 50 MB at most
                rows = batch["id"].to_numpy()[start:start + 32]
                others, distances = nearest(points, rows, count)
                yield pd.DataFrame({"dest_zip": np.repeat(names[rows], count), "rank": np.tile(np.arange(1, count + 1), len(rows)),
                                    "similar_zip": names[others.ravel()], "distance": distances.ravel()})

    return spark.range(len(profiles) if count > 0 else 0).mapInPandas(search, "dest_zip string, rank int, similar_zip string, distance double")


def standing_remarks_by_zip(attempts: DataFrame, packages: DataFrame, min_packages: int = 3) -> DataFrame:
    """Remarks that drivers made about at least ``min_packages`` different packages of a zip, to brief the next driver.

    ``attempts`` are current attempts. A note holds remarks separated by semicolons. Spacing and the case of A-Z don't
    matter, and a remark repeated for one package counts once. Each package's remarks are reduced before those of a zip
    are counted, so a busy zip is spread over many tasks.
    """
    spaced = F.trim(F.regexp_replace("part", r"(?U)\s+", " "))
    remark = F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    noted = (
        attempts.where("note IS NOT NULL")
        .select("package_id", F.to_date("attempt_time").alias("noted"), F.explode(F.split("note", ";")).alias("part"))
        .select("package_id", "noted", remark.alias("remark")).where("remark <> ''")
        .groupBy("package_id", "remark").agg(F.max("noted").alias("noted"))
    )
    return (
        noted.join(packages.select("package_id", clean_zip(F.col("dest_zip")).alias("dest_zip")), "package_id")
        .where("dest_zip IS NOT NULL")
        .groupBy("dest_zip", "remark").agg(F.count(F.lit(1)).alias("packages"), F.max("noted").alias("last_noted"))
        .where(F.col("packages") >= min_packages)
    )


STANDING_REMARKS_BY_ZIP_SQL = rf"""
WITH {CURRENT_ATTEMPTS_CTE},
parts AS (SELECT package_id, attempt_time, unnest(string_split(note, ';')) AS part FROM cur),
remarks AS (
    SELECT package_id, attempt_time, translate(trim(regexp_replace(part,
        '[\t-\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g')),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS remark
    FROM parts
),
zips AS (SELECT package_id, CASE WHEN length(trim(dest_zip)) = 4 THEN '0' ELSE '' END || trim(dest_zip) AS dest_zip FROM packages)
SELECT dest_zip, remark, count(DISTINCT package_id) AS packages, CAST(max(attempt_time) AS DATE) AS last_noted
FROM remarks JOIN zips USING (package_id)
WHERE remark <> '' AND regexp_full_match(dest_zip, '[0-9]{{5}}')
GROUP BY ALL HAVING count(DISTINCT package_id) >= 3
"""
