"""Joins that stay balanced when one key holds a large share of the rows.

A plain shuffle join sends every row of a key to one task. When one product
holds a third of all judgments, that task does a third of the work. Here the
hot keys are found first with a combined count (a bounded result: at most
one row per partition, so it is safe to broadcast), their rows on the large
side are spread over several salt values, and the matching rows of the small
side are copied once per salt value. Other keys keep salt 0 and join as usual.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def hot_keys(big: DataFrame, key: str, partitions: int) -> DataFrame | None:
    """Keys of ``big`` holding more rows than one task should take, with a salt count.

    Returns a small DataFrame (key, n_salts), or None when no key is hot.
    """
    return hot_counts(big.groupBy(key).agg(F.count("*").alias("n")), key, big.count(), partitions)


def hot_counts(counts: DataFrame, key: str, total: int, partitions: int) -> DataFrame | None:
    """``hot_keys`` from the rows ``n`` of each key and of all keys together."""
    if total == 0:
        return None
    per_task = max(1, total // max(1, partitions))
    # fewer than ``partitions`` keys can hold more than one task's share
    rows = counts.where(F.col("n") > per_task).collect()
    if not rows:
        return None
    spark = SparkSession.getActiveSession() or counts.sparkSession
    data = [(r[key], int(math.ceil(r["n"] / per_task))) for r in rows]
    schema = f"{key} {counts.schema[key].dataType.simpleString()}, n_salts int"
    return spark.createDataFrame(data, schema)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    row_id: list[str],
    how: str,
    hot: DataFrame | None,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``key``, spreading hot keys over several tasks.

    ``row_id`` names columns of ``big`` that pick a row's salt deterministically.
    ``how`` is "inner" or "left" (rows of ``big`` are kept). ``hot`` comes from
    ``hot_keys``; None means that no key is hot.
    """
    if hot is None:
        return big.join(small.hint("merge"), key, how)
    hot_b = F.broadcast(hot)
    salted_big = (
        big.join(hot_b, key, "left")
        .withColumn(
            "_salt",
            F.when(
                F.col("n_salts").isNull(), F.lit(0)
            ).otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in row_id]), F.col("n_salts")).cast("int")),
        )
        .drop("n_salts")
    )
    salted_small = (
        small.join(hot_b, key, "left")
        .withColumn(
            "_salt",
            F.explode(
                F.when(F.col("n_salts").isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col("n_salts") - 1)
                )
            ),
        )
        .drop("n_salts")
    )
    # A sort-merge join: neither side has a proven size bound, so neither is broadcast.
    return salted_big.join(salted_small.hint("merge"), [key, "_salt"], how).drop("_salt")
