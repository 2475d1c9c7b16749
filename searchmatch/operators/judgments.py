"""Cleaning the judgment feed: one row per id, labels, quarantine and latest judgments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchmatch.functions.labels import binarize, relevance_label, relevance_problem


def one_per_id(rows: DataFrame) -> DataFrame:
    """Keep one row per ``id``; repeated deliveries of an id are identical copies."""
    return rows.dropDuplicates(["id"])


def with_parsed_label(judgments: DataFrame) -> DataFrame:
    """Add ``label`` (double or null) and ``reason`` (null when usable)."""
    return judgments.withColumn("label", relevance_label(F.col("relevance"))).withColumn(
        "reason", relevance_problem(F.col("relevance"))
    )


def judgment_labels(judgments: DataFrame) -> DataFrame:
    """Usable judgments, one per id, with the numeric label and binary flag."""
    parsed = with_parsed_label(one_per_id(judgments))
    return parsed.where(F.col("reason").isNull()).select(
        "id", "product_uid", "label", binarize(F.col("label")).alias("relevant")
    )


def judgment_quarantine(judgments: DataFrame) -> DataFrame:
    """Judgments whose relevance is missing or not a number, one per id."""
    parsed = with_parsed_label(one_per_id(judgments))
    return parsed.where(F.col("reason").isNotNull()).select(
        "id", "product_uid", "relevance", "reason"
    )


def valid_judgments(judgments: DataFrame) -> DataFrame:
    """All columns of the usable judgments plus ``label`` and ``relevant``."""
    parsed = with_parsed_label(one_per_id(judgments))
    return (
        parsed.where(F.col("reason").isNull())
        .drop("reason")
        .withColumn("relevant", binarize(F.col("label")))
    )


def latest_per_pair(valid: DataFrame) -> DataFrame:
    """Per (product_uid, exact search_term): the latest judgment and how many there are.

    Latest means the largest ``judged_at``, ties broken by the larger id. Both
    parts are plain aggregates, so a hot pair is combined map-side before the
    shuffle and no group is ever collected into one task.
    """
    latest = F.max(F.struct("judged_at", "id", "label")).alias("latest")
    grouped = valid.groupBy("product_uid", "search_term").agg(
        latest, F.count_distinct("id").alias("n_judgments")
    )
    return grouped.select(
        "product_uid",
        "search_term",
        F.col("latest.id").alias("id"),
        F.col("latest.label").alias("label"),
        F.col("latest.judged_at").alias("judged_at"),
        "n_judgments",
    )


def label_noise(valid: DataFrame) -> DataFrame:
    """How much repeated judgments of one pair differ: n_pairs, n_judgments, noise_mse and share_flipped.

    Only pairs of a product and an exact search text with two ids or more count. Their squared error
    around the pair's mean, corrected for that mean, is what no model can be expected to beat.
    """
    pairs = valid.groupBy("product_uid", "search_term").agg(
        F.count("*").alias("n"),
        (F.var_pop("label") * F.count("*")).alias("squares"),
        (F.min("relevant") != F.max("relevant")).cast("double").alias("flipped"),
    )
    n_pairs, n_judgments = F.count("*"), F.coalesce(F.sum("n"), F.lit(0).cast("long"))
    return pairs.where("n > 1").agg(
        n_pairs.alias("n_pairs"),
        n_judgments.alias("n_judgments"),
        (F.sum("squares") / F.nullif(n_judgments - n_pairs, F.lit(0))).alias("noise_mse"),
        F.avg("flipped").alias("share_flipped"),
    )


def label_distribution(labels: DataFrame) -> DataFrame:
    """Number and share of usable judgments per distinct label value."""
    total = labels.count()
    counts = labels.groupBy("label").agg(F.count("*").alias("n_judgments"))
    share = (F.col("n_judgments") / F.lit(total)) if total else F.lit(None).cast("double")
    return counts.select("label", "n_judgments", share.alias("share"))


def product_judgment_stats(valid: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Per judged product: counts, distinct searches, mean label and relevant share.

    Every aggregate is algebraic or a two-level distinct count, so the product
    that holds a tenth of all judgments is combined map-side.
    """
    stats = valid.groupBy("product_uid").agg(
        F.count("*").alias("n_judgments"),
        F.count_distinct("search_term").alias("n_searches"),
        F.avg("label").alias("mean_label"),
        F.avg("relevant").alias("share_relevant"),
    )
    described = descriptions.select("product_uid").distinct().withColumn("has_description", F.lit(True))
    return stats.join(described, "product_uid", "left").select(
        "product_uid",
        "n_judgments",
        "n_searches",
        "mean_label",
        "share_relevant",
        F.coalesce(F.col("has_description"), F.lit(False)).alias("has_description"),
    )
