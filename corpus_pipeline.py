"""Prepares raw documents for training: quality rules, deduplication, decontamination, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchmatch.llm import bpe, decontamination, line_dedup, near_duplicates, repetition
from searchmatch.llm.queries import table, tokenizer_path
from searchmatch.llm.shared import saved


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return repetition.keep_passing(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier.

    What this leaves of a text must still have the words that the quality rules ask for: a copy with
    few changes would otherwise live on as scraps.
    """
    count = "n_removed_lines"
    while count in docs.columns:
        count += "_"
    cleaned = line_dedup.remove_repeated_lines(docs, count)
    is_scrap = (F.col(count) > 0) & (F.regexp_count("text", F.lit(repetition.WORD)) < repetition.LEAST_WORDS)
    return cleaned.where(~is_scrap | F.col("text").isNull()).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no phrase of a benchmark item."""
    return decontamination.uncontaminated(docs, table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, four bytes each."""
    return docs.withColumn("token_ids", bpe.encode(spark, F.col("text"), tokenizer_path()))


STAGES = [
    ("quality rules", drop_repetitive),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
