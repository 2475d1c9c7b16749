"""Texts that end in unusual line ends, hot keys without a limit, and weighted isotonic fits."""

from pyspark.ml.clustering import LDA
from pyspark.sql import functions as F

from searchmatch.functions.labels import relevance_label, relevance_problem
from searchmatch.functions.similarity import token_count
from searchmatch.functions.text import tokenize
from searchmatch.operators.models import lda
from searchmatch.operators.skew import hot_keys


def test_line_separators_are_no_part_of_a_number(spark):
    frame = spark.createDataFrame([("3\u2028",), ("3\u0085",), (" 3\n",)], "t string")
    rows = frame.select(relevance_label(F.col("t")), relevance_problem(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(None, "unparseable"), (None, "unparseable"), (3.0, None)]


def test_tokens_before_a_line_separator_stay(spark):
    frame = spark.createDataFrame([("a \u2028",)], "t string")
    assert frame.select(tokenize(F.col("t"))).first()[0] == ["a", "\u2028"]


def test_null_tokens_count_as_none_without_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert spark.sql("SELECT cast(null AS array<string>) t").select(token_count(F.col("t"))).first()[0] == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_all_hot_keys_are_found(spark):
    keys = spark.range(3_000 * 20).select((F.col("id") % 3_000).alias("key"))
    assert hot_keys(keys, "key", 10_000).count() == 3_000


def test_topics_are_trained_on_every_row():
    assert isinstance(lda(), LDA) and lda().getSubsamplingRate() == 1.0
