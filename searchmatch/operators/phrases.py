"""Finds known phrases in short texts, by their first words and then as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _opening(words: Column, start: Column) -> Column:
    """The first two words from ``start`` on, or the last one."""
    return F.array_join(F.slice(words, start, 2), " ")


def named_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """text, kind and phrase wherever the words of a phrase stand side by side in a text.

    ``texts`` has text and words, ``phrases`` the different pairs of kind and words. A place inside a
    longer place of the same kind doesn't count. A text is only cut where a phrase with the same first
    two words may stand, and only to the lengths of such phrases.
    """
    known = phrases.where(F.size("words") > 0).select("kind", F.array_join("words", " ").alias("phrase"), F.size("words").alias("length"), _opening(F.col("words"), F.lit(1)).alias("opening"))
    starts = texts.where(F.size("words") > 0).select("text", "words", F.explode(F.sequence(F.lit(1), F.size("words"))).alias("start"))
    # a phrase of one word can open with any following one
    pairs = starts.withColumn("opening", _opening(F.col("words"), F.col("start")))
    single = starts.withColumn("opening", F.col("words")[F.col("start") - 1])
    lengths = known.select("opening", "length").distinct()
    cut = pairs.join(lengths.where("length > 1"), "opening").unionByName(single.join(lengths.where("length = 1"), "opening"))
    cut = cut.where(F.col("start") + F.col("length") <= F.size("words") + 1)
    places = cut.select("text", "start", (F.col("start") + F.col("length")).alias("end"), F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase"))
    found = places.join(known.select("kind", "phrase"), "phrase")
    before = Window.partitionBy("text", "kind").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False))
    return found.withColumn("inside", inside).where("not inside").select("text", "kind", "phrase").distinct()
