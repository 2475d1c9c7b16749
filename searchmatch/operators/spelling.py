"""Words one slip away from others, found through an index of words with one character left out.

A slip adds, drops or replaces one character or swaps two neighbours. Two words one slip apart share a
text that each of them gives when one character, or none, is left out. So a join on these texts finds
all candidates, and only they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: In shorter words a slip says nothing.
LEAST_CHARACTERS = 4


def _shortened(word: Column) -> Column:
    """The word, and the word without each of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1)))
    return F.array_distinct(F.concat(F.array(word), without))


def one_slip(a: Column, b: Column) -> Column:
    """Whether one slip turns ``a`` into ``b``."""
    swapped = lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)) == b
    may_swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & (a != b)
    return (F.levenshtein(a, b) == 1) | (may_swap & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped))


def suggestions(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Each row of ``unknown`` (word, n_judgments) with the best of the ``known`` words (word, n_products) one slip away.

    That is the one with the most products, then the first by code point. Without one, and for words
    that are short or hold a digit, ``suggestion`` and ``n_products`` are null.
    """
    eligible = unknown.where((F.length("word") >= LEAST_CHARACTERS) & ~F.col("word").rlike("[0-9]"))
    asked = eligible.select("word", F.explode(_shortened(F.col("word"))).alias("part"))
    index = known.where(F.length("word") >= LEAST_CHARACTERS - 1).select(F.col("word").alias("suggestion"), "n_products", F.explode(_shortened(F.col("word"))).alias("part"))
    near = asked.join(index.hint("merge"), "part").select("word", "suggestion", "n_products").distinct().where(one_slip(F.col("word"), F.col("suggestion")))
    best = near.groupBy("word").agg(F.min(F.struct((-F.col("n_products")).alias("order"), "suggestion", "n_products")).alias("best"))
    return unknown.join(best, "word", "left").select("word", "n_judgments", "best.suggestion", "best.n_products")
