"""Words and searches that belong together because people judged the same products relevant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _top(rows: DataFrame, key: str, other: str, k: int) -> DataFrame:
    """``rows`` with ``rank``: the ``k`` highest scores of each ``key``, ties by ``other``."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), other))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)


def stand_ins(judged: DataFrame, k: int) -> DataFrame:
    """The title words that stand for a search word where relevant titles lack it.

    ``judged`` has one row per relevant judgment with the arrays ``query`` and ``title`` of different
    words. A couple's score is the log-likelihood ratio of "the search word is missed" and "the title has
    the stand-in"; couples that meet less often than by chance are left out.
    """
    n = judged.count()
    missed = judged.select(F.array_except("query", "title").alias("missed"), "title")
    both = missed.select(F.explode("missed").alias("word"), "title").select("word", F.explode("title").alias("stand_in"))
    both = both.groupBy("word", "stand_in").agg(F.count("*").alias("n_both"))
    words = missed.select(F.explode("missed").alias("word")).groupBy("word").agg(F.count("*").alias("n_missed"))
    titles = judged.select(F.explode("title").alias("stand_in")).groupBy("stand_in").agg(F.count("*").alias("n_title"))
    counted = both.join(words, "word").join(titles, "stand_in").where(F.col("n_both") * n > F.col("n_missed") * F.col("n_title"))
    m, t, b = (F.col(c).cast("double") for c in ("n_missed", "n_title", "n_both"))
    cells = [(b, m, t), (m - b, m, n - t), (t - b, n - m, t), (n - m - t + b, n - m, n - t)]
    parts = [F.when(cell > 0, cell * F.log(cell * n / (row * column))).otherwise(0.0) for cell, row, column in cells]
    scored = counted.withColumn("score", F.round(2 * (parts[0] + parts[1] + parts[2] + parts[3]), 6))
    return _top(scored, "word", "stand_in", k).select("word", "rank", "stand_in", "n_missed", "n_both", "score")


def related(answers: DataFrame, k: int) -> DataFrame:
    """Searches that at least two products answer together, the ``k`` closest of each.

    ``answers`` has the different pairs of search and product. The score is the share of common products
    in all of both. A search's most popular product can't be the rarer of two shared ones, so it brings
    no candidates: a product that answers almost every search never pairs them all.
    """
    popular = answers.groupBy("product").agg(F.count("*").alias("n_searches"))
    order = Window.partitionBy("search").orderBy(F.desc("n_searches"), "product")
    placed = answers.join(popular, "product").withColumn("is_last", F.row_number().over(order) == 1)
    rest, last = placed.where("not is_last").select("search", "product"), placed.where("is_last").select("search", "product")
    found = rest.join(rest.withColumnRenamed("search", "related"), "product").where("search < related")
    counted = found.groupBy("search", "related").agg(F.count("*").alias("n_rest"))
    # of all shared products, only the most popular one can be the last of either search
    more = last.withColumnRenamed("product", "last_product")
    tails = counted.join(more, "search").join(more.toDF("related", "related_last"), "related")
    own = answers.select("search", "product", F.lit(1).alias("has"))
    tails = tails.join(own.toDF("related", "last_product", "first_shared"), ["related", "last_product"], "left")
    tails = tails.join(own.toDF("search", "related_last", "second_shared"), ["search", "related_last"], "left")
    shared = tails.withColumn("n_shared", F.col("n_rest") + F.coalesce("first_shared", "second_shared", F.lit(0))).where("n_shared > 1")
    sizes = answers.groupBy("search").agg(F.count("*").alias("size"))
    sized = shared.join(sizes, "search").join(sizes.toDF("related", "related_size"), "related")
    score = F.col("n_shared") / (F.col("size") + F.col("related_size") - F.col("n_shared"))
    scored = sized.select("search", "related", "n_shared", score.alias("score"))
    both = scored.union(scored.select("related", "search", "n_shared", "score"))
    return _top(both, "search", "related", k).select("search", "rank", "related", "n_shared", "score")
