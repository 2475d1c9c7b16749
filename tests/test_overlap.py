"""Overlaps, TF-IDF products and cosines of whole batches against counting row by row."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from searchmatch.operators import overlap


def test_overlap_matches_counting(spark):
    draw = random.Random(3)
    lists = lambda: draw.choice([None, [], *[[draw.choice("abcdefgh") for _ in range(draw.randint(1, 9))] for _ in range(6)]])
    rows = [(i, lists(), lists()) for i in range(300)]
    query_idf, text_idf = np.arange(1.0, 6.0), np.arange(2.0, 7.0)
    q, t = (overlap.with_hashes(F.col(c), 5) for c in "qt")
    frame = spark.createDataFrame(rows, "id int, q array<string>, t array<string>")
    found = frame.select("id", overlap.overlap(query_idf, text_idf)(*q, *t).alias("both"), overlap.measures(text_idf)(*t).alias("own")).collect()
    bucket = {r.s: r.b for r in spark.createDataFrame([(s,) for s in "abcdefgh"], "s string").select("s", F.pmod(F.hash("s"), F.lit(5)).alias("b")).collect()}
    assert len(found) == len(rows)
    for r in found:
        a, b = (Counter(x or []) for x in rows[r.id][1:])
        assert (r.both.common, r.both.shared, r.own.different) == ((a & b).total(), len(a & b), len(b))
        x, y = Counter(), Counter()
        for counts, weights in ((a, x), (b, y)):
            for s, n in counts.items():
                weights[bucket[s]] += n
        assert math.isclose(r.both.dot, sum(x[i] * query_idf[i] * y[i] * text_idf[i] for i in x))
        assert math.isclose(r.own.norm, math.sqrt(sum((n * text_idf[i]) ** 2 for i, n in y.items())))


def test_cosines_of_vectors(spark):
    rows = [(1, [1.0, 0.0], [2.0, 0.0]), (2, None, [1.0, 1.0]), (3, [0.0, 0.0], [1.0, 1.0]), (4, [1.0, 0.0], [-3.0, 0.0]), (5, [1.0, 1.0], [1.0, 0.0])]
    frame = spark.createDataFrame(rows, "id int, a array<double>, b array<double>")
    found = {r.id: r.c for r in frame.select("id", overlap.vector_cosine(F.col("a"), F.col("b")).alias("c")).collect()}
    assert found == {1: 1.0, 2: 0.0, 3: 0.0, 4: -1.0, 5: found[5]} and math.isclose(found[5], math.sqrt(0.5))
