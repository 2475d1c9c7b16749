"""Metrics, ranking areas, silhouettes and clustering on small hand-made inputs."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from searchmatch.functions.labels import binarize, threshold_prediction


def test_cuts_are_inclusive_for_labels_and_strict_for_scores(spark):
    df = spark.createDataFrame([(1.99, 0.1), (2.0, 0.11), (3.0, float("nan"))], "label double, score double")
    rows = df.select(binarize(F.col("label")).alias("b"), threshold_prediction(F.col("score")).alias("p")).collect()
    assert [r.b for r in rows] == [0.0, 1.0, 1.0]
    assert [r.p for r in rows] == [0, 1, 0]


def _brute_auc(points):
    pos = [s for s, y in points if y == 1]
    neg = [s for s, y in points if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _brute_pr(points):
    n_pos = sum(y for _, y in points)
    area, prev_r, prev_p = 0.0, 0.0, None
    for t in sorted({s for s, _ in points}, reverse=True):
        tp = sum(1 for s, y in points if s >= t and y == 1)
        fp = sum(1 for s, y in points if s >= t and y == 0)
        r, p = tp / n_pos, tp / (tp + fp)
        if prev_p is None:
            prev_p = p
        area += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    return area
