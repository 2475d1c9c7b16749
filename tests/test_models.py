"""Splits, folds and ridge regression against plain computations."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from searchmatch.operators import models


def test_split_matches_md5_rule(spark):
    ids = list(range(1, 400)) + [2**40 + 7]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = {r.id: r.split for r in df.select("id", models.split_side(F.col("id")).alias("split")).collect()}
    for i in ids:
        h = int(hashlib.md5(f"{i}:12345".encode()).hexdigest()[:8], 16)
        assert got[i] == ("train" if h / 2**32 < 0.6 else "test")
    folds = {r.id: r.f for r in df.select("id", models.fold_of(F.col("id")).alias("f")).collect()}
    for i in ids:
        assert folds[i] == int(hashlib.md5(f"{i}:777".encode()).hexdigest()[:8], 16) % 3


def _ridge_closed_form(x, y, lam):
    """Minimise (1/2n)|y - b0 - Xb|^2 + (lam / (2 s_y)) sum (b_j s_j)^2 exactly."""
    n = len(y)
    s = x.std(axis=0, ddof=1)
    s_y = y.std(ddof=1)
    keep = s > 0
    xc = x[:, keep] - x[:, keep].mean(axis=0)
    yc = y - y.mean()
    penalty = np.diag(n * lam / s_y * s[keep] ** 2)
    b = np.linalg.solve(xc.T @ xc + penalty, xc.T @ yc)
    coef = np.zeros(x.shape[1])
    coef[keep] = b
    return coef, y.mean() - x.mean(axis=0) @ coef


def test_ridge_matches_closed_form(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(300):
        a, b = rng.random(), rng.random() * 5
        rows.append((a, b, 1.0, 1 + 2 * a - 0.3 * b + rng.gauss(0, 0.2)))
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    data = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    model = models.ridge(0.1, 3, data.count()).fit(data)
    arr = np.array(rows)
    coef, intercept = _ridge_closed_form(arr[:, :3], arr[:, 3], 0.1)
    assert list(model.coefficients) == pytest.approx(list(coef), rel=1e-6, abs=1e-9)
    assert model.intercept == pytest.approx(intercept, rel=1e-6)
    assert model.coefficients[2] == 0.0
    wide = models.ridge(0.1, 5000).fit(data)
    assert list(wide.coefficients) == pytest.approx(list(coef), rel=1e-3, abs=1e-4)


def test_feature_set_widths():
    assert models.set_width(0) == 20_000
    assert models.set_width(9) == 20_201
    assert models.set_width(20) == 16
    with pytest.raises(models.UnknownFeatureSet):
        models.feature_set(26)
