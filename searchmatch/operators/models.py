"""Train/test splits, feature sets, and the MLlib models fitted on them.

Splits hash the judgment id, so they repeat on any cluster layout and every
pair of one judgment lands on the same side. Models are MLlib estimators with
their settings pinned; fitted models stay in memory and results come back as
tables.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans, LDA
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT_SEED = 12345
TRAIN_SHARE = 0.6
FOLD_SEED = 777
MODEL_SEED = 42

_TFIDF = ("title_tfidf", "search_tfidf")
_W2V = ("title_w2v", "search_w2v")
_TITLE3 = ("cos_title_t", "cos_title_w", "jacc_title")
_SIM9 = (
    "cos_title_t", "cos_desc_t", "cos_attr_t", "cos_title_w", "cos_desc_w", "cos_attr_w",
    "jacc_title", "jacc_desc", "jacc_attr",
)
_ALL16 = _SIM9 + (
    "comm_title", "comm_desc", "comm_attr", "query_length", "title_ratio", "desc_ratio", "attr_ratio",
)

# The numbered feature sets of the original experiments, in column order.
FEATURE_SETS = {
    0: _TFIDF,
    1: _W2V,
    2: ("cos_title_t",),
    3: ("cos_title_w",),
    4: ("jacc_title",),
    5: ("cos_title_t",) + _W2V,
    6: ("cos_title_t",) + _W2V + ("jacc_title",),
    7: ("cos_title_t",) + _W2V + ("cos_title_w",),
    8: ("cos_title_w",) + _TFIDF,
    9: ("jacc_title",) + _TFIDF + _W2V,
    10: _TITLE3,
    11: ("cos_title_t", "cos_desc_t", "cos_title_w", "cos_desc_w", "jacc_title", "jacc_desc"),
    12: _SIM9,
    13: _SIM9 + ("comm_title",),
    14: _SIM9 + ("comm_title", "comm_desc"),
    15: _SIM9 + ("comm_title", "comm_desc", "comm_attr"),
    16: _SIM9 + ("query_length",),
    17: _SIM9 + ("title_ratio",),
    18: _SIM9 + ("title_ratio", "desc_ratio"),
    19: _SIM9 + ("title_ratio", "desc_ratio", "attr_ratio"),
    20: _ALL16,
    21: _TITLE3 + _W2V,
    22: _ALL16 + _W2V,
    23: ("cos_title_t",) + _TFIDF,
    24: ("cos_title_w",) + _W2V,
    25: _TITLE3 + _TFIDF,
}

# Saved-table columns holding the MLlib vector form of the sparse TF-IDF features.
VECTOR_COLUMNS = {"title_tfidf": "title_tfidf_vec", "search_tfidf": "search_tfidf_vec"}
# Dense word-vector features, kept as arrays and turned into vectors when assembled.
ARRAY_COLUMNS = ("title_w2v", "search_w2v")
VECTOR_WIDTHS = {"title_tfidf": 10_000, "search_tfidf": 10_000, "title_w2v": 100, "search_w2v": 100}


class UnknownFeatureSet(KeyError):
    """A feature set id outside 0 to 25."""


def feature_set(set_id: int) -> tuple[str, ...]:
    if set_id not in FEATURE_SETS:
        raise UnknownFeatureSet(f"no feature set {set_id}")
    return FEATURE_SETS[set_id]


def set_width(set_id: int) -> int:
    return sum(VECTOR_WIDTHS.get(c, 1) for c in feature_set(set_id))


def positions(columns: tuple[str, ...], chosen: tuple[str, ...]) -> list[int]:
    """Places of the ``chosen`` columns' entries in the vector that ``columns`` assemble to."""
    places, start = {}, 0
    for column in columns:
        width = VECTOR_WIDTHS.get(column, 1)
        places[column] = range(start, start + width)
        start += width
    return [place for column in chosen for place in places[column]]


def assemble(df: DataFrame, columns: tuple[str, ...], out: str = "features") -> DataFrame:
    """Concatenate ``columns`` into one vector, in order.

    Scalars go in as they are, TF-IDF features by their saved sparse vector
    column, and word-vector arrays as dense vectors (a missing embedding as
    zeros).
    """
    inputs = []
    for c in columns:
        if c in ARRAY_COLUMNS:
            tmp = f"_{c}_vec"
            width = VECTOR_WIDTHS[c]
            df = df.withColumn(
                tmp, array_to_vector(F.coalesce(F.col(c), F.array_repeat(F.lit(0.0), width)))
            )
            inputs.append(tmp)
        else:
            inputs.append(VECTOR_COLUMNS.get(c, c))
    return VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="error").transform(df)


def unit_hash(id_col: Column, seed: int) -> Column:
    """First 8 hex digits of md5('<id>:<seed>') as an unsigned 32-bit number."""
    text = F.concat(id_col.cast("string"), F.lit(f":{seed}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def split_side(id_col: Column, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> Column:
    """'train' when hash / 2^32 < train_share, else 'test'."""
    return F.when(unit_hash(id_col, seed) / F.lit(2.0**32) < F.lit(train_share), F.lit("train")).otherwise(
        F.lit("test")
    )


def fold_of(id_col: Column, folds: int = 3, seed: int = FOLD_SEED) -> Column:
    return F.pmod(unit_hash(id_col, seed), F.lit(folds)).cast("int")


def ridge(reg_param: float = 0.1, num_features: int = 16, n_rows: int | None = None) -> LinearRegression:
    """Ridge regression on standardized features and label.

    The penalty is ``reg_param / (2 s_y) * sum((b_j s_j)^2)`` with sample
    standard deviations. Narrow inputs use the exact normal equations, which
    are one pass over the data; that solver standardizes with population
    deviations, so the penalty is rescaled by sqrt((n - 1) / n) to give the
    same minimiser. Inputs wider than the normal equations allow use L-BFGS
    with the original settings (100 iterations, tolerance 1e-6).
    """
    if num_features <= 4096 and n_rows is not None and n_rows > 1:
        return LinearRegression(
            featuresCol="features",
            labelCol="label",
            solver="normal",
            regParam=reg_param / math.sqrt((n_rows - 1) / n_rows),
            elasticNetParam=0.0,
            standardization=True,
        )
    return LinearRegression(
        featuresCol="features",
        labelCol="label",
        solver="l-bfgs",
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=True,
        maxIter=100,
        tol=1e-6,
    )


def regressor(name: str, num_features: int = 16, seed: int = MODEL_SEED, n_rows: int | None = None):
    """The four regressors of the sweep with the original settings."""
    if name == "linear":
        return ridge(0.1, num_features, n_rows)
    if name == "tree":
        return DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=5, maxBins=32, seed=seed)
    if name == "forest":
        return RandomForestRegressor(
            featuresCol="features",
            labelCol="label",
            maxDepth=10,
            maxBins=32,
            numTrees=20,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
    if name == "gbt":
        return GBTRegressor(
            featuresCol="features", labelCol="label", maxIter=20, maxDepth=5, stepSize=0.1, maxBins=32, seed=seed
        )
    raise ValueError(f"unknown model {name!r}")


def kmeans(k: int = 2, seed: int = MODEL_SEED, width: int = 16) -> KMeans:
    """k-means with the original settings.

    Wide, sparse feature sets (the TF-IDF sets) use the row solver: the block
    solver would pack rows into dense blocks of width ``width``.
    """
    return KMeans(
        featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=20, tol=1e-4,
        initMode="k-means||", initSteps=2, distanceMeasure="euclidean",
        solver="row" if width > 1000 else "auto",
    )


def bisecting_kmeans(k: int = 2, seed: int = 1) -> BisectingKMeans:
    return BisectingKMeans(
        featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=20, distanceMeasure="euclidean"
    )


def gaussian_mixture(k: int = 2, seed: int = MODEL_SEED) -> GaussianMixture:
    return GaussianMixture(
        featuresCol="features", predictionCol="_gmm_cluster", probabilityCol="_prob",
        k=k, maxIter=100, tol=0.01, seed=seed,
    )


def lda(k: int = 10, seed: int = MODEL_SEED) -> LDA:
    return LDA(featuresCol="tf", k=k, seed=seed, maxIter=20, subsamplingRate=1.0, topicDistributionCol="_topics")
