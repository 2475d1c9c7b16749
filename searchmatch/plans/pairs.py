"""Jobs over (judgment, description row) pairs: overlap, coverage, cosines, thresholds."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchmatch.functions import similarity as S
from searchmatch.operators import evaluation
from searchmatch.operators.models import split_side
from searchmatch.plans.corpus import EXACT13, corpus_for


def _pairs(spark, data_dir) -> DataFrame:
    return corpus_for(spark, data_dir).pair_features


def _blocks(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def common_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query stems shared with title, description and attributes, as multisets."""
    return _pairs(spark, data_dir).select("id", "product_uid", "comm_title", "comm_desc", "comm_attr")


def bag_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap over summed lengths for title, description and attributes."""
    return _pairs(spark, data_dir).select("id", "product_uid", "jacc_title", "jacc_desc", "jacc_attr")


def set_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """True set Jaccard index of query stems with each product field."""
    return _pairs(spark, data_dir).select("id", "product_uid", "sjacc_title", "sjacc_desc", "sjacc_attr")


def query_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of query stems of every usable judgment."""
    ls = corpus_for(spark, data_dir).labelled_stems
    return ls.select("id", S.token_count(F.col("query_stems")).alias("query_length"))


def query_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of query stems found in title, description and attributes."""
    return _pairs(spark, data_dir).select("id", "product_uid", "title_ratio", "desc_ratio", "attr_ratio")


def tfidf_cosines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of the query TF-IDF vector with the title, description and attribute vectors."""
    return _pairs(spark, data_dir).select("id", "product_uid", "cos_title_t", "cos_desc_t", "cos_attr_t")


def blended_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three weightings of title, description and attribute TF-IDF cosines."""
    p = _pairs(spark, data_dir)
    t, d, a = F.col("cos_title_t"), F.col("cos_desc_t"), F.col("cos_attr_t")
    return p.select(
        "id",
        "product_uid",
        S.blend(t, d, a, S.BALANCED).alias("balanced"),
        S.blend(t, d, a, S.TITLE_HEAVY).alias("title_heavy"),
        S.blend(t, d, a, S.PLAIN_SUM).alias("plain_sum"),
    )


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relevant predicted when title coverage is strictly above 0.1."""
    return corpus_for(spark, data_dir).threshold_predictions


def title_coverage_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and F1 of the coverage threshold."""
    preds = corpus_for(spark, data_dir).threshold_predictions
    return evaluation.with_binary_metrics(evaluation.confusion_counts(preds, "relevant", "prediction"))


def threshold_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs the coverage threshold gets wrong, with their original texts."""
    c = corpus_for(spark, data_dir)
    wrong = c.threshold_predictions.where(F.col("prediction").cast("double") != F.col("relevant"))
    texts = c.valid.select("id", "search_term", "product_title", "label")
    return wrong.join(texts, "id").select(
        "id",
        "product_uid",
        "search_term",
        "product_title",
        "label",
        "title_ratio",
        F.when(F.col("prediction") == 1, F.lit("FP")).otherwise(F.lit("FN")).alias("outcome"),
    )


def threshold_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted F1 of the coverage threshold and the F1 of each class."""
    counts = evaluation.confusion_counts(corpus_for(spark, data_dir).threshold_predictions, "relevant", "prediction")
    w, f1_rel, f1_irr = evaluation.weighted_f1_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    total = F.col("total")
    return counts.select(
        w.alias("weighted_f1"),
        F.when(total == 0, F.lit(None).cast("double")).otherwise(f1_rel).alias("f1_relevant"),
        F.when(total == 0, F.lit(None).cast("double")).otherwise(f1_irr).alias("f1_irrelevant"),
    )


def title_coverage_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas under the ROC and precision-recall curves of title coverage."""
    preds = corpus_for(spark, data_dir).threshold_predictions
    return evaluation.ranking_areas(preds, "title_ratio", "relevant", _blocks(spark))


# Cuts 0.0, 0.1, ..., 0.9 as the nearest doubles to those decimals.
SWEEP_CUTS = [float(f"0.{i}") for i in range(10)]


def coverage_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and metrics of the title-coverage threshold at ten cuts."""
    preds = corpus_for(spark, data_dir).threshold_predictions
    return evaluation.cut_sweep(preds, "title_ratio", "relevant", SWEEP_CUTS)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each exact feature with the graded label."""
    return evaluation.correlations(_pairs(spark, data_dir), list(EXACT13), "label")


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of each exact feature over all pairs."""
    return evaluation.deciles(_pairs(spark, data_dir), list(EXACT13))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of the ten smallest judgment ids that have a pair."""
    p = _pairs(spark, data_dir)
    first_ids = p.select("id").distinct().orderBy("id").limit(10)
    return p.join(F.broadcast(first_ids), "id").select(
        "id", "product_uid", "label", "query_length", "comm_title", "title_ratio", "cos_title_t"
    )


def isotonic_title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing least-squares calibration of title coverage to the label."""
    return evaluation.isotonic_fit(corpus_for(spark, data_dir).title_coverage, "title_ratio", "label")


def silhouette_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the binary relevance groups over six exact similarities."""
    cols = ["cos_title_t", "cos_desc_t", "cos_attr_t", "jacc_title", "jacc_desc", "jacc_attr"]
    p = _pairs(spark, data_dir)
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(p.select(*cols, "relevant"))
    n = p.count()
    value = evaluation.silhouette(data, "features", "relevant")
    return spark.createDataFrame([(n, value)], "n_points long, silhouette double")


def mean_baseline_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting the training mean label."""
    p = corpus_for(spark, data_dir).title_coverage.select("label", split_side(F.col("id")).alias("split"))
    stats = p.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.avg(F.when(F.col("split") == "train", F.col("label"))).alias("train_mean"),
    ).first()
    n_train, n_test, mean = int(stats["n_train"]), int(stats["n_test"]), stats["train_mean"]
    mse = None
    if n_train > 0 and n_test > 0:
        mse = p.where(F.col("split") == "test").agg(F.avg((F.col("label") - F.lit(mean)) ** 2)).first()[0]
    return spark.createDataFrame(
        [(n_train, n_test, mean, mse)], "n_train long, n_test long, train_mean double, mse double"
    )
