"""Jobs that fit MLlib models on the feature table and score them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchmatch.operators import cross_products, evaluation, models, weighting
from searchmatch.operators.models import assemble, feature_set, fold_of, set_width, split_side
from searchmatch.operators.skew import hot_keys
from searchmatch.plans.corpus import Corpus, corpus_for
from searchmatch.plans.scoring import stem_new_texts
from searchmatch.plans.workspace import Workspace
from searchmatch.sources.tables import read_table


def _features(spark, data_dir, set_id: int = 20) -> DataFrame:
    """All pairs with the vector of a feature set that has scalars only."""
    return assemble(corpus_for(spark, data_dir).scored_pairs, feature_set(set_id))


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    s = df.withColumn("_split", split_side(F.col("id")))
    return s.where(F.col("_split") == "train").drop("_split"), s.where(F.col("_split") == "test").drop("_split")


def _regression(spark, data_dir, name: str) -> DataFrame:
    train, test = _split(_features(spark, data_dir, 20))
    n_train = train.count() if name == "linear" else None
    model = models.regressor(name, 16, n_rows=n_train).fit(train)
    return model.transform(test).select("id", "product_uid", "label", "prediction")


def linear_regression_all16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression (penalty 0.1, standardized) of the label on the 16 features."""
    return _regression(spark, data_dir, "linear")


def decision_tree_regression_all16(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression tree of depth 5 on the 16 features."""
    return _regression(spark, data_dir, "tree")


def random_forest_regression_all16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty regression trees of depth 10 on the 16 features."""
    return _regression(spark, data_dir, "forest")


def gbt_regression_all16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty boosted trees of depth 5 on the 16 features."""
    return _regression(spark, data_dir, "gbt")


#: Feature sets that a sweep fits at once. MLlib keeps each fit's rows in memory while they fit, else on disk.
SWEEP_WORKERS = 4


def _in_parallel(task, items, workers: int = SWEEP_WORKERS) -> list:
    """Run ``task`` over ``items`` from ``workers`` driver threads, keeping input order.

    Each fit is a chain of small Spark jobs; submitting several at once keeps
    the executors busy between one fit's iterations.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(task, items))


def regression_sweep(spark: SparkSession, data_dir: str, model: str = "linear") -> DataFrame:
    """Test mean squared error of one model for each feature set 1 to 25.

    The ridge model needs no more than sums of products of features. These are taken once for all sets
    without TF-IDF vectors, and each of those sets is solved from its part of them.
    """
    # The saved feature table is read back for each other set, pruned to that set's columns.
    ft = corpus_for(spark, data_dir).feature_table.withColumn("_split", split_side(F.col("id")))
    sums = {}
    if model == "linear":
        narrow = [set_id for set_id in range(1, 26) if not set(feature_set(set_id)) & set(models.VECTOR_COLUMNS)]
        columns = tuple(dict.fromkeys(c for set_id in narrow for c in feature_set(set_id)))
        sums = cross_products.by_side(assemble(ft, columns), "features", "label", "_split")
        sizes = {side: int(total[0, 0]) for side, total in sums.items()}
    else:
        narrow = []
        sizes = {r["_split"]: r["count"] for r in ft.groupBy("_split").count().collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)

    def error_of(set_id: int):
        if not n_train or not n_test:
            return None
        if set_id in narrow:
            chosen = models.positions(columns, feature_set(set_id))
            return cross_products.squared_error(sums["test"], chosen, *cross_products.ridge(sums["train"], chosen, 0.1))
        data = assemble(ft, feature_set(set_id)).select("label", "features", "_split")
        fitted = models.regressor(model, set_width(set_id), n_rows=n_train).fit(data.where("_split = 'train'"))
        tested = fitted.transform(data.where("_split = 'test'"))
        return float(tested.agg(F.avg((F.col("label") - F.col("prediction")) ** 2)).first()[0])

    rows = [(model, set_id, n_train, n_test, mse) for set_id, mse in zip(range(1, 26), _in_parallel(error_of, range(1, 26)))]
    return spark.createDataFrame(rows, "model string, set_id int, n_train bigint, n_test bigint, mse double")


def relevance_model(corpus: Corpus) -> LinearRegressionModel:
    """Ridge regression of the graded label on the 16 features of all judged pairs, fitted once and saved."""

    def fit():
        pairs = assemble(corpus.scored_pairs, feature_set(20)).select("label", "features")
        return models.ridge(0.1, 16, pairs.count()).fit(pairs)

    return corpus.ws.model("ridge_all_pairs", fit, LinearRegressionModel.load)


def _predictions(corpus: Corpus, texts: DataFrame, products: DataFrame, *carry: str) -> DataFrame:
    """The saved model's prediction for each row of ``texts`` with each row of its product.

    ``texts`` and ``products`` are as for ``Corpus.exact_features``. Nothing is fitted on them.
    """
    hot = hot_keys(texts, "product_uid", int(corpus.spark.conf.get("spark.sql.shuffle.partitions")))
    exact = corpus.exact_features(texts, products, hot, *carry)
    embedded = corpus.embedded_pairs(texts, products, hot, corpus.word_models()).select("id", "desc_row", "cos_title_w", "cos_desc_w", "cos_attr_w")
    return relevance_model(corpus).transform(assemble(exact.join(embedded.hint("merge"), ["id", "desc_row"]), feature_set(20)))


def predict_pending_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graded relevance that the judged pairs' model expects for every pending pair.

    Document frequencies, word vectors and the model come from judged data alone and are saved, so later
    pending pairs are scored without any fit. A product with several descriptions gets their mean.
    """
    c = corpus_for(spark, data_dir)
    save = c.ws.saver("pending_relevance")
    pending = read_table(spark, data_dir, "pending_pairs").dropDuplicates(["id"])
    fields = {"title_stems": "product_title", "query_stems": "search_term"}
    texts = save(stem_new_texts(pending, ["id"], fields, ["product_uid"]), "texts")
    products = save(c.product_texts_of(texts.select("product_uid").distinct()), "products")
    # rounded, as the order of a sum can change its last digits
    return _predictions(c, texts, products).groupBy("id", "product_uid").agg(F.round(F.avg("prediction"), 12).alias("prediction"))


class TrainingSearches(Corpus):
    """The judgments of a corpus whose searches are on the training side, with all products.

    A search is its different stems in order, so its spelling, case and word order don't matter.
    """

    def __init__(self, whole: Corpus):
        super().__init__(whole.spark, whole.data_dir, Workspace(whole.spark, whole.ws.path("training_searches")), whole.num_buckets, whole.seed, whole.word2vec_partitions)
        self.whole = whole

    @cached_property
    def sides(self) -> DataFrame:
        """(id, search, side) of every judgment."""
        words = F.array_sort(F.array_remove(F.array_distinct("query_stems"), ""))
        search = F.coalesce(F.array_join(words, " "), F.lit(""))
        build = lambda: self.whole.judgment_stems.select("id", search.alias("search")).withColumn("side", split_side(F.col("search")))
        return self.ws.table("sides", build)

    @property
    def judgments(self) -> DataFrame:
        return self.whole.judgments.join(self.sides.where("side = 'train'"), "id", "left_semi")

    @property
    def known_labels(self) -> DataFrame:
        return self.labelled_stems.select("id", "product_uid", "label", "relevant")

    @property
    def labelled_stems(self) -> DataFrame:
        return self.whole.labelled_stems.join(self.sides.where("side = 'train'"), "id", "left_semi")

    @property
    def judgment_stems(self) -> DataFrame:
        return self.whole.judgment_stems

    @property
    def description_stems(self) -> DataFrame:
        return self.whole.description_stems

    @property
    def attribute_stems(self) -> DataFrame:
        return self.whole.attribute_stems


def evaluate_unseen_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared error of the relevance model on searches that no statistic, word vector or coefficient has seen."""
    whole = corpus_for(spark, data_dir)
    known = TrainingSearches(whole)
    texts = known.ws.table("test_texts", lambda: whole.labelled_stems.join(known.sides.where("side = 'test'").drop("side"), "id"))
    products = known.product_texts_of(whole.descriptions.select("product_uid").join(texts, "product_uid", "left_semi").distinct())
    train = known.title_coverage.agg(F.count("*").alias("n"), F.avg("label").alias("mean")).first()
    test = texts.select("product_uid", "search", "label").join(whole.descriptions.select("product_uid").hint("merge"), "product_uid")
    sizes = test.agg(F.count("*").alias("n"), F.count_distinct("search").alias("searches")).first()
    errors = (None, None)
    if train["n"] and sizes["n"]:
        scored = _predictions(known, texts, products, "label")
        errors = scored.agg(F.avg((F.col("label") - train["mean"]) ** 2), F.avg((F.col("label") - F.col("prediction")) ** 2)).first()
    row = (train["n"], sizes["n"], sizes["searches"], *errors)
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, n_test_searches bigint, baseline_mse double, mse double")


def cross_validate_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold cross-validation of the ridge penalty on the training side.

    Each fold's summed products are taken in one pass; all fits and errors come from them.
    """
    train, _ = _split(_features(spark, data_dir, 20))
    sums = cross_products.by_side(train.withColumn("_fold", fold_of(F.col("id")).cast("string")), "features", "label", "_fold")
    chosen, rows = list(range(16)), []
    for reg in (0.01, 0.1, 1.0):
        errors = []
        for fold in "012":
            others = sum(total for name, total in sums.items() if name != fold)
            errors.append(cross_products.squared_error(sums[fold], chosen, *cross_products.ridge(others, chosen, reg)))
        rows.append((reg, errors, sum(errors) / 3.0))
    best = min(rows, key=lambda r: (r[2], -r[0]))
    out = [(r[0], r[1], r[2], r is best) for r in rows]
    return spark.createDataFrame(out, "reg_param double, fold_mse array<double>, mean_mse double, best boolean")


def _kmeans_model(spark, data_dir):
    """All pairs' features and their two-cluster model, fitted once and saved."""
    c = corpus_for(spark, data_dir)
    data = _features(spark, data_dir, 20)
    return data, c.ws.model("kmeans_all16", lambda: models.kmeans(2, seed=c.seed).fit(data), KMeansModel.load)


def kmeans_all16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two k-means clusters of all pairs on the 16 unscaled features."""
    data, model = _kmeans_model(spark, data_dir)
    return model.transform(data).select("id", "product_uid", F.col("cluster").cast("int"))


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres and sizes of the two k-means clusters."""
    data, model = _kmeans_model(spark, data_dir)
    sizes = {r["cluster"]: r["n"] for r in model.transform(data).groupBy("cluster").agg(F.count("*").alias("n")).collect()}
    rows = [(i, [float(x) for x in c], int(sizes.get(i, 0))) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, center array<double>, size bigint")


def bisecting_kmeans_all16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two clusters by bisecting k-means (seed 1) on the 16 features."""
    data = _features(spark, data_dir, 20)
    model = models.bisecting_kmeans(2, 1).fit(data)
    return model.transform(data).select("id", "product_uid", F.col("cluster").cast("int"))


def gaussian_mixture_sim9(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft two-component Gaussian mixture over the nine similarities."""
    c = corpus_for(spark, data_dir)
    data = _features(spark, data_dir, 12)
    model = models.gaussian_mixture(2, c.seed).fit(data)
    p = vector_to_array(F.col("_prob"))
    return model.transform(data).select(
        "id",
        "product_uid",
        F.when(p[1] > p[0], F.lit(1)).otherwise(F.lit(0)).alias("cluster"),
        p.alias("probability"),
    )


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters compared with binary relevance, raw and after aligning ids."""
    data, model = _kmeans_model(spark, data_dir)
    clustered = model.transform(data).select("relevant", F.col("cluster").cast("double").alias("cluster"))
    counts = evaluation.confusion_counts(clustered, "relevant", "cluster")
    metrics = evaluation.with_binary_metrics(counts)
    w, _, _ = evaluation.weighted_f1_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return metrics.select(
        "tp",
        "fp",
        "fn",
        "tn",
        F.col("accuracy").alias("raw_accuracy"),
        F.greatest(F.col("accuracy"), 1 - F.col("accuracy")).alias("aligned_accuracy"),
        "precision",
        "recall",
        "f1",
        w.alias("weighted_f1"),
    )


def _clustering_sweep(spark, data_dir, name: str, estimator_for) -> tuple[list, list]:
    """Fit ``estimator_for(width)`` on every feature set and score it against relevance.

    Results are kept on the corpus, so the centres and the scores of one sweep
    come from the same 26 fits.
    """
    corpus = corpus_for(spark, data_dir)
    cache = corpus.__dict__.setdefault("_sweeps", {})
    if name in cache:
        return cache[name]
    columns = {models.VECTOR_COLUMNS.get(c, c) for set_id in range(26) for c in feature_set(set_id)}
    # read once for all sets; on disk, so that memory stays free for the fits
    ft = corpus.feature_table.select("relevant", *sorted(columns)).persist(StorageLevel.DISK_ONLY)
    n_rows = ft.count()

    def fit_one(set_id: int):
        data = assemble(ft, feature_set(set_id)).select("relevant", "features")
        model = estimator_for(set_width(set_id)).fit(data)
        clustered = model.transform(data).withColumn("cluster", F.col("cluster").cast("double"))
        agreement = F.avg((F.col("cluster") == F.col("relevant")).cast("double"))
        acc, n_groups = clustered.agg(agreement, F.count_distinct("cluster")).first()
        sil = evaluation.silhouette(clustered, "features", "cluster", n_groups)
        centers = [(set_id, i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
        return (set_id, set_width(set_id), n_rows, sil, float(acc), float(max(acc, 1 - acc))), centers

    try:
        results = _in_parallel(fit_one, range(26))
    finally:
        ft.unpersist()
    rows = [r for r, _ in results]
    centers = [c for _, cs in results for c in cs]
    cache[name] = (rows, centers)
    return rows, centers


_SWEEP_SCHEMA = "set_id int, width int, n_rows bigint, silhouette double, raw_accuracy double, aligned_accuracy double"


def clustering_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means (k = 2) on each feature set 0 to 25, compared with binary relevance."""
    seed = corpus_for(spark, data_dir).seed
    rows, _ = _clustering_sweep(spark, data_dir, "kmeans", lambda width: models.kmeans(2, seed, width))
    return spark.createDataFrame(rows, _SWEEP_SCHEMA)


def bisecting_clustering_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisecting k-means (k = 2, seed 1) on each feature set 0 to 25."""
    rows, _ = _clustering_sweep(spark, data_dir, "bisecting", lambda width: models.bisecting_kmeans(2, 1))
    return spark.createDataFrame(rows, _SWEEP_SCHEMA)


def clustering_sweep_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two k-means centres of each feature set 0 to 25."""
    seed = corpus_for(spark, data_dir).seed
    _, centers = _clustering_sweep(spark, data_dir, "kmeans", lambda width: models.kmeans(2, seed, width))
    return spark.createDataFrame(centers, "set_id int, cluster int, center array<double>")


def lda_description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-topic mixtures of description rows from their hashed term counts."""
    c = corpus_for(spark, data_dir)
    docs = c.description_stems.where(F.col("desc_stems").isNotNull() & (F.size("desc_stems") > 0))
    tf = weighting.add_term_counts(docs, "desc_stems", "tf", c.num_buckets).sortWithinPartitions("desc_row")
    model = models.lda(10, c.seed).fit(tf)
    return model.transform(tf).select("product_uid", vector_to_array("_topics").alias("topic_mix"))

