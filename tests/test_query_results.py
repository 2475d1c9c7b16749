"""Results of the text, pair, embedding and model jobs, worked out again from the tables they build on."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from plain_pipeline import bucket
from searchmatch.functions.similarity import BALANCED
from searchmatch.plans import learning, pairs, text


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def stems(spark, data):
    """Stem lists of each title, by judgment id."""
    return {r.doc_key: r.stems for r in text.stemmed_tokens(spark, data).where("field = 'title'").collect()}


def test_hashed_counts_weights_and_norms(spark, data, stems):
    counts = defaultdict(dict)
    for r in text.hashed_term_counts(spark, data).where("field = 'title'").collect():
        counts[r.doc_key][r.bucket] = r["count"]
    assert len(counts) > 50
    for key, found in counts.items():
        assert found == Counter(map(bucket, stems[key]))
    idf = {r.bucket: r.idf for r in text.idf_statistics(spark, data).where("field = 'title'").collect()}
    squares = Counter()
    for r in text.tfidf_vectors(spark, data).where("field = 'title'").collect():
        assert r.weight == pytest.approx(counts[r.doc_key][r.bucket] * idf[r.bucket])
        squares[r.doc_key] += r.weight**2
    for r in text.tfidf_vector_norms(spark, data).collect():
        assert r.title_norm == pytest.approx(math.sqrt(squares[r.id]))


def test_vocabulary_tables(spark, data, stems):
    usable = {r.id for r in text.tfidf_vector_norms(spark, data).collect()}
    lists = [s for key, s in stems.items() if key in usable and s is not None]
    documents = Counter(stem for s in lists for stem in set(s))
    found = text.unhashed_idf_statistics(spark, data).where("field = 'title'").collect()
    assert {r.stem: r.df for r in found} == documents
    for r in found:
        assert r.n_docs == len(lists) and r.idf == pytest.approx(math.log((len(lists) + 1) / (r.df + 1)))
    size = text.approx_vocabulary_size(spark, data).where("field = 'title'").first()
    assert size.n_tokens == sum(map(len, lists))
    assert size.approx_distinct == pytest.approx(len(documents), rel=0.05)
    expected = defaultdict(lambda: [set(), 0])
    for r in text.stem_vocabulary(spark, data).collect():
        expected[bucket(r.stem)][0].add(r.stem)
        expected[bucket(r.stem)][1] += r.n_occurrences
    collisions = {r.bucket: (r.n_stems, r.n_occurrences) for r in text.hash_bucket_collisions(spark, data).collect()}
    assert collisions == {b: (len(s), n) for b, (s, n) in expected.items()}


@pytest.mark.parametrize("job", [learning.decision_tree_regression_all16, learning.random_forest_regression_all16, learning.gbt_regression_all16])
def test_regressions_predict_each_test_pair(spark, data, job):
    found = job(spark, data).toPandas()
    baseline = pairs.mean_baseline_mse(spark, data).first()
    assert len(found) == baseline.n_test
    assert np.isfinite(found.prediction).all()
    assert ((found.label - found.prediction) ** 2).mean() < 2 * baseline.mse


def test_cross_validation_picks_the_smallest_error(spark, data):
    rows = learning.cross_validate_ridge(spark, data).collect()
    assert all(r.mean_mse == pytest.approx(sum(r.fold_mse) / 3) for r in rows)
    assert [r.mean_mse for r in rows if r.best] == [min(r.mean_mse for r in rows)]


def test_regression_sweep_scores_every_feature_set(spark, data):
    rows = learning.regression_sweep(spark, data).collect()
    baseline = pairs.mean_baseline_mse(spark, data).first()
    assert sorted(r.set_id for r in rows) == list(range(1, 26))
    assert {(r.n_train, r.n_test) for r in rows} == {(baseline.n_train, baseline.n_test)}
    assert all(math.isfinite(r.mse) and r.mse >= 0 for r in rows)


def test_clustering_sweep_has_two_centres_for_every_feature_set(spark, data):
    rows = {r.set_id: r for r in learning.clustering_sweep(spark, data).collect()}
    centres = learning.clustering_sweep_centers(spark, data).collect()
    assert sorted(rows) == list(range(26))
    assert sorted((r.set_id, r.cluster) for r in centres) == [(k, cluster) for k in range(26) for cluster in (0, 1)]
    assert all(len(r.center) == rows[r.set_id].width for r in centres)
    for row in rows.values():
        assert -1 <= row.silhouette <= 1
        assert row.aligned_accuracy == max(row.raw_accuracy, 1 - row.raw_accuracy)
