"""A six-judgment catalogue whose features are worked out by hand."""

import datetime as dt

import pytest

from searchmatch.plans import pairs
from searchmatch.plans.corpus import Corpus

# A made-up catalogue for this test; titles, searches and grades are invented.
JUDGMENTS = [
    (1, 101, "Steel Deck Bolt", "deck bolt", "3"),
    (2, 101, "Steel Deck Bolt", "wood screw", "1.33"),
    (3, 102, "Wood Screw for Wood", "wood wood", "2"),
    (4, 102, "Wood Screw for Wood", "the", "2.33"),
    (5, 103, "Red Paint", "red bolt", "1.67"),
    (6, 104, "Brass Lock", "lock", "3"),
]
DESCRIPTIONS = [(101, "A steel bolt for the deck"), (102, "Screw for wood"), (103, "Paint for a wood deck")]
ATTRIBUTES = [
    (101, "Coat", "Zinc"), (101, "Color", "Steel"), (101, "Color", "Steel"),
    (103, "Color", "Red"), (103, "Color", None),
]

# id: query_length, comm t/d/a, jacc t/d/a, ratio t/d/a, cos t/d/a
EXPECTED = {
    1: (2, (2, 2, 0), (0.4, 0.4, 0), (1, 1, 0), (0.801691, 0.613374, 0)),
    2: (2, (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0)),
    3: (2, (2, 1, 0), (0.4, 0.25, 0), (1, 0.5, 0), (0.894427, 0.383333, 0)),
    4: (0, (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0)),
    5: (2, (1, 0, 1), (0.25, 0, 0.25), (0.5, 0, 0.5), (0.585719, 0, 0.777096)),
}


@pytest.fixture()
def catalogue(spark, scratch_dir):
    when = dt.datetime(2026, 1, 5, 12, 0, 0)
    spark.createDataFrame(
        [(i, p, t, s, r, when) for i, p, t, s, r in JUDGMENTS],
        "id bigint, product_uid bigint, product_title string, search_term string, relevance string, judged_at timestamp",
    ).coalesce(1).write.parquet(f"{scratch_dir}/judgments.parquet")
    spark.createDataFrame(DESCRIPTIONS, "product_uid bigint, product_description string").coalesce(1).write.parquet(
        f"{scratch_dir}/descriptions.parquet"
    )
    spark.createDataFrame(ATTRIBUTES, "product_uid bigint, name string, value string").coalesce(1).write.parquet(
        f"{scratch_dir}/product_attributes.parquet"
    )
    return scratch_dir


def test_features_of_the_catalogue(spark, catalogue):
    rows = {r.id: r for r in Corpus(spark, catalogue).pair_features.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    for i, (ql, comm, jacc, ratio, cos) in EXPECTED.items():
        r = rows[i]
        assert r.query_length == ql
        assert (r.comm_title, r.comm_desc, r.comm_attr) == comm
        assert (r.jacc_title, r.jacc_desc, r.jacc_attr) == pytest.approx(jacc)
        assert (r.title_ratio, r.desc_ratio, r.attr_ratio) == pytest.approx(ratio)
        assert (r.cos_title_t, r.cos_desc_t, r.cos_attr_t) == pytest.approx(cos, abs=1e-6)


def test_evaluation_of_the_catalogue(spark, catalogue):
    ev = pairs.title_coverage_evaluation(spark, catalogue).first()
    assert (ev.tp, ev.fp, ev.fn, ev.tn, ev.total) == (2, 1, 1, 1, 5)
    assert ev.accuracy == pytest.approx(0.6)
    assert (ev.precision, ev.recall, ev.f1) == pytest.approx((2 / 3, 2 / 3, 2 / 3))
    assert pairs.threshold_weighted_f1(spark, catalogue).first().weighted_f1 == pytest.approx(0.6)


def test_title_coverage_builds_no_other_features(spark, catalogue):
    corpus = Corpus(spark, catalogue)
    found = {r.id: r.title_ratio for r in corpus.title_coverage.collect()}
    assert found == {i: ratio[0] for i, (_, _, _, ratio, _) in EXPECTED.items()}
    saved = [name for name in ("vocabulary", "vocabulary_descriptions", "attribute_stems", "idf_description", "idf_attributes", "pair_features") if corpus.ws.is_complete(name)]
    assert saved == []


def test_idf_populations(spark, catalogue):
    stats = Corpus(spark, catalogue).idf_statistics
    n = {r.field: r.n_docs for r in stats.select("field", "n_docs").distinct().collect()}
    assert n == {"title": 6, "query": 6, "description": 3, "attributes": 5}
