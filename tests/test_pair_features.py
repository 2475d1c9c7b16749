"""Every exact pair feature against a plain-Python recomputation."""

import math
from collections import Counter

from plain_pipeline import PlainPipeline, bucket
from searchmatch.functions.text import english_stop_words
from searchmatch.plans.corpus import EXACT13, Corpus


def test_bucket_examples():
    assert [bucket(s) for s in ("steel", "bracket", "bolt", "")] == [1062, 6312, 7090, 3372]


def _key(r):
    return (r["id"], r["product_uid"], r["comm_desc"], round(r["cos_desc_t"], 9), round(r["jacc_desc"], 9))


def test_pair_features_match_plain_pipeline(spark, data_root):
    data = f"{data_root}/odd"
    expected = sorted(PlainPipeline(data, english_stop_words()).pair_features(), key=_key)
    got = sorted((r.asDict() for r in Corpus(spark, data).pair_features.collect()), key=_key)
    assert len(got) == len(expected)
    bad = Counter()
    for e, g in zip(expected, got):
        assert (e["id"], e["product_uid"]) == (g["id"], g["product_uid"])
        for f in EXACT13 + ("label",):
            if not math.isclose(float(e[f]), float(g[f]), rel_tol=1e-9, abs_tol=1e-12):
                bad[f] += 1
    assert dict(bad) == {}


def test_pair_feature_laws(spark, data_root):
    pf = Corpus(spark, f"{data_root}/odd").pair_features
    rows = pf.collect()
    for r in rows:
        assert 0 <= r.jacc_title <= 0.5 and 0 <= r.jacc_desc <= 0.5 and 0 <= r.jacc_attr <= 0.5
        assert 0 <= r.title_ratio <= 1 and 0 <= r.desc_ratio <= 1 and 0 <= r.attr_ratio <= 1
        assert -1e-12 <= r.cos_title_t <= 1 + 1e-12 and -1e-12 <= r.cos_desc_t <= 1 + 1e-12
        assert r.comm_title <= r.query_length


def test_idf_statistics_match_plain_pipeline(spark, data_root):
    data = f"{data_root}/odd"
    pp = PlainPipeline(data, english_stop_words())
    valid = pp.valid()
    title = [(pp.stems(r["product_title"]), 1) for r in valid.values()]
    idf_title, n_title, df_title = pp.idf(title)
    rows = {
        r.bucket: r
        for r in Corpus(spark, data).idf_statistics.where("field = 'title'").collect()
    }
    assert len(rows) == 10_000
    assert all(r.n_docs == n_title for r in rows.values())
    for b in range(10_000):
        assert rows[b].df == df_title.get(b, 0)
        assert math.isclose(rows[b].idf, idf_title[b], rel_tol=1e-12)
