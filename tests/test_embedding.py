"""Pooled embeddings, by broadcast and by join, against a calculation by hand."""

import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.sql import functions as F

from searchmatch.functions.similarity import dense_cosine
from searchmatch.operators import embedding
from searchmatch.operators.embedding import add_embedding
from searchmatch.plans.corpus import Corpus


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_pooling(spark, broadcast_bytes):
    rows = [(1, ["a", "b", "a", "unknown"]), (2, ["unknown"]), (3, []), (4, None), (5, ["b"])] + [(i, ["a"]) for i in range(6, 60)]
    docs = spark.createDataFrame(rows, "id bigint, stems array<string>")
    model = Word2Vec(vectorSize=3, minCount=2, seed=1, inputCol="stems", outputCol="v").fit(docs.where("stems is not null and id not in (1, 2)").union(spark.createDataFrame([(0, ["b", "b"])], docs.schema)))
    vectors = {r.word: list(r.vector) for r in model.getVectors().collect()}
    assert set(vectors) == {"a", "b"}
    found = {r.id: r.e for r in add_embedding(docs, model, "stems", "e", ["id"], broadcast_bytes).collect()}
    for key, stems in rows:
        if stems is None:
            assert found[key] is None
            continue
        known = [vectors[s] for s in stems if s in vectors]
        assert found[key] == pytest.approx([sum(v[i] for v in known) / max(len(stems), 1) for i in range(3)], abs=1e-7)


def test_cosine_stays_within_one(spark):
    rows = spark.range(2000).select(F.array(*(F.rand(i) - 0.5 for i in range(5))).alias("v")).cache()
    most = rows.select(dense_cosine(F.col("v"), F.col("v")).alias("same"), dense_cosine(F.col("v"), F.transform("v", lambda x: -x)).alias("opposite")).agg(F.max("same"), F.min("opposite")).first()
    assert tuple(most) == (1.0, -1.0)


def test_pairs_get_the_same_cosines_from_blocks(spark, data_root, monkeypatch):
    c = Corpus(spark, f"{data_root}/sf0.001")
    models = dict.fromkeys(("title", "query", "description", "attributes"), c.word_model("description"))

    def cosines():
        rows = c.embedded_pairs(c.labelled_stems, c.product_texts, None, models).collect()
        return {(r.id, r.desc_row): (r.cos_title_w, r.cos_desc_w, r.cos_attr_w) for r in rows}

    sent = cosines()
    monkeypatch.setattr(embedding, "fits_tasks", lambda *_: False)
    found = cosines()
    assert len(found) > 1000 and found.keys() == sent.keys()
    assert all(found[pair] == pytest.approx(sent[pair], abs=1e-6) for pair in sent)


def test_joined_embeddings_keep_repeated_rows(spark):
    docs = spark.createDataFrame([(1, ["a", "b"]), (1, ["a", "b"]), (None, ["b"])], "id bigint, stems array<string>")
    model = Word2Vec(vectorSize=3, minCount=1, seed=1, inputCol="stems", outputCol="v").fit(docs)
    for limit in (1 << 20, 0):
        found = [(r.id, len(r.e), any(r.e)) for r in add_embedding(docs, model, "stems", "e", ["id"], limit).collect()]
        assert sorted(found, key=str) == [(1, 3, True), (1, 3, True), (None, 3, True)]
