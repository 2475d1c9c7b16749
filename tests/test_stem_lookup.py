"""The stem lookup gives the same stems when one word stands in every text, and spreads that word over tasks."""

from pyspark.sql import functions as F

from searchmatch.operators.vocabulary import build_vocabulary, common_tokens, extend_vocabulary, look_up_stems, stem_documents, token_occurrences


def test_a_dominant_word_is_spread_and_keeps_its_stem(spark):
    texts = [(k, None if k % 50 == 0 else "" if k % 50 == 1 else f"screws word{k} screws") for k in range(400)]
    docs = spark.createDataFrame(texts, "id long, text string").repartition(4)
    vocabulary = build_vocabulary([token_occurrences(docs, ["text"])])
    common = common_tokens(vocabulary)
    salts = {row.token: row.n_salts for row in common.collect()}
    assert list(salts) == ["screws"] and salts["screws"] > 4

    def stems(hot):
        return {row.id: row.stems for row in stem_documents(docs, ["id"], {"stems": "text"}, vocabulary, hot).collect()}

    expected = {k: None if text is None else [""] if not text else ["screw", f"word{k}", "screw"] for k, text in texts}
    assert stems(common) == stems(None) == expected


def test_texts_without_tokens_have_no_common_ones(spark):
    docs = spark.createDataFrame([(1, None)], "id long, text string")
    vocabulary = build_vocabulary([token_occurrences(docs, ["text"])])
    assert common_tokens(vocabulary) is None
    assert stem_documents(docs, ["id"], {"stems": "text"}, vocabulary, None).select(F.col("stems")).first().stems is None


def test_only_new_tokens_are_stemmed(spark):
    counts = spark.createDataFrame([("bolts", 2), ("screws", 3), ("bolts", 1)], "token string, n_occurrences bigint")
    # a stem that the stemmer would never give shows that it wasn't asked
    known = spark.createDataFrame([("bolts", "kept"), ("unused", "x")], "token string, stem string")
    found = {tuple(r) for r in extend_vocabulary([counts], [known, known]).collect()}
    assert found == {("bolts", "kept", 3), ("screws", "screw", 3)}
    assert {r.stem for r in extend_vocabulary([counts], []).collect()} == {"bolt", "screw"}


def test_stems_are_looked_up_without_shuffling_texts(spark):
    rows = [(1, "Steel bolts, screws", "screws"), (2, None, ""), (3, "the", "running  bolts "), (4, "xq7 screws", None)]
    docs = spark.createDataFrame(rows, "id long, a string, b string").repartition(2)
    fields = {"x": "a", "y": "b"}
    vocabulary = build_vocabulary([token_occurrences(docs, ["a", "b"])])
    sent = look_up_stems(docs, ["id"], fields, vocabulary)
    joined = look_up_stems(docs, ["id"], fields, vocabulary, broadcast_words=1)
    assert sorted(sent.collect()) == sorted(joined.collect())
    assert {r.id: r.y for r in sent.collect()} == {1: ["screw"], 2: [""], 3: ["run", "", "bolt"], 4: None}
    assert "SortMergeJoin" not in sent._jdf.queryExecution().toString() and "Aggregate" not in sent._jdf.queryExecution().toString()
