"""Blocks of texts get each of their words once, and every text comes back."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from searchmatch.operators.vocabulary import build_vocabulary, look_up_stems, token_occurrences
from searchmatch.operators.word_blocks import with_rows_of_words

TEXTS = [(k % 90 if k % 7 else None, None if k % 50 == 0 else ["screw", f"w{k % 60}", "screw"]) for k in range(400)] + [(1, [])]


def test_each_word_comes_once_per_block(spark):
    texts = spark.createDataFrame(TEXTS, "id long, words array<string>").repartition(3)
    table = spark.createDataFrame([("screw",), ("unused",), *((f"w{k}",) for k in range(0, 60, 2))], "word string")

    def run(block, rows):
        asked = {w for words in block["words"].to_pylist() for w in words or []}
        sent = rows["word"].to_pylist()
        right = sorted(sent) == sorted(w for w in asked if w == "screw" or int(w[1:]) % 2 == 0)
        return block.append_column("right", pa.array([right] * len(block), pa.bool_()))

    schema = texts.withColumn("right", F.lit(True)).schema
    found = with_rows_of_words(texts, ["id"], F.col("words"), 1200, table, run, schema).collect()
    assert all(row.right for row in found)
    as_counts = lambda rows: Counter((k, None if words is None else tuple(words)) for k, words, *_ in rows)
    assert as_counts(found) == as_counts(TEXTS)


def test_large_vocabularies_keep_texts_whole_and_repeated_rows(spark):
    rows = [(1, "Steel bolts", "a"), (1, "Steel bolts", "a"), (None, "screws  the", "b"), (None, None, "c"), (2, " ", "d")]
    docs = spark.createDataFrame(rows, "id long, text string, kept string")
    vocabulary = build_vocabulary([token_occurrences(docs, ["text"])])
    found = look_up_stems(docs, ["id"], {"stems": "text"}, vocabulary, ["kept"], broadcast_words=1)
    assert sorted((r.kept, r.id, r.stems) for r in found.collect()) == [
        ("a", 1, ["steel", "bolt"]), ("a", 1, ["steel", "bolt"]), ("b", None, ["screw", ""]), ("c", None, None), ("d", 2, [])
    ]
    assert "collect_list" not in found._jdf.queryExecution().toString()
