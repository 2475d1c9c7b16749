"""Benchmark matches against a direct search over every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from searchmatch.llm import decontamination as d


def plain_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, length):
    found, hit, ids = plain_words(text), set(), set()
    for item, sentence in (i for i in items if i[0] is not None):
        w = plain_words(sentence)
        for s in range(max(1, len(w) - length + 1)) if w else []:
            part = w[s : s + length]
            for at in range(len(found) - len(part) + 1):
                if found[at : at + len(part)] == part:
                    hit |= {*range(at, at + len(part))}
                    ids.add(str(item))
    return len(found), len(hit), sorted(ids)


@pytest.mark.parametrize("terms_at_once", [2, 1000])
def test_hits_match_a_direct_search(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(d, "TERMS_AT_ONCE", terms_at_once)
    draw = random.Random(1)
    say = lambda letters, n: "".join(w + draw.choice([" ", ", ", "\n"]) for w in draw.choices(letters, k=n))
    items = [(k, say("aBcéd", draw.randint(1, 9))) for k in range(12)] + [(12, "zz"), (13, None), (14, " ,"), (3, "b a"), (None, "é é é"), (12, "zz")]
    docs = [(k, say("abCÉéd", draw.randint(0, 60))) for k in range(60)] + [(60, None), (61, ""), (62, "x zz"), (62, "x zz"), (None, "é é é é")]
    frame = d.keyed(spark.createDataFrame(docs, "doc_id long, text string"))
    found = d.contamination(frame, spark.createDataFrame(items, "item_id long, text string"), length=4)
    got = {bytes(r.doc_key): (r.n_words, r.n_hit, r.item_ids) for r in found.collect()}
    for row in frame.collect():
        assert got[bytes(row.doc_key)] == expected(row.text, items, 4)
    assert len(got) == len(set(docs))


def test_near_matches_allow_words_out_of_place(spark):
    docs = d.keyed(spark.createDataFrame([(1, "a b x c d"), (2, "a b c d"), (3, "a b x x x c d")], "doc_id long, text string"))
    items = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    matches, _ = d.find_phrases(docs, items, length=4, slack=1)
    found = matches.join(docs, "doc_key").groupBy("doc_id").agg(F.max("exact").alias("exact")).collect()
    assert {r.doc_id: r.exact for r in found} == {1: False, 2: True}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert d.contamination(d.keyed(none), items).collect() == []
    assert [r.n_hit for r in d.contamination(d.keyed(some), items).collect()] == [0]
