"""Cuts and forms of fill-in-middle texts against plain Python, and the way back to the text."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from searchmatch.llm.fill_in_middle import characters_before, fill_in_middle, line_lengths, rebuilt, skip_list

LONG = "".join(f"line {i} é\n" * (i % 3) + "\n" for i in range(20_000))
#: Made-up texts with empty lines, characters of several bytes, and markers in whole and in part.
TEXTS = ["one\ntwo\nthree\nfour", "\n\n", "no line feed", "é\n😀😀\n\nß", "a <P\nS>\n<\n<S\n>M>", "has <M> inside\nand more", "", None, "<S>", ">\n>\n<", LONG]


def plain(key, text, seed=7, rate=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_plain_python_and_comes_back(spark):
    rows = [(key, TEXTS[key % len(TEXTS)], "old") for key in range(-5, 80)] + [(3, TEXTS[3], "repeated row")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, form string")
    for settings in ({}, {"seed": 3, "rate": 60, "suffix_first": 20}):
        done = fill_in_middle(documents, "doc_id", **settings).withColumn("back", rebuilt(F.col("output"), F.col("form"))).collect()
        assert len(done) == len(rows)
        for r in done:
            assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.doc_id, r.text, **settings)
            assert r.back == (r.text or "")
    assert {r.form for r in done} == {"plain", "psm", "spm"}


def test_every_rank_of_a_long_skip_list():
    draw = random.Random(1)
    lengths = np.array([draw.randrange(1, 90) for _ in range(5_000)])
    lanes = skip_list(lengths)
    assert len(lanes) > 3
    sums = [0, *np.cumsum(lengths).tolist()]
    assert [characters_before(lanes, rank) for rank in range(len(sums))] == sums
    assert characters_before(skip_list(line_lengths("")), 0) == 0


def test_empty_table_and_null_keys(spark):
    schema = "doc_id bigint, text string"
    assert fill_in_middle(spark.createDataFrame([], schema), "doc_id").collect() == []
    row = fill_in_middle(spark.createDataFrame([(None, "a\nb\nc")], schema), "doc_id").first()
    assert row.output == plain("", "a\nb\nc")[4]
