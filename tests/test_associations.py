"""Stand-in words, related searches, drift and label noise against brute force."""

import math
import random
from collections import defaultdict

import pytest

from searchmatch.operators.associations import related, stand_ins
from searchmatch.operators.judgments import label_noise


def plain_top(scores, k=10):
    """(key, rank, other, ...) of the k best of each key; ``scores`` has key -> [(score, other, ...)]."""
    return {(key, i, row[1]): (row[0], *row[2:]) for key, rows in scores.items() for i, row in enumerate(sorted(rows, key=lambda r: (-r[0], r[1]))[:k], 1)}


def test_stand_ins(spark):
    schema = "query array<string>, title array<string>"
    example = spark.createDataFrame([(["sofa"], ["couch"]), (["sofa"], ["couch"]), (["bolt"], ["bolt"])], schema)
    assert [tuple(r) for r in stand_ins(example, 10).collect()] == [("sofa", 1, "couch", 2, 2, 3.819085)]
    draw = random.Random(2)
    rows = [(sorted(draw.sample("abcdef", draw.randrange(0, 4))), sorted(draw.sample("defghijklmnopqrstu", draw.randrange(0, 6)))) for _ in range(300)]
    n, scores = len(rows), defaultdict(list)
    for word in "abcdef":
        for other in "defghijklmnopqrstu":
            missed = [word in q and word not in t for q, t in rows]
            has = [other in t for _, t in rows]
            m, c, b = sum(missed), sum(has), sum(x and y for x, y in zip(missed, has))
            if b * n > m * c:
                cells = [(b, m, c), (m - b, m, n - c), (c - b, n - m, c), (n - m - c + b, n - m, n - c)]
                scores[word].append((round(2 * sum(k * math.log(k * n / (r * s)) for k, r, s in cells if k), 6), other, m, b))
    found = {(r.word, r["rank"], r.stand_in): (pytest.approx(r.score, abs=2e-6), r.n_missed, r.n_both) for r in stand_ins(spark.createDataFrame(rows, schema), 10).collect()}
    assert found == plain_top(scores)


def plain_related(answers):
    products, scores = defaultdict(set), defaultdict(list)
    for s, p in answers:
        products[s].add(p)
    for a, own in products.items():
        for b, other in products.items():
            if a != b and len(own & other) > 1:
                scores[a].append((len(own & other) / len(own | other), b, len(own & other)))
    return plain_top(scores)


def found_related(rows):
    return {(r.search, r["rank"], r.related): (pytest.approx(r.score), r.n_shared) for r in rows.collect()}


def test_related_searches(spark):
    draw = random.Random(3)
    # product 0 answers every search
    answers = {(f"s{i:02d}", p) for i in range(60) for p in [0, *draw.sample(range(1, 25), draw.randrange(0, 6))]}
    assert found_related(related(spark.createDataFrame(sorted(answers), "search string, product bigint"), 10)) == plain_related(answers)


def test_label_noise(spark):
    rows = [(7, "a", 1.0, 0), (7, "a", 3.0, 1), (8, None, 2.0, 1), (8, None, 2.0, 1), (8, None, 2.0, 1), (8, "once", 1.0, 0)]
    frame = spark.createDataFrame(rows, "product_uid bigint, search_term string, label double, relevant int")
    assert tuple(label_noise(frame).first()) == (2, 5, pytest.approx(2 / 3), 0.5)
    assert tuple(label_noise(frame.limit(0)).first()) == (0, 0, None, None)
