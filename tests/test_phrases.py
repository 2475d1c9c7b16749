"""Attribute values named by searches, against brute force."""

import random
import re
from collections import defaultdict

from searchmatch.operators.phrases import named_phrases


def plain_named(texts, phrases):
    by_kind, found = defaultdict(set), set()
    for kind, words in phrases:
        by_kind[kind].add(tuple(words))
    for text, words in texts:
        for kind, known in by_kind.items():
            places = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words) + 1) if tuple(words[i:j]) in known]
            for i, j in places:
                if not any(a <= i and j <= b and (a, b) != (i, j) for a, b in places):
                    found.add((text, kind, " ".join(words[i:j])))
    return found


def test_places_of_phrases(spark):
    draw = random.Random(6)
    texts = [(f"t{i}", draw.choices("abc", k=draw.randrange(0, 9))) for i in range(80)]
    phrases = sorted({(draw.choice("xy"), tuple(draw.choices("abc", k=draw.randrange(1, 5)))) for _ in range(25)})
    found = named_phrases(
        spark.createDataFrame(texts, "text string, words array<string>"), spark.createDataFrame([(k, list(w)) for k, w in phrases], "kind string, words array<string>")
    )
    assert {tuple(r) for r in found.collect()} == plain_named(texts, phrases)
    assert found.count() == found.distinct().count() > 50
