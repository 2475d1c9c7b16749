"""Groups of near-copies against all pairs, on small made-up texts."""

import random
from itertools import combinations

import numpy as np

from searchmatch.llm import near_duplicates as n
from searchmatch.llm.graph import connected_components


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups(pairs, nodes):
    label = {x: x for x in nodes}
    for _ in nodes:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components(spark):
    draw = random.Random(4)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(160)] + [(k, k + 1) for k in range(400, 430)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    truth = groups(pairs, {x for p in pairs for x in p})
    assert found == {x: truth[x] for x in found} and set(truth) - set(found) <= {7}


def test_groups_match_all_pairs(spark):
    draw = random.Random(6)
    texts = []
    for _ in range(40):
        base = [f"w{draw.randrange(3000)}" for _ in range(draw.randint(60, 300))]
        texts.append(" ".join(base))
        for _ in range(draw.choice([0, 0, 1, 6])):
            copy = list(base)
            for _ in range(draw.choice([1, 1, 30])):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(3000)}"
            texts.append(" ".join(copy))
    texts += ["one two", "one two", "one two three", None, None, "", "", "x " * 500, "x " * 499]
    rows = [*enumerate(texts), (0, texts[0])]
    truth = groups([(a, b) for a, b in combinations(range(len(texts)), 2) if texts[a] == texts[b] or (
        len(shingles(texts[a]) & shingles(texts[b])) >= 0.8 * len(shingles(texts[a]) | shingles(texts[b])) > 0)], range(len(texts)))
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 group_key")
    found = n.with_groups(frame).collect()
    assert len(found) == len(rows)
    first = {}
    for r in sorted(found, key=lambda r: r.doc_id):
        assert truth[r.doc_id] == first.setdefault(bytes(r.group_key), r.doc_id)
    kept = n.keep_one_of_each(frame)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(truth.values())) and kept.columns == frame.columns
    assert n.with_groups(frame.limit(0)).collect() == []


def test_aligned_words():
    a, b = np.arange(100, dtype=np.uint64), np.arange(100, 200, dtype=np.uint64)
    assert n.aligned_similarity(a, a) == 1
    assert n.aligned_similarity(np.concatenate([a, b]), np.concatenate([b, a])) == 0
    assert n.aligned_similarity(a, np.delete(a, 50)) == 99 / 100
    assert n.aligned_similarity(a[:3], a[:3]) == 1 and n.aligned_similarity(a[:3], a[:4]) == 0
    changed = a.copy()
    changed[[20, 60]] = b[:2]
    assert n.aligned_similarity(a, changed) == 98 / 102
    swapped = a.copy()
    swapped[[50, 51]] = a[[51, 50]]
    assert n.aligned_similarity(a, swapped) == 98 / 102


def test_longest_increasing_part():
    draw = random.Random(8)
    for _ in range(200):
        places = np.array(draw.sample(range(20), draw.randint(1, 8)))
        chosen = n.in_order(places)
        best = max(k for k in range(1, len(places) + 1) for part in combinations(places.tolist(), k) if list(part) == sorted(part))
        assert len(chosen) == best and (np.diff(chosen) > 0).all() and (np.diff(places[chosen]) > 0).all()


def test_copies_with_one_word_in_twenty_changed(spark):
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(10**9)}"
    texts = []
    for _ in range(300):
        own = [word() for _ in range(400)]
        texts += [" ".join(own), " ".join(word() if draw.random() < 0.05 else w for w in own)]
    found = n.with_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    group = {r.doc_id: bytes(r.group_key) for r in found}
    assert sum(group[k] == group[k + 1] for k in range(0, len(texts), 2)) >= 270
    assert len({group[k] for k in range(0, len(texts), 2)}) == 300


def test_different_short_texts_stay_apart(spark):
    # made-up texts of one word each, and of one long word without white space
    texts = [f"w{k}" for k in range(4000)] + ["\u6587\u5b57" * 50 + chr(0x4E00 + k) for k in range(1000)]
    found = n.with_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.select("group_key").distinct().count() == len(texts)


def test_near_copies_among_texts_of_one_template(spark):
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(10**9)}"
    template, texts = [word() for _ in range(255)], []
    for _ in range(400):
        own = [word() for _ in range(45)]
        texts += [" ".join(template + own), " ".join(template + own[:25] + [word() for _ in range(20)])]
    found = n.with_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    group = {r.doc_id: bytes(r.group_key) for r in found}
    assert [k for k in range(0, len(texts), 2) if group[k] != group[k + 1]] == []
    assert len(set(group.values())) == len(texts) // 2
