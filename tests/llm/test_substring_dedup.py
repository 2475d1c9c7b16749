"""Removed bytes against a table of every window of the corpus."""

import random
from collections import Counter

from searchmatch.llm import substring_dedup as s


def expected(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + 200] for d in raw for k in range(len(d) - 199))
    out = []
    for d in raw:
        gone = bytearray(len(d))
        for k in range(len(d) - 199):
            if seen[d[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def test_removed_bytes_match_a_table_of_all_windows(spark):
    draw = random.Random(7)
    say = lambda n: "".join(draw.choices("abcdefghijé \n\0", k=n))
    shared = [say(n) for n in (150, 199, 200, 230, 420, 900)]
    texts = [None, None, "", "short", "short", "a" * 450, "a" * 199, "ab" * 150, "é" * 101, say(700)]
    texts += ["".join(draw.choice(shared) if draw.random() < 0.5 else say(draw.randint(0, 300)) for _ in range(draw.randint(1, 6))) for _ in range(60)]
    texts += [texts[-1], texts[-1], shared[2], shared[2][:-1] + "#", say(199) * 3]
    # the same windows in many surroundings
    texts += [say(draw.randint(0, 90)) + shared[3] + say(draw.randint(0, 90)) for _ in range(40)]
    rows = list(enumerate(texts))
    found = s.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 spans", "2 text_key"))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found.collect()}
    assert got == dict(enumerate(expected(texts)))


def test_an_empty_table_gives_no_rows(spark):
    assert s.remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
