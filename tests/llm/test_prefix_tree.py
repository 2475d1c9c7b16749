"""The tree of conversation openings against one built in plain Python."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from searchmatch.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_tree(rows, ids=()):
    """One tuple for each node, as ``prefix_tree`` returns them. Ties in turn numbers aren't handled."""
    talks = {c: [] for c in ids}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1])):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        childless = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)]
        words = lambda p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        ends = sorted(c for c in convs if len(talks[c]) == len(path))
        out.append(
            (
                min(convs),
                len(path),
                min(members[path[:-1]]) if path else None,
                len(convs),
                sum(len(p) == len(path) + 1 for p in below),
                len(childless),
                sum((len(members[p]) - 1) * words(p) for p in below),
                hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
            )
        )
    return sorted(out, key=str)


def found(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("node", F.lit("extra column"))
    known = None if ids is None else spark.createDataFrame([(c,) for c in ids], "conv_id bigint")
    return sorted(map(tuple, prefix_tree(turns, known).collect()), key=str)


def test_random_conversations(spark):
    draw = random.Random(5)
    rows = []
    for conv in range(80):
        # made-up turns from few texts, so that many openings are shared
        rows += [(conv * 7, turn, draw.choice(["user", None]), draw.choice(["a b", "a  b", "c", None])) for turn in range(draw.randrange(1, 7))]
    assert found(spark, rows) == plain_tree(rows)


def test_long_chain_and_many_copies(spark):
    long_talk = [(1, turn, "user", f"word {turn}") for turn in range(60)]
    shorter = [(2, turn, "user", f"word {turn}") for turn in range(33)]
    copies = [(conv, turn, "user", f"word {turn}") for conv in range(300, 900) for turn in range(2)]
    rows = long_talk + shorter + copies
    assert found(spark, rows) == plain_tree(rows)


def test_conversations_without_turns_and_odd_rows(spark):
    rows = [(5, None, "user", "first"), (5, 0, "user", "second"), (6, 3, "user", "first"), (6, 4, "", "")]
    ids = [5, 6, 9, 10]
    assert found(spark, [*rows, (None, 1, "user", "no conversation")], ids) == plain_tree(rows, ids)
    assert found(spark, [], [4]) == plain_tree([], [4])
    assert found(spark, []) == []


def test_repeated_turns_have_one_order(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "b")]
    assert [r[:2] + r[3:4] for r in found(spark, rows)] == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 2)]
