"""The tree of shared conversation openings, with totals of every subtree.

Conversations that start with the same turns share a node for each of them, below a root without a
turn. A trainer that keeps what it computed for a shared opening reads it once for all conversations
below the node; ``saved_tokens`` counts what this saves.

Totals of subtrees come from parallel tree contraction. Each round rakes the leaves into their parents,
then compresses chains: a node with one child whose hash is below those of its parent and its child
leaves the tree, and the child takes its place. So a round removes all leaves and about a third of every
chain, however deep the tree is. Nodes that left a chain get their totals back at the end, from the
child that took their place, by following these links in doubling steps.

Turns of a conversation are ordered by number, null first, and those of one number by a digest of role
and text. Null roles and texts count as empty, and repeated rows are repeated turns. Rows without a
conversation id are left out. Without conversations there are no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchmatch.llm.repetition import WORD
from searchmatch.llm.shared import saved
from searchmatch.operators.skew import hot_counts, salted_join

#: Ids that differ in these last bits only are joined before a node's digest reads them.
BLOCK_BITS = 8
_LOADS = ("n_leaves", "saved_tokens")


def _key(high: Column, low: Column) -> Column:
    return F.struct(high.alias("high"), low.alias("low"))


def _xor(a: Column, b: Column) -> Column:
    return _key(a["high"].bitwiseXOR(b["high"]), a["low"].bitwiseXOR(b["low"]))


def _none() -> Column:
    """The key of no turn."""
    return _key(F.lit(0).cast("bigint"), F.lit(0).cast("bigint"))


def _running(rows: DataFrame, values: dict[str, Column], total: Callable, add: Callable) -> DataFrame:
    """Add the ``total`` of each value from a conversation's first turn up to each turn.

    A conversation that spans several sorted parts is summed part by part, and each part goes on from
    the sum of those before it, so no task needs all turns of a very long conversation.
    """
    inside = Window.partitionBy("conv_id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*(total(value).alias(name) for name, value in values.items()))
    before = parts.select("conv_id", "part", *(F.coalesce(total(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in values))
    within = rows.select("*", *(total(value).over(inside).alias(name) for name, value in values.items()))
    summed = within.join(before, ["conv_id", "part"])
    return summed.select(*rows.columns, *(add(F.col(name), F.col(f"{name}_before")).alias(name) for name in values))


def opening_keys(turns: DataFrame) -> DataFrame:
    """Each turn's conv_id, depth, word count, and the keys ``node`` and ``parent`` of the opening up to it and before it.

    The key of an opening combines hashes of its turns and their places; that of no turn is 0.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
    )
    ordered = saved(said.orderBy("conv_id", F.asc_nulls_first("turn"), "said").withColumn("place", F.monotonically_increasing_id()))
    placed = ordered.drop("turn").withColumn("part", F.shiftright("place", 33))
    placed = _running(placed, {"depth": F.lit(1).cast("long")}, F.sum, lambda a, b: a + b)
    own = {name: F.xxhash64(F.lit(seed), F.col("depth"), F.col("said")) for seed, name in enumerate(("high", "low"), 1)}
    keyed = _running(placed, own, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    node = _key(F.col("high"), F.col("low"))
    return keyed.select("conv_id", "depth", "n_words", node.alias("node"), _xor(node, _key(**own)).alias("parent"))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, whose rows follow one another."""
    current, digest = None, None
    names = ["node", "ends_sha256"]
    for batch in batches:
        nodes, digests = [], []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if digest is not None and node == current:
                digest.update(b"," + ids.encode())
                continue
            if digest is not None:
                nodes.append(current)
                digests.append(digest.hexdigest())
            current, digest = node, hashlib.sha256(ids.encode())
        node_type = batch.schema.field("node").type
        yield pa.RecordBatch.from_arrays([pa.array(nodes, node_type), pa.array(digests, pa.string())], names)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], node_type), pa.array([digest.hexdigest()])], names)


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the digest of the ids, in order, of all conversations that end at it.

    A digest needs its ids one after another, but blocks of them are sorted and joined beforehand, so
    a node with very many ends streams through one task without filling it.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy("node", F.shiftright("conv_id", BLOCK_BITS).alias("block")).agg(ids.alias("ids"))
    ordered = blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
    return ordered.mapInArrow(_digest_ids, "node struct<high:bigint,low:bigint>, ends_sha256 string")


def _contracted(state: DataFrame) -> DataFrame:
    """One round: leaves are raked into their parents, and some nodes with one child give it their place.

    ``child`` combines the keys of a node's children, so it is the key of the last one left.
    """
    is_leaf = F.col("n_children") == 0
    known, stays = F.coalesce("replaced", "node"), F.when(is_leaf, _none()).otherwise(F.col("node"))
    changes = (
        state.where(F.col("parent").isNotNull() & (is_leaf | F.col("replaced").isNotNull()))
        .select("parent", is_leaf.cast("long").alias("raked"), _xor(known, stays).alias("other"), *(F.when(is_leaf, F.col(x) + F.col(f"{x}_above")).otherwise(0).alias(x) for x in _LOADS))
        .groupBy(F.col("parent").alias("node"))
        .agg(F.sum("raked").alias("raked"), _key(F.bit_xor("other.high"), F.bit_xor("other.low")).alias("other"), *(F.sum(x).alias(f"{x}_new") for x in _LOADS))
    )
    left = state.where(~is_leaf).join(changes, "node", "left").select(
        "node",
        "parent",
        (F.col("n_children") - F.coalesce("raked", F.lit(0))).alias("n_children"),
        _xor(F.col("child"), F.coalesce("other", _none())).alias("child"),
        *((F.col(x) + F.coalesce(f"{x}_new", F.lit(0))).alias(x) for x in _LOADS),
        *(f"{x}_above" for x in _LOADS),
    )
    rank = F.xxhash64("node")
    lowest = (F.col("n_children") == 1) & F.col("parent").isNotNull() & (rank < F.xxhash64("child")) & (rank < F.xxhash64("parent"))
    left = left.withColumn("leaves_chain", F.coalesce(lowest, F.lit(False)))
    leaving = left.where("leaves_chain").select(
        F.col("child").alias("node"), F.col("node").alias("replaced"), F.col("parent").alias("grandparent"), *(F.col(x).alias(f"{x}_own") for x in _LOADS), *(F.col(f"{x}_above").alias(f"{x}_higher") for x in _LOADS)
    )
    zero = F.lit(0)
    return left.where("not leaves_chain").join(leaving, "node", "left").select(
        "node",
        F.coalesce("grandparent", "parent").alias("parent"),
        "n_children",
        "child",
        *_LOADS,
        *((F.col(f"{x}_above") + F.coalesce(f"{x}_own", zero) + F.coalesce(f"{x}_higher", zero)).alias(f"{x}_above") for x in _LOADS),
        "replaced",
        *((F.col(f"{x}_above") + F.col(f"{x}_own")).alias(f"{x}_between") for x in _LOADS),
    )


def subtree_totals(tree: DataFrame) -> DataFrame:
    """``node`` and the totals of ``n_leaves`` and ``saved_tokens`` over its subtree.

    ``tree`` has node, parent (null for the root), n_children, child (the children's keys combined) and
    each node's own n_leaves and saved_tokens.
    """
    none = F.lit(None)
    start = [F.lit(0).cast("long").alias(f"{x}_above") for x in _LOADS]
    state = saved(tree.select("node", "parent", "n_children", "child", *_LOADS, *start, none.cast(tree.schema["node"].dataType).alias("replaced"), *(none.cast("long").alias(f"{x}_between") for x in _LOADS)))
    rounds = []
    while not state.isEmpty():
        rounds.append(state)
        state = saved(_contracted(state))
    if not rounds:
        return tree.select("node", *_LOADS)
    every = reduce(DataFrame.unionByName, rounds)
    totals = every.where("n_children = 0").select("node", *_LOADS)
    links = saved(every.where("replaced is not null").select(F.col("replaced").alias("node"), F.col("node").alias("next"), *(F.col(f"{x}_between").alias(x) for x in _LOADS)))
    # a link leads to a node that left in a later round, so no path of links is longer than the rounds
    for _ in range(len(rounds).bit_length()):
        onward = links.select(F.col("node").alias("next"), F.col("next").alias("after"), *(F.col(x).alias(f"{x}_more") for x in _LOADS))
        links = saved(links.join(onward, "next", "left").select("node", F.coalesce("after", "next").alias("next"), *((F.col(x) + F.coalesce(f"{x}_more", F.lit(0))).alias(x) for x in _LOADS)))
    ends = totals.select(F.col("node").alias("next"), *(F.col(x).alias(f"{x}_end") for x in _LOADS))
    return totals.union(links.join(ends, "next").select("node", *((F.col(x) + F.col(f"{x}_end")).alias(x) for x in _LOADS)))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree of openings.

    ``turns`` has conv_id, turn, role and text. ``conversations`` has the conv_id of all conversations,
    and is needed only if some have no turn. A node is named by ``conv_id``, the smallest of its
    conversations, and ``depth``, its number of turns. It has parent_conv_id, n_convs, n_children, and,
    over its subtree with itself, n_leaves and saved_tokens: for each node the words of its last turn,
    times all of its conversations but one. ``ends_sha256`` is the digest of the ids, by number and
    joined by commas, of the conversations that end at the node.
    """
    openings = saved(opening_keys(turns))
    ids = openings.select("conv_id").union((turns if conversations is None else conversations).select("conv_id")).where("conv_id is not null").distinct()
    last = openings.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = saved(ids.join(last, "conv_id", "left").withColumn("node", F.coalesce("node", _none())))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    lower = openings.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"), F.min("n_words").alias("n_words"),
        _key(F.min("parent.high"), F.min("parent.low")).alias("parent"),
    )
    nodes = saved(lower.unionByName(root.withColumns({"node": _none(), "depth": F.lit(0).cast("long"), "n_words": F.lit(0).cast("long")}), allowMissingColumns=True))
    families = saved(nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"), _key(F.bit_xor("node.high"), F.bit_xor("node.low")).alias("child")))
    tree = saved(
        nodes.join(families.withColumnRenamed("parent", "node"), "node", "left")
        .withColumns({"n_children": F.coalesce("n_children", F.lit(0).cast("long")), "child": F.coalesce("child", _none())})
        .withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("n_words")})
    )
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = hot_counts(families.select("parent", F.col("n_children").alias("n")), "parent", tree.count(), partitions)
    parents = tree.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = salted_join(tree.select("node", "parent", "conv_id", "depth", "n_convs", "n_children"), parents, "parent", ["node"], "left", large)
    return (
        named.join(subtree_totals(tree), "node")
        .join(end_digests(ends), "node", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *_LOADS, F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
    )
