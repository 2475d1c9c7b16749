"""Groups near-copies of texts by order MinHash and banded alignment.

Each text is read as runs of five words, and equal runs in it are told apart by their number of
occurrence. A sketch takes the few runs with the smallest hashes and keeps them in text order, so two
texts share it only if they have these runs, in one order. Texts that share a sketch form a bucket.
There each is compared with the most central member, the one with most company over all its buckets;
those that it doesn't match are dealt into finer buckets, by one more sketch each turn, and compared
there, until a turn finds no more links. So work grows with a bucket's size, not its square.

A bucket whose members are then still in several groups can hide links between them, as when many texts
share a long template. These members are searched by their rarest runs: two texts that have 80% of all
their runs in common share one of the rarest 20% of the longer one's runs, and of the rarest 11% of the
shorter one's, plus one each. Members of different groups that share such runs are compared too.

A comparison aligns the runs of two texts within the band that a similarity of 0.8 leaves, and divides
the words in aligned runs by all words of both. So a changed word costs one word, not the five runs
that hold it. Texts with 80% of their runs in common always reach 0.8; they share one of the sketches
with a probability of 0.99999, and texts with one word in twenty changed with one of 0.99.

Texts of fewer than five words are one run. Equal texts are one text from the start, whatever their
length; null and empty texts equal only themselves. Repeated rows are copies like others.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchmatch.llm.graph import connected_components
from searchmatch.llm.shared import document_key, packed, saved
from searchmatch.llm.textbytes import NOT_SPACE, blocks, mixed, prefix_hashes, runs, span_hashes

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
RUNS_PER_SKETCH = 3
#: Entries of the table that tells common runs from rare ones.
RARITY_SLOTS = 1 << 20

_SEEDS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """64-bit hashes of the words of each text."""
    for data, offsets in blocks(texts):
        starts, ends = runs(NOT_SPACE[data], offsets)
        yield from np.split(span_hashes(prefix_hashes(data), starts, ends), np.searchsorted(starts, offsets[1:-1]))


def word_runs(codes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, each labelled with its number among equal ones."""
    width = min(RUN_WORDS, len(codes))
    if not width:
        return np.zeros(0, np.uint64)
    hashes = np.zeros(len(codes) - width + 1, np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(0x100000001B3) + codes[k : k + len(hashes)] + np.uint64(1)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    place = np.arange(len(hashes))
    new = np.ones(len(hashes), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(hashes), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mixed(hashes * np.uint64(31) + number)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One number for each sketch: its smallest runs, in text order."""
    count = min(RUNS_PER_SKETCH, len(hashes))
    ranked = mixed(hashes[None, :] * _SEEDS[:, None])
    chosen = np.argpartition(ranked, count - 1, axis=1)[:, :count] if count < len(hashes) else np.tile(np.arange(count), (SKETCHES, 1))
    found = np.zeros(SKETCHES, np.uint64)
    for place in np.sort(chosen, axis=1).T:
        found = mixed(found + hashes[place])
    return found.view(np.int64)


def in_order(places: np.ndarray) -> np.ndarray:
    """Indices of a longest increasing part of different numbers."""
    if np.all(places[1:] > places[:-1]):
        return np.arange(len(places))
    ends: list[int] = []
    last: list[int] = []
    before = []
    for k, place in enumerate(places.tolist()):
        size = bisect_left(ends, place)
        ends[size : size + 1] = [place]
        last[size : size + 1] = [k]
        before.append(last[size - 1] if size else -1)
    chain = [last[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return np.array(chain[::-1])


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Words in the aligned runs of two word sequences, as a share of all words of both; 0 if it is sure to be under SIMILARITY."""
    total = len(a) + len(b)
    least = SIMILARITY / (1 + SIMILARITY) * total
    if min(len(a), len(b)) < least:
        return 0.0
    _, i, j = np.intersect1d(word_runs(a), word_runs(b), assume_unique=True, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    near = np.abs(i - j) <= total - 2 * least
    i, j = i[near], j[near]
    if RUN_WORDS * len(i) < least:
        return 0.0
    aligned = in_order(j)
    width = min(RUN_WORDS, len(a), len(b))
    # a run adds the words that the run before it doesn't hold
    common = min(width + int(np.minimum(np.diff(x[aligned]), width).sum()) for x in (i, j))
    return common / (total - common)


def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = map(word_runs, word_hashes(batch.column("text")))
        sketches = pa.array([sketch(own) if len(own) else np.zeros(0, np.int64) for own in hashes], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("text_key"), sketches, batch.column("text")], ["text_key", "sketches", "text"])


def compare(left: pa.Array, right: pa.Array) -> pa.Array:
    """Similarities of pairs of texts."""
    return pa.array(map(aligned_similarity, word_hashes(left), word_hashes(right)), pa.float64())


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often runs stand in a partition, summed over those that share a slot."""
    totals = np.zeros(RARITY_SLOTS, np.int64)
    for batch in batches:
        for own in word_hashes(batch.column("text")):
            np.add.at(totals, word_runs(own) % np.uint64(RARITY_SLOTS), 1)
    seen = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["slot", "count"])


def rare_runs(texts: DataFrame) -> DataFrame:
    """The rarest fifth of each text's runs, and one more: ``run``, its ``place`` by rarity, and the text's ``size`` in runs.

    ``texts`` has text_key, text, component and loose. Any order that all texts share keeps the search
    whole; the counts, in a table of fixed size, only put common runs last.
    """
    counted = saved(texts.select("text").mapInArrow(count_runs, "slot bigint, count bigint").groupBy("slot").agg(F.sum("count").alias("count")))
    rows, counts = counted.toArrow(), np.zeros(RARITY_SLOTS, np.int64)
    counts[rows["slot"].to_numpy()] = rows["count"].to_numpy()
    table = texts.sparkSession.sparkContext.broadcast(counts)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own in enumerate(word_hashes(batch.column("text"))):
                hashes = word_runs(own)
                kept = int((1 - SIMILARITY) * len(hashes) + 1e-6) + 1
                rarest = hashes[np.lexsort((hashes, table.value[hashes % np.uint64(RARITY_SLOTS)]))[:kept]]
                same = [batch.column(c).take(pa.array(np.full(len(rarest), row))) for c in ("text_key", "component", "loose")]
                numbers = [pa.array(rarest.view(np.int64)), pa.array(np.arange(len(rarest))), pa.array(np.full(len(rarest), len(hashes)))]
                yield pa.RecordBatch.from_arrays([*numbers, *same], ["run", "place", "size", "text_key", "component", "loose"])

    return texts.mapInArrow(read, "run bigint, place bigint, size bigint, text_key binary, component binary, loose boolean")


def hidden_pairs(crowd: DataFrame, members: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that may be similar, of texts that share a bucket's company but no group of the links ``found``."""
    bucket = ["number", "value"]
    groups = connected_components(found).toDF("text_key", "component")
    # two texts alone in a bucket have been compared
    grouped = members.where("company > 2").join(groups, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    grouped = saved(grouped.select("text_key", *bucket, "component"))
    sizes = grouped.groupBy(*bucket, "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy(*bucket).agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("groups"))
    mixed_up = grouped.join(largest.where("groups > 1"), bucket)
    loose = mixed_up.groupBy("text_key", "component").agg(F.max(F.col("component") != F.col("main")).alias("loose"))
    rare = saved(rare_runs(saved(crowd.select("text_key", "text").join(loose, "text_key"))))
    names = ["run", "place", "size", "text_key", "component"]
    side = lambda rows, x: rows.select("run", *(F.col(c).alias(f"{x}_{c}") for c in names[1:]))
    # what both texts have from the shared run on must suffice for the similarity
    least = (F.col("a_size") + F.col("b_size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    left = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    shorter = rare.where(F.col("size") - F.col("place") >= 2 * SIMILARITY / (1 + SIMILARITY) * F.col("size") - 1e-6)
    pairs = None
    for a, b in ((shorter.where("loose"), rare), (shorter.where("not loose"), rare.where("loose"))):
        both = side(a, "a").join(side(b, "b"), "run").where((F.col("a_size") <= F.col("b_size")) & (left >= least))
        both = both.where("a_component <> b_component").select(F.least("a_text_key", "b_text_key").alias("a"), F.greatest("a_text_key", "b_text_key").alias("b"))
        pairs = both if pairs is None else pairs.union(both)
    return pairs.distinct()


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts are similar."""
    left, right = (texts.select(F.col("text_key").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
    similarity = F.arrow_udf(compare, "double")("a_text", "b_text")
    return saved(pairs.join(right, "b").join(left, "a").where(similarity >= SIMILARITY).select("a", "b"))


def similar_pairs(texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the different texts of (text_key, sketches, text), enough to connect each group."""
    bucket = ["number", "value"]
    members = texts.select("text_key", F.posexplode("sketches").alias("number", "value"))
    crowded = members.groupBy(*bucket).agg(F.count("*").alias("company")).where("company > 1")
    members = saved(members.join(crowded, bucket))
    central = members.groupBy("text_key").agg(F.sum("company").alias("company"))
    crowd = saved(texts.join(central, "text_key"))
    buckets, found = members, None
    members = members.drop("company").join(crowd.select("text_key", "company"), "text_key")
    for turn in range(1, SKETCHES + 1):
        centres = members.groupBy(*bucket).agg(F.max(F.struct("company", "text_key")).alias("centre"), F.count("*").alias("size"))
        apart = members.join(centres.where("size > 1"), bucket).where(F.col("text_key") != F.col("centre.text_key"))
        apart = saved(apart.select("text_key", "company", *bucket, F.col("centre.text_key").alias("a")))
        pairs = apart.select("a", F.col("text_key").alias("b")).distinct()
        links = linked(pairs, crowd)
        found = links if found is None else found.union(links)
        if links.isEmpty():
            break
        unmatched = apart.join(links.withColumnRenamed("b", "text_key"), ["a", "text_key"], "left_anti")
        following = F.col("sketches")[(F.col("number") + turn) % SKETCHES]
        members = unmatched.join(crowd.select("text_key", "sketches"), "text_key").select(
            "text_key", "company", "number", F.xxhash64("value", following).alias("value")
        )
    return found.union(linked(hidden_pairs(crowd, buckets, found), crowd))


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """``text_key`` and ``group_key`` of every text that has a near-copy with another text.

    ``documents`` has text_key and text.
    """
    read = documents.select("text_key", "text").mapInArrow(read_texts, "text_key binary, sketches array<bigint>, text string")
    texts = saved(read.groupBy("text_key").agg(F.first("sketches").alias("sketches"), F.first("text").alias("text")))
    return connected_components(similar_pairs(texts)).toDF("text_key", "group_key")


def with_groups(documents: DataFrame) -> DataFrame:
    """All columns of ``documents``, ``text_key``, and ``group_key``, which copies and near-copies share."""
    keyed = documents.drop("group_key").withColumn("text_key", document_key("text"))
    groups = group_near_duplicates(keyed)
    return keyed.join(groups, "text_key", "left").withColumn("group_key", F.coalesce("group_key", "text_key"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group: that with the smallest doc_id."""
    row = document_key("doc_id", "text")
    grouped = with_groups(documents.select("doc_id", "text")).select("group_key", F.struct("doc_id", row.alias("row_key")).alias("row"))
    first = grouped.groupBy("group_key").agg(F.min("row").alias("row")).select("row.row_key")
    kept = packed(documents, "row_key", "doc_id", "text").join(first, "row_key", "left_semi")
    return kept.dropDuplicates(["row_key"]).select("row.*")
