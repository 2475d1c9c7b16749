"""Removes every byte under a string of 200 bytes that also starts elsewhere in the corpus.

A suffix array of the whole corpus would sort strings that have no partner. So each text first marks
anchors: strings of 32 bytes with the smallest hash of some 200-byte window. Equal windows have equal
anchors at equal places, so only strings around an anchor that occurs twice can repeat.

The contexts of each such anchor are aligned at it and sorted column by column, as a collection's
Burrows-Wheeler transform is built: each round puts one symbol before the suffix of every context. A
stable sort by that symbol gives the new order of all suffixes, and the common prefix of neighbours
grows by one over the smallest between them, or starts anew. A suffix that shares 200 bytes with a
neighbour is repeated. Order and prefixes of one column are all that a round needs, and the contexts
come as sorted shuffle files, read one after another.

Equal texts are matched once: all their bytes go if they have 200 or more. Null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchmatch.llm.shared import document_key
from searchmatch.llm.textbytes import blocks, prefix_hashes, span_hashes

LENGTH = 200
ANCHOR = 32
#: Bytes on each side of an anchor that a window with it can reach.
SIDE = LENGTH - ANCHOR
#: Contexts sorted together; all those of one anchor stay together.
CONTEXTS_AT_ONCE = 20_000
#: Stands where a context reaches beyond its text; it occurs in no UTF-8.
OUTSIDE = 0xFF


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The best of each ``width`` neighbouring values."""
    reach, found = 1, values
    while 2 * reach <= width:
        found = best(found[:-reach], found[reach:])
        reach *= 2
    return best(found[: len(values) - width + 1], found[width - reach :])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a block of texts."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(prefix_hashes(data), starts, starts + ANCHOR)
    least = sliding(np.minimum, hashes, SIDE + 1)
    window = np.arange(len(least))
    ends = np.repeat(offsets[1:], np.diff(offsets))[window]
    least[window + LENGTH > ends] = 0
    padding = np.zeros(SIDE, np.uint64)
    chosen = np.flatnonzero((sliding(np.maximum, np.concatenate([padding, least, padding]), SIDE + 1) == hashes) & (hashes > 0))
    return chosen, hashes[chosen]


def mark_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for data, offsets in blocks(batch.column("text")):
            places, hashes = anchors(data, offsets)
            text = np.searchsorted(offsets, places, "right") - 1
            keys = batch.column("text_key").take(pa.array(text + row))
            columns = [pa.array(hashes.view(np.int64)), keys, pa.array((places - offsets[text]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "text_key", "place"])
            row += len(offsets) - 1


def cut_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each place; equal texts that follow each other are read once."""
    last = None
    for batch in batches:
        for k, key in enumerate(batch.column("text_key").to_pylist()):
            if key == last:
                continue
            last = key
            text = np.frombuffer((batch.column("text")[k].as_py() or "").encode(), np.uint8)
            padded = np.concatenate([np.full(SIDE, OUTSIDE, np.uint8), text, np.full(SIDE, OUTSIDE, np.uint8)])
            marks = batch.column("marks")[k].values
            places = marks.field("place").to_numpy()
            for part in np.array_split(np.arange(len(places)), len(places) // CONTEXTS_AT_ONCE + 1):
                contexts = np.lib.stride_tricks.sliding_window_view(padded, LENGTH + SIDE)[places[part]]
                size = pa.array(np.arange(len(part) + 1, dtype=np.int32) * (LENGTH + SIDE))
                cut = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, size.buffers()[1], pa.py_buffer(contexts.tobytes())])
                keys = pa.array([key] * len(part), pa.binary())
                columns = [marks.field("anchor").take(pa.array(part)), keys, pa.array(places[part]), cut]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "text_key", "place", "context"])


def repeated_starts(contexts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each context and each of its first columns, whether 200 bytes from there stand in another of its group.

    ``group`` numbers the contexts' groups in ascending order.
    """
    count = len(contexts)
    order = np.arange(count)
    common = np.zeros(count, np.int64)
    found = np.zeros((count, SIDE + 1), bool)
    columns = np.ascontiguousarray(contexts.T)
    base = group.astype(np.int64) << 8
    for column in range(contexts.shape[1] - 1, -1, -1):
        keys = (base + columns[column])[order]
        if np.any(keys[1:] < keys[:-1]):
            moved = np.argsort(keys, kind="stable")
        else:
            moved = np.arange(count)
        order, keys = order[moved], keys[moved]
        equal = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        grown = np.zeros(count, np.int64)
        if len(equal):
            # the smallest common prefix after the old place of the one before, up to that of the suffix itself
            ranges = np.stack([moved[equal - 1] + 1, moved[equal] + 1], axis=1).ravel()
            grown[equal] = np.minimum.reduceat(np.append(common, 0), ranges)[::2] + 1
        common = grown
        if column <= SIDE:
            repeated = common >= LENGTH
            repeated[:-1] |= repeated[1:]
            found[order, column] = repeated
    return found & (contexts[:, : SIDE + 1] != OUTSIDE) & (contexts[:, LENGTH - 1 :] != OUTSIDE)


def match_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of each context. Rows come sorted by anchor, text and place."""

    def spans(table: pa.Table) -> pa.RecordBatch:
        anchor, place = table["anchor"].to_numpy(), table["place"].to_numpy()
        keys = table["text_key"].combine_chunks()
        text = keys.dictionary_encode().indices.to_numpy()
        # a text that was read twice stands twice in a row
        fresh = np.ones(len(anchor), bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (place[1:] != place[:-1])
        rows = np.flatnonzero(fresh)
        raw = b"".join(table["context"].take(pa.array(rows)).to_pylist())
        contexts = np.frombuffer(raw, np.uint8).reshape(len(rows), LENGTH + SIDE)
        found = repeated_starts(contexts, np.cumsum(np.diff(anchor[rows], prepend=anchor[0]) != 0))
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, first), (_, last) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        start = place[rows][row] - SIDE + first
        end = place[rows][row] - SIDE + last + LENGTH - 1
        columns = [keys.take(pa.array(rows[row])), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["text_key", "start", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CONTEXTS_AT_ONCE:
            table = pa.Table.from_batches(held)
            anchor = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1], "left"))
            if whole:
                yield spans(table.slice(0, whole))
                held = table.slice(whole).to_batches()
    if sum(map(len, held)):
        yield spans(pa.Table.from_batches(held))


def remove_spans(text: str | None, spans: list[dict] | None, copies: int) -> tuple[int, int, int, bytes]:
    """Bytes before, bytes removed, runs removed, and what is left."""
    data = (text or "").encode()
    if copies > 1 and len(data) >= LENGTH:
        return len(data), len(data), 1, b""
    kept, at, count = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > at or not count:
            kept.append(data[at:start])
            count += 1
        at = max(at, end)
    left = b"".join([*kept, data[at:]])
    return len(data), len(data) - len(left), count, left


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """doc_id of each row of ``documents``, with n_bytes, n_removed, n_spans, and ``kept``, the bytes left."""
    keyed = documents.select("doc_id", document_key("text").alias("text_key"), "text").where("text_key IS NOT NULL")
    marked = keyed.select("text_key", "text").mapInArrow(mark_anchors, "anchor bigint, text_key binary, place int")
    twice = marked.withColumn("count", F.count("*").over(Window.partitionBy("anchor"))).where("count > 1")
    marks = twice.groupBy("text_key").agg(F.collect_set(F.struct("anchor", "place")).alias("marks"))
    # both joins read the texts from one shuffle
    contexts = keyed.join(marks.hint("merge"), "text_key").mapInArrow(
        cut_contexts, "anchor bigint, text_key binary, place int, context binary"
    )
    aligned = contexts.repartition("anchor").sortWithinPartitions("anchor", "text_key", "place")
    spans = aligned.mapInArrow(match_contexts, "text_key binary, start int, end int")
    spans = spans.groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    copies = keyed.groupBy("text_key").agg(F.count("*").alias("copies"))
    found = copies.join(spans, "text_key", "left")

    def run(texts: pa.Array, spans: pa.Array, copies: pa.Array) -> pa.Array:
        rows = [remove_spans(t.as_py(), s.as_py(), c.as_py()) for t, s, c in zip(texts, spans, copies)]
        columns = list(zip(*rows)) or [()] * 4
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_bytes", "n_removed", "n_spans", "kept"])

    left = F.arrow_udf(run, "struct<n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept:binary>")("text", "spans", "copies")
    return keyed.join(found.hint("merge"), "text_key").select("doc_id", left.alias("left")).select("doc_id", "left.*")
