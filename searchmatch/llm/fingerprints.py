"""Document fingerprints from spot signatures, and a search for texts with a similar one.

Common words such as "the" stand everywhere in running text but seldom in menus, tables and code. Each
of them marks a spot, and the next two content words after it make the spot's signature. A fingerprint
is the set of a text's signatures, in order, 16 hexadecimal digits each. Two fingerprints are as alike
as the share of signatures that both hold of all that either holds (Jaccard).

The search never compares texts whose sets differ too much in size: sets are dealt into partitions by
their length, so that a partner stands in the same or a neighbouring one. There only texts that share
one of their first signatures are compared, and a comparison ends once the rest can't suffice.

A text without any spot, as in other languages, gets a signature from each word and the two that follow
it; one without words a single signature from its bytes. Null and empty texts have an empty fingerprint,
and two empty ones are fully alike. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchmatch.llm.textbytes import blocks, byte_class, mixed, prefix_hashes, runs, span_hashes, texts_of

#: Common words of English, German, Spanish and French that mark a spot.
ANCHORS = "a an is that the was das der die ein ist und el en la los que un des est et le les une".split()
CHAIN_WORDS = 2
SIMILARITY = 0.8

#: Words are runs of letters, digits and all characters beyond ASCII.
_IN_WORD = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_DIGITS = 16


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, A to Z as a to z, and the index of each one's text."""
    lowered = np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data)
    starts, ends = runs(_IN_WORD[data], offsets)
    return span_hashes(prefix_hashes(lowered), starts, ends), texts_of(starts, offsets)


def _anchor_hashes() -> np.ndarray:
    joined = np.frombuffer(" ".join(ANCHORS).encode(), np.uint8)
    return _word_hashes(joined, np.array([0, len(joined)]))[0]


_ANCHOR_HASHES = _anchor_hashes()


def _chains(words: np.ndarray, owner: np.ndarray, spots: np.ndarray, content: np.ndarray, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the words at ``spots`` and the next ones of ``content``, and their texts.

    ``whole`` leaves out chains that the end of a text cuts short.
    """
    signature, texts = mixed(words[spots]), owner[spots]
    following = np.searchsorted(content, spots, "right")
    complete = np.ones(len(spots), bool)
    for step in range(CHAIN_WORDS):
        place = following + step
        inside = place < len(content)
        word = content[np.where(inside, place, 0)] if len(content) else np.zeros(len(spots), np.int64)
        inside &= owner[word] == texts
        signature = mixed(signature + np.where(inside, words[word], 0).astype(np.uint64))
        complete &= inside
    return (signature[complete], texts[complete]) if whole else (signature, texts)


def signatures(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted signatures of each text."""
    for data, offsets in blocks(texts):
        words, owner = _word_hashes(data, offsets)
        anchors = np.isin(words, _ANCHOR_HASHES)
        found, texts_found = _chains(words, owner, np.flatnonzero(anchors), np.flatnonzero(~anchors), True)
        bare = np.ones(len(offsets) - 1, bool)
        bare[texts_found] = False
        more, texts_more = _chains(words, owner, np.flatnonzero(bare[owner]), np.arange(len(words)), False)
        bare[owner] = False
        wordless = np.flatnonzero(bare & (offsets[1:] > offsets[:-1]))
        rest = span_hashes(prefix_hashes(data), offsets[wordless], offsets[wordless + 1]) if len(wordless) else np.zeros(0, np.uint64)
        values, owners = np.concatenate([found, more, rest]), np.concatenate([texts_found, texts_more, wordless])
        order = np.lexsort((values, owners))
        values, owners = values[order], owners[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
        values, owners = values[new], owners[new]
        yield from np.split(values, np.searchsorted(owners, np.arange(1, len(offsets) - 1)))


def _write(texts: pa.Array) -> pa.Array:
    return pa.array([own.astype(">u8").tobytes().hex() for own in signatures(texts)], pa.string())


def _read(column: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(bytes.fromhex(written or ""), ">u8") for written in column.to_pylist())


def jaccard(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Shared signatures as a share of all of both sorted sets, or 0 once it is sure to be under ``least``."""
    shorter, longer = sorted((a, b), key=len)
    if not len(longer):
        return 1.0
    total, shared = len(a) + len(b), 0
    needed = least / (1 + least) * total - 1e-9
    for first in range(0, len(shorter), 256):
        if shared + len(shorter) - first < needed:
            return 0.0
        part = shorter[first : first + 256]
        place = np.searchsorted(longer, part)
        shared += int(np.count_nonzero(longer[np.minimum(place, len(longer) - 1)] == part))
    return shared / (total - shared) if shared >= needed else 0.0


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text."""
    return F.arrow_udf(_write, "string")(text)


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """How alike two fingerprints are, from 0 to 1; 0 if that is under ``least``."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([jaccard(*pair, least) for pair in zip(_read(left), _read(right))], pa.float64())

    return F.arrow_udf(compare, "double")(a, b)


def similar_to(queries: DataFrame, texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Pairs of a query and a text whose fingerprints are alike by ``least`` or more, and their ``likeness``.

    ``queries`` has query_id and fingerprint, ``texts`` has text_id and fingerprint. Ids are unique; rows
    with an empty fingerprint find nothing.
    """
    size = (F.length("fingerprint") / _DIGITS).cast("int")
    # a set of any length finds its partners among lengths up to 1 / least times as large or small
    partition = F.floor(F.log(size.cast("double")) / math.log(1 / least)).cast("int")
    first = size - F.ceil(size * least - 1e-9).cast("int") + 1

    def dealt(rows: DataFrame, places: Column) -> DataFrame:
        starts = F.sequence(F.lit(0), first - 1)
        values = F.transform(starts, lambda i: F.substring("fingerprint", i * _DIGITS + 1, F.lit(_DIGITS)))
        spread = rows.where(size > 0).select(rows.columns[0], places.alias("partition"), values.alias("values"))
        return spread.select(rows.columns[0], F.explode("partition").alias("partition"), "values").select(
            rows.columns[0], "partition", F.explode("values").alias("value")
        )

    queries, texts = queries.select("query_id", "fingerprint"), texts.select("text_id", "fingerprint")
    near = dealt(queries, F.sequence(partition - 1, partition + 1))
    pairs = near.join(dealt(texts, F.array(partition)), ["partition", "value"]).select("query_id", "text_id").distinct()
    both = pairs.join(queries, "query_id").join(texts.withColumnRenamed("fingerprint", "other"), "text_id")
    return both.select("query_id", "text_id", likeness(F.col("fingerprint"), F.col("other"), least).alias("likeness")).where(F.col("likeness") >= least)
