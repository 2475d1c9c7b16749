"""Byte-pair encoding and decoding of whole texts in constant extra memory.

Encoding is a transducer with bounded lookahead. From the merge list alone it computes how far to
the left further input can still move a token boundary. Text further back than that is stable, so
its tokens leave the buffer at once, and a word of any length needs one short buffer.

Why the bound holds: apply the merges in rank order to a text and to the same text with more after
it. Both start with a boundary where the shorter one ends. It moves left only when a merge (u, v)
joins over it, and then by the length of u. The next merge (u', v') that moves it has a higher rank,
and v' starts with u. The longest sum of such lengths over all chains of merges is the lookahead.

Decoding turns token ids into bytes and feeds them to an incremental UTF-8 decoder, which carries
characters that are split between tokens from one step to the next.

Null text counts as empty; empty text has no tokens.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Iterator
from functools import cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How byte-level tokenizers cut text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Memory for the words that a task remembers. Once it is full, those not met since it was last full are dropped.
REMEMBERED_BYTES = 80_000_000
#: Bytes that a dictionary needs for an entry beside its key and value.
ENTRY_BYTES = 100
DECODED_AT_ONCE = 1 << 16


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, mapped to the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Merges:
    """The vocabulary, merge ranks and lookahead of one tokenizer file."""

    def __init__(self, specification: str):
        parts = json.loads(specification)
        letters = byte_characters()
        vocabulary = parts["model"]["vocab"]
        as_bytes = {token: bytes(letters[c] for c in token) for token in vocabulary if all(c in letters for c in token)}
        self.pieces = [b""] * (max([*vocabulary.values(), *(t["id"] for t in parts["added_tokens"])]) + 1)
        for token, piece in as_bytes.items():
            self.pieces[vocabulary[token]] = piece
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        for content, number in self.special.items():
            self.pieces[number] = content.encode()
        self.single = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in parts["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.lookahead = sufficient_lookahead([(as_bytes[a], as_bytes[b]) for a, b in pairs])

    def merge(self, data: bytes) -> list[int]:
        """Token ids of a short byte string: the pair of lowest rank merges first, the leftmost of equals."""
        ids = [self.single[b] for b in data]
        rank_of, merged, none = self.ranks.get, self.merged, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            k = ranks.index(best)
            ids[k] = merged[best]
            del ids[k + 1], ranks[k]
            if k:
                ranks[k - 1] = rank_of((ids[k - 1], ids[k]), none)
            if k < len(ranks):
                ranks[k] = rank_of((ids[k], ids[k + 1]), none)
        return ids

    def stream(self, data: bytes) -> Iterator[int]:
        """Token ids of a word of any length. Only the lookahead and as much again is held at a time."""
        at, window = 0, 2 * self.lookahead + 64
        while len(data) - at > window:
            stable = at + window - self.lookahead
            for token in self.merge(data[at : at + window]):
                if at + len(self.pieces[token]) > stable:
                    break
                yield token
                at += len(self.pieces[token])
        yield from self.merge(data[at:])


def sufficient_lookahead(pairs: list[tuple[bytes, bytes]]) -> int:
    """Bytes before the end of the input so far in which later input can still move token boundaries."""
    reach: dict[bytes, int] = {}
    for left, right in pairs:
        before = max((reach.get(right[:k], 0) for k in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), len(left) + before)
    return max(reach.values(), default=0)


class Encoder(dict):
    """Ids of text that follows a space, as little-endian unsigned 32-bit integers, remembered by text."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges
        self.older: dict[str, bytes] = {}
        self.held = 0
        self.special = merges.special and re.compile("(" + "|".join(map(re.escape, sorted(merges.special, key=len, reverse=True))) + ")")

    def __missing__(self, text: str) -> bytes:
        ids = self.older.get(text) or self.words(" " + text)
        size = getsizeof(text) + getsizeof(ids) + ENTRY_BYTES
        if self.held + size > REMEMBERED_BYTES:
            self.older = dict(self)
            self.clear()
            self.held = 0
        if size <= REMEMBERED_BYTES // 1000:
            self[text] = ids
            self.held += size
        return ids

    def words(self, text: str) -> bytes:
        found = WORDS.findall(text)
        if len(found) == 1:
            return self.word(text)
        return b"".join([self[word[1:]] if word[0] == " " else self.word(word) for word in found])

    def word(self, word: str) -> bytes:
        data = word.encode()
        tokens = self.merges.merge(data) if len(data) < 64 else [*self.merges.stream(data)]
        return struct.pack(f"<{len(tokens)}I", *tokens)

    def plain(self, text: str) -> bytes:
        """A single space between two other characters always starts a word, so the text can be cut there."""
        first, *rest = text.split(" ")
        if "" in rest or re.search(r"\s ", text):
            return self.words(text)
        return self.words(first) + b"".join(map(self.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        if not self.special or not self.special.search(text):
            return self.plain(text)
        parts = self.special.split(text)
        return b"".join(struct.pack("<I", self.merges.special[x]) if k % 2 else self.plain(x) for k, x in enumerate(parts) if x)


def decode_ids(ids: bytes, pieces: list[bytes]) -> str:
    """Text of little-endian ids. Bytes that are no UTF-8 become U+FFFD."""
    state = codecs.getincrementaldecoder("utf-8")("replace")
    numbers = np.frombuffer(ids, "<u4")
    steps = (numbers[k : k + DECODED_AT_ONCE].tolist() for k in range(0, len(numbers), DECODED_AT_ONCE))
    return "".join(state.decode(b"".join(map(pieces.__getitem__, step))) for step in steps) + state.decode(b"", final=True)


@cache
def tokenizer(specification: str) -> Merges:
    """One for each Python worker and tokenizer file."""
    return Merges(specification)


def read_tokenizer(path: str) -> str:
    """The text of a byte-level BPE tokenizer file. It is as large as its vocabulary, whatever the corpus."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Binary column of token ids, four bytes each, little-endian."""
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use = Encoder(tokenizer(shared.value))
        for texts in batches:
            yield pa.array((use.encode(x.as_py() or "") for x in texts), pa.binary())

    return F.arrow_udf(run, "binary")(text)


def decode(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """Text column of a binary column of token ids."""
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(rows: pa.Array) -> pa.Array:
        pieces = tokenizer(shared.value).pieces
        return pa.array((decode_ids(x.as_py() or b"", pieces) for x in rows), pa.string())

    return F.arrow_udf(run, "string")(ids)


def round_trip(spark: SparkSession, documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """All columns of ``documents``, with ``token_ids`` and the ``decoded_text`` that they give back.

    Columns of ``documents`` with these two names are replaced. Both come from one pass over the texts.
    """
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        use = Encoder(tokenizer(shared.value))
        for texts in batches:
            ids = pa.array((use.encode(x.as_py() or "") for x in texts), pa.binary())
            decoded = pa.array((decode_ids(x.as_py(), use.merges.pieces) for x in ids), pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded_text"])

    both = F.arrow_udf(run, "struct<token_ids:binary,decoded_text:string>")("text")
    found = documents.withColumn("token_ids", both)
    return found.withColumns({name: F.col("token_ids")[name] for name in ("token_ids", "decoded_text")})
