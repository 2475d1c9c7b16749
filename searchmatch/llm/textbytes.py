"""Numpy views of a column of texts as UTF-8 bytes: words, their hashes and groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes handled at once; one longer text is handled alone.
BLOCK_BYTES = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: The number whose product with the base is 1 modulo 2^64.
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, true from the first to the last byte of each range."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Everything but ASCII white space, and thus every byte of other characters.
NOT_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))


def blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of neighbouring texts and the offsets where each starts and the last ends. Null counts as empty."""
    column = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true flags; no run goes beyond its text."""
    padded = np.concatenate([[False], inside, [False]])
    first, last = inside & ~padded[:-2], inside & ~padded[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers whose order and low bits look random; different numbers stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` has the hash of any span at once."""
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans' content, wherever they stand."""
    return mixed((prefix[ends] - prefix[starts]) * powers(_INVERSE, len(prefix))[starts])


def texts_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the text that holds each position."""
    return np.searchsorted(offsets, positions, "right") - 1
