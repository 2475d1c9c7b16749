"""What the stem lists and embeddings of two texts have in common, for whole Arrow batches at once.

A stem list is compared by two arrays of equal length: a 64-bit hash and a hash bucket of each stem.
Both are shorter than the stems, so joins carry them instead of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from searchmatch.operators.weighting import bucket_of

MEASURES = "struct<different:int,norm:double>"
OVERLAP = "struct<common:int,shared:int,dot:double>"


def with_hashes(stems: Column, num_buckets: int) -> tuple[Column, Column]:
    """The hash and the bucket of each stem of a list; null stays null."""
    return F.transform(stems, lambda s: F.xxhash64(s)), F.transform(stems, lambda s: bucket_of(s, num_buckets).cast("int"))


def _entries(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every entry; null lists have none."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy(zero_copy_only=False)


def counted(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, value and count of each different value of every list."""
    rows, values = _entries(lists)
    different, codes = np.unique(values, return_inverse=True)
    keys, counts = np.unique(rows * max(1, len(different)) + codes, return_counts=True)
    return keys // max(1, len(different)), different[keys % max(1, len(different))], counts


def matched(queries: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, value and count of each different value of the queries' lists, and its count in the same row's text."""
    rows, values = _entries(queries)
    asked, codes = np.unique(values, return_inverse=True)
    keys, counts = np.unique(rows * max(1, len(asked)) + codes, return_counts=True)
    if not len(keys):
        return keys, values, counts, counts
    lengths = pc.fill_null(pc.list_value_length(texts), 0).to_numpy(zero_copy_only=False)
    code = pc.index_in(texts.flatten(), value_set=pa.array(asked, texts.type.value_type))
    known = code.is_valid().to_numpy(zero_copy_only=False)
    text_keys = np.repeat(np.arange(len(texts)), lengths)[known] * len(asked) + code.drop_null().to_numpy()
    place = np.minimum(np.searchsorted(keys, text_keys), len(keys) - 1)
    found = np.bincount(place[keys[place] == text_keys], minlength=len(keys))
    return keys // len(asked), asked[keys % len(asked)], counts, found


def measures(idf: np.ndarray):
    """Column function of a list's hashes and buckets: its number of different stems and the length of its TF-IDF vector."""

    def run(hashes: pa.Array, buckets: pa.Array) -> pa.Array:
        different = np.bincount(counted(hashes)[0], minlength=len(hashes))
        rows, bucket, counts = counted(buckets)
        norm = np.sqrt(np.bincount(rows, (counts * idf[bucket.astype(np.int64)]) ** 2, len(hashes)))
        return pa.StructArray.from_arrays([pa.array(different, pa.int32()), pa.array(norm, pa.float64())], ["different", "norm"])

    return F.arrow_udf(run, MEASURES)


def overlap(query_idf: np.ndarray, text_idf: np.ndarray):
    """Column function of the hashes and buckets of a query and of a text.

    ``common`` counts shared stems with their repeats, ``shared`` the different ones; ``dot`` is the product
    of the TF-IDF vectors.
    """
    weights = query_idf * text_idf

    def run(query: pa.Array, query_buckets: pa.Array, text: pa.Array, text_buckets: pa.Array) -> pa.Array:
        size = len(query)
        rows, _, counts, found = matched(query, text)
        common, shared = np.bincount(rows, np.minimum(counts, found), size), np.bincount(rows, found > 0, size)
        rows, bucket, counts, found = matched(query_buckets, text_buckets)
        dot = np.bincount(rows, counts * found * weights[bucket.astype(np.int64)], size)
        columns = [pa.array(common.astype(np.int32)), pa.array(shared.astype(np.int32)), pa.array(dot, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["common", "shared", "dot"])

    return F.arrow_udf(run, OVERLAP)


def _rows(vectors: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix, null as zeros."""
    present = vectors.is_valid().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), len(flat) // max(1, present.sum())))
    matrix[present] = flat.reshape(present.sum(), matrix.shape[1])
    return matrix


def _cosines(a: pa.Array, b: pa.Array) -> pa.Array:
    a, b = _rows(a), _rows(b)
    if not a.shape[1] or not b.shape[1]:
        return pa.array(np.zeros(len(a)))
    lengths = np.sqrt(np.einsum("ij,ij->i", a, a)) * np.sqrt(np.einsum("ij,ij->i", b, b))
    dots = np.einsum("ij,ij->i", a, b)
    return pa.array(np.clip(np.divide(dots, lengths, out=np.zeros(len(a)), where=lengths > 0), -1, 1))


def vector_cosine(a: Column, b: Column) -> Column:
    """Cosine of two equally long arrays of doubles, from -1 to 1; 0 when either is null or all zero."""
    return F.arrow_udf(_cosines, "double")(a, b)
