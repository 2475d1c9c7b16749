"""Column expressions comparing a query's stems or vectors with a product field.

All of them are built-in higher-order functions, so they run in the JVM with
no Python round trip. Null inputs score 0 rather than failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def common_words(a: Column, q: Column) -> Column:
    """Multiset overlap: sum over distinct stems of q of the smaller count in a and q.

    ``[a, a, b]`` and ``[a, a, a]`` give 2. A null list gives 0.
    """
    overlap = F.aggregate(
        F.array_distinct(q),
        F.lit(0),
        lambda acc, s: acc
        + F.least(F.size(F.filter(q, lambda x: x == s)), F.size(F.filter(a, lambda x: x == s))),
    )
    return F.when(a.isNull() | q.isNull(), F.lit(0)).otherwise(overlap).cast("int")


def bag_jaccard(common: Column, a: Column, q: Column) -> Column:
    """Overlap over the summed lengths, so identical lists score 0.5.

    Null lists, and two empty lists, give 0.
    """
    total = F.size(a) + F.size(q)
    return (
        F.when(a.isNull() | q.isNull(), F.lit(0.0))
        .when(total == 0, F.lit(0.0))
        .otherwise(common.cast("double") / total)
    )


def token_count(tokens: Column) -> Column:
    """Number of tokens, repeats included; null gives 0."""
    return F.coalesce(F.array_size(tokens), F.lit(0)).cast("int")


def coverage(common: Column, length: Column) -> Column:
    """Share of query stems found in a field; a query of length 0 gives 0."""
    return F.when(length == 0, F.lit(0.0)).otherwise(common.cast("double") / length)


def norm(values: Column) -> Column:
    """Euclidean length of an array of weights; null gives 0."""
    sq = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.coalesce(F.sqrt(sq), F.lit(0.0))


def sparse_dot(q_indices: Column, q_values: Column, other: Column) -> Column:
    """Dot product of a sparse vector given as (indices, values) with a bucket map.

    Walks the shorter query vector and looks each bucket up in ``other``.
    """
    products = F.zip_with(
        q_indices, q_values, lambda i, v: v * F.coalesce(F.try_element_at(other, i), F.lit(0.0))
    )
    return F.coalesce(F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x), F.lit(0.0))


def dense_dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long arrays of doubles."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def cosine(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    """dot / (|a| |b|), from -1 to 1; 0 when either vector is missing or all zero."""
    denom = norm_a * norm_b
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot / denom))  # rounding can carry equal vectors past 1
    return F.when(dot.isNull() | denom.isNull() | (denom == 0), F.lit(0.0)).otherwise(bounded)


def dense_cosine(a: Column, b: Column) -> Column:
    """Cosine of two dense arrays; 0 when either is null or all zero."""
    return cosine(dense_dot(a, b), norm(a), norm(b))


def blend(t: Column, d: Column, a: Column, weights: tuple[float, float, float]) -> Column:
    """Weighted sum of the title, description and attribute scores."""
    wt, wd, wa = weights
    return F.lit(wt) * t + F.lit(wd) * d + F.lit(wa) * a


# The three weightings of title, description and attribute similarity.
BALANCED = (0.5, 0.3, 0.2)
TITLE_HEAVY = (0.6, 0.3, 0.1)
PLAIN_SUM = (1.0, 1.0, 1.0)
