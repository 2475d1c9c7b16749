"""Quality rules on repetition inside a text, from a suffix array over its words.

The suffixes of a text are sorted by their words, by doubling: classes of equal words give classes
of equal pairs, those of equal runs of four, and so on, and only suffixes that still have an equal go
on. Neighbours in that order share the longest prefixes, so the longest common prefix of each suffix
with its neighbours bounds the maximal repeated substring that starts there. The union of these
substrings gives the covered share of the text; the longest gives the longest repeat.

Words are runs of characters other than ASCII white space. Null and empty texts have none, and fail.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchmatch.llm.textbytes import NOT_SPACE, blocks, mixed, prefix_hashes, runs, span_hashes, texts_of

#: Words in the shortest repeated substring that counts.
SHORTEST_REPEAT = 5
LEAST_WORDS = 10
#: A word, as the rules count them.
WORD = r"[^\x20\x09-\x0D]+"
#: Percentage of words in repeated substrings that a kept text may have.
MOST_REPEATED_PERCENT = 20
#: Words in the longest repeat that a kept text may have: a long passage that stands twice is no prose.
LONGEST_REPEAT = 200

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")
MEASURES = "struct<" + ",".join(f"{name}:bigint" for name in FIELDS) + ">"
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def classes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the keys, and for each place in it the first place with an equal key."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return order, np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def repeated_lengths(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words from it on also start elsewhere in its text.

    ``words`` holds the words' hashes, ``text`` the number of the text that each stands in.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    rank = np.empty(n, np.int64)
    order, firsts = classes(mixed(words + text.astype(np.uint64)))
    rank[order] = firsts
    levels = [rank]
    while len(unsettled := np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)):
        after = unsettled + (1 << len(levels) - 1)
        inside = np.minimum(after, n - 1)
        ends = (after >= n) | (text[inside] != text[unsettled])
        # a suffix that ends here equals no other
        following = np.where(ends, unsettled, n + rank[inside])
        order, firsts = classes(rank[unsettled] * (2 * n) + following)
        before = rank[unsettled][order]
        rank = rank.copy()
        rank[unsettled[order]] = before + firsts - np.searchsorted(before, before)
        levels.append(rank)
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right, common = suffixes[:-1], suffixes[1:], np.zeros(n - 1, np.int64)
    for level in reversed(range(len(levels))):
        inside = np.maximum(left, right) < n
        equal = inside & (levels[level][np.where(inside, left, 0)] == levels[level][np.where(inside, right, 0)])
        step = equal * (1 << level)
        left, right, common = left + step, right + step, common + step
    lengths = np.zeros(n, np.int64)
    lengths[suffixes[1:]] = common
    lengths[suffixes[:-1]] = np.maximum(lengths[suffixes[:-1]], common)
    return lengths


def measure_block(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The values of FIELDS for each text of a block."""
    texts = len(offsets) - 1

    def total(where: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(where, values, minlength=texts).astype(np.int64)

    starts, ends = runs(NOT_SPACE[data], offsets)
    text = texts_of(starts, offsets)
    prefix = prefix_hashes(data)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    lengths = repeated_lengths(span_hashes(prefix, starts, ends), text)
    lengths[lengths < SHORTEST_REPEAT] = 0
    place = np.arange(len(starts))
    covered = np.maximum.accumulate(place * (lengths > 0) + lengths) > place
    longest = np.zeros(texts, np.int64)
    np.maximum.at(longest, text, lengths)

    line_starts, line_ends = runs(data != 0x0A, offsets)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_text = texts_of(line_starts, offsets)
    order, firsts = classes(mixed(span_hashes(prefix, line_starts, line_ends) + line_text.astype(np.uint64)))
    return {
        "n_words": total(text),
        "word_chars": total(text, characters[ends] - characters[starts]),
        "n_symbols": total(texts_of(np.flatnonzero(_SYMBOLS[data]), offsets)),
        "n_dup_lines": total(line_text[order[firsts < np.arange(len(order))]]),
        "n_repeat_words": total(text[covered]),
        "longest_repeat": longest,
    }


def measures(texts: pa.Array) -> pa.Array:
    parts = [measure_block(*block) for block in blocks(texts)]
    columns = [np.concatenate([part[name] for part in parts] or [np.zeros(0, np.int64)]) for name in FIELDS]
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], FIELDS)


def apply_rules(documents: DataFrame) -> DataFrame:
    """All columns of ``documents``, with FIELDS, ``base_failed`` and ``kept``.

    Columns of ``documents`` with these names are replaced.
    """
    measured = documents.withColumn("kept", F.arrow_udf(measures, MEASURES)("text"))
    measured = measured.withColumns({name: F.col("kept")[name] for name in FIELDS})
    too_repetitive = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    failed = (F.col("n_words") < LEAST_WORDS) | too_repetitive
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("longest_repeat") <= LONGEST_REPEAT)
    )


def keep_passing(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with their own columns as they were."""
    whole = documents.select("text", F.struct("*").alias("row"))
    return apply_rules(whole).where("kept").select("row.*")
