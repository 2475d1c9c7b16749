"""Rewrites texts so that a model learns to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix, and written with the middle last. Where
the cuts fall, whether a text is rewritten, and in which of two orders, comes from a digest of a seed
and the text's key, so it repeats on any cluster.

Cuts are ranks among the lines, and the text is stored by characters. An indexable skip list over the
lines turns one into the other: each link of its express lanes knows how many lines and how many
characters it passes, and descending from the sparsest lane adds these widths up to the exact rank.

Null and empty texts, and texts that hold one of the markers, stay plain. A null key counts as empty.
Repeated rows are cut alike. Columns of ``documents`` with the names of added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
#: Percentage of texts rewritten, and of these, written with the suffix first.
RATE, SUFFIX_FIRST = 100, 50
#: One of so many links of a lane, on average, also stands in the next lane.
THINNING = 8

#: A lane: the place in the lane below of each link's start, and the lines and characters that the link passes.
Lane = tuple[np.ndarray, np.ndarray, np.ndarray]


def line_lengths(text: str) -> np.ndarray:
    """Characters of each line, its line feed included."""
    lines = text.split("\n")
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    lengths[:-1] += 1
    return lengths if lengths[-1] else lengths[:-1]


def skip_list(lengths: np.ndarray) -> list[Lane]:
    """Lanes from one link per line to the sparsest. Which links go up is drawn from their places, and the first always does."""
    below, lines, characters = np.arange(len(lengths)), np.ones(len(lengths), np.int64), lengths
    lanes = [(below, lines, characters)]
    while len(below) > THINNING:
        draws = (np.arange(len(below), dtype=np.uint64) + np.uint64(len(lanes))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
        risen = draws % np.uint64(THINNING) == 0
        risen[0] = True
        below = np.flatnonzero(risen)
        lines, characters = np.add.reduceat(lines, below), np.add.reduceat(characters, below)
        lanes.append((below, lines, characters))
    return lanes


def characters_before(lanes: list[Lane], rank: int) -> int:
    """Characters of the first ``rank`` lines."""
    link, passed, total = 0, 0, 0
    for below, lines, characters in reversed(lanes):
        while link < len(lines) and passed + lines[link] <= rank:
            passed += int(lines[link])
            total += int(characters[link])
            link += 1
        if passed == rank:
            break
        link = int(below[link])
    return total


def _cut(texts: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Number of lines of each text, and the characters before its smaller and its larger cut."""
    for column, first, second in texts:
        found = np.zeros((3, len(column)), np.int64)
        for row, (text, *draws) in enumerate(zip(column, first.to_numpy(), second.to_numpy())):
            lengths = line_lengths(text.as_py() or "")
            lanes = skip_list(lengths)
            ranks = sorted(int(draw) % (len(lengths) + 1) for draw in draws)
            found[:, row] = len(lengths), *(characters_before(lanes, rank) for rank in ranks)
        yield pa.StructArray.from_arrays([pa.array(x) for x in found], ["n", "first", "second"])


def rebuilt(output: Column, form: Column) -> Column:
    """The text that ``output`` was written from."""

    def split(body: Column, mark: str) -> tuple[Column, Column]:
        before = F.substring_index(body, mark, 1)
        return before, F.substr(body, F.length(before) + len(mark) + 1)

    body = F.substr(output, F.lit(len(PREFIX) + 1))
    prefix, rest = split(body, SUFFIX)
    suffix, middle = split(rest, MIDDLE)
    in_order = F.concat(prefix, middle, suffix)
    suffix, rest = split(body, PREFIX)
    prefix, middle = split(rest, MIDDLE)
    return F.when(form == "plain", output).when(form == "psm", in_order).otherwise(F.concat(prefix, middle, suffix))


def fill_in_middle(documents: DataFrame, key: str, seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``documents`` with n (lines), form (plain, psm or spm), prefix_chars, middle_chars and ``output``.

    ``key`` names the column whose value, with ``seed``, fixes the cuts and the form.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cut = F.arrow_udf(_cut, "struct<n:bigint,first:bigint,second:bigint>")
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (draws[2] % 100 >= rate)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = documents.withColumns({"_cut": cut("text", draws[0], draws[1]), "form": form})
    first, second = F.col("_cut.first"), F.col("_cut.second")
    prefix, middle, suffix = F.substr(text, F.lit(1), first), F.substr(text, first + 1, second - first), F.substr(text, second + 1)
    written = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    rewritten = F.col("form") != "plain"
    added = {"n": F.col("_cut.n"), "prefix_chars": F.when(rewritten, first), "middle_chars": F.when(rewritten, second - first), "output": written}
    return rows.withColumns(added).drop("_cut")
