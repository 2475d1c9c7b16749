"""Removes runs of lines that stand earlier in the corpus.

Every window of three consecutive lines is hashed. A window found more than once keeps its first
place, by document id and then position; the lines under all later places go, overlaps merged.
Documents with fewer than three lines have no window and stay whole, as do windows of blank lines.
Rows equal in id and text count as one document and get the same result. Null text stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchmatch.llm.shared import document_key, packed, saved

WINDOW_LINES = 3


def line_windows(documents: DataFrame) -> DataFrame:
    """doc_id, line_key, position and digest of each window of lines that aren't all blank."""
    lines = F.split("text", "\n")
    starts = F.sequence(F.lit(0), F.size(lines) - WINDOW_LINES)
    windows = documents.where(F.size(lines) >= WINDOW_LINES).select(
        "doc_id",
        "line_key",
        F.posexplode(F.transform(starts, lambda k: F.array_join(F.slice(lines, k + 1, WINDOW_LINES), "\n"))).alias("position", "window"),
    )
    return windows.where(F.col("window").rlike(r"\S")).select("doc_id", "line_key", "position", F.unhex(F.md5("window")).alias("digest"))


def repeated_spans(windows: DataFrame) -> DataFrame:
    """For each document with lines to remove, its merged spans [first, last), in order."""
    place = F.struct("doc_id", "line_key", "position")
    firsts = windows.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("places")).where("places > 1")
    later = (
        windows.join(firsts.select("digest", "first"), "digest")
        .where(~place.eqNullSafe(F.col("first")))
        .select("line_key", "position")
    )
    before = Window.partitionBy("line_key").orderBy("position")
    apart = F.col("position") > F.coalesce(F.lag("position").over(before), F.lit(-1 - WINDOW_LINES)) + WINDOW_LINES
    runs = later.withColumn("apart", apart.cast("long")).withColumn("run", F.sum("apart").over(before))
    spans = runs.groupBy("line_key", "run").agg(
        F.min("position").alias("first"), (F.max("position") + WINDOW_LINES).alias("last")
    )
    return spans.groupBy("line_key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("removed_spans"))


def remove_repeated_lines(documents: DataFrame, count_as: str = "n_removed_lines") -> DataFrame:
    """All columns of ``documents``, ``text`` without repeated runs of lines, and the number of removed lines.

    A column of ``documents`` named ``count_as``, as that number is, is replaced.
    """
    documents = documents.drop(count_as)
    spans = repeated_spans(saved(line_windows(documents.select("doc_id", "text", document_key("doc_id", "text").alias("line_key")))))
    text = F.col("row.text")
    lines = F.split(text, "\n")
    starts = F.concat(F.array(F.lit(0)), F.col("removed_spans.last"))
    ends = F.concat(F.col("removed_spans.first"), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(starts, ends, lambda first, last: F.slice(lines, first + 1, last - first)))
    removed = F.size(lines) - F.size(kept)
    whole = F.col("removed_spans").isNull()
    return packed(documents, "line_key", "doc_id", "text").join(spans, "line_key", "left").select(
        *(F.col(f"row.`{c}`") if c != "text" else F.when(whole, text).otherwise(F.array_join(kept, "\n")).alias("text") for c in documents.columns),
        F.when(whole, 0).otherwise(removed).cast("long").alias(count_as),
    )
