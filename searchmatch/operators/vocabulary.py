"""The stem vocabulary and the stem lists of documents.

Stemming runs once per distinct token: every document's filtered tokens are
exploded, counted per token (combined map-side), and the distinct tokens get
their Porter2 stems as column expressions. Documents then look their stems up
in the words that stemming changes, which are sent to every task, so no text is
shuffled. If there are too many of them, each block of documents gets those that
it uses. ``stem_documents`` does the same for single tokens, by a plain join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchmatch.functions.stemming import add_stem_column
from searchmatch.functions.text import english_stop_words, filtered_tokens
from searchmatch.operators.skew import hot_counts, salted_join
from searchmatch.operators.word_blocks import with_rows_of_words


def split_texts(lowered: pa.Array, stop_words: pa.Array) -> pa.Array:
    """``filtered_tokens`` of lower-case texts, for a whole Arrow batch."""
    spaced = pc.replace_substring_regex(lowered, r"[\t\n\r\f\v]", " ")
    stripped = pc.utf8_rtrim(spaced, " ")
    lists = pc.split_pattern(stripped, " ")
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    flat = lists.flatten()
    blank = pc.and_(pc.equal(stripped, ""), pc.not_equal(spaced, "")).fill_null(False).to_numpy(zero_copy_only=False)
    keep = ~pc.is_in(flat, value_set=stop_words.cast(flat.type)).to_numpy(zero_copy_only=False) & ~np.repeat(blank, lengths)
    kept = np.concatenate([[0], np.cumsum(keep)])
    offsets = kept[np.concatenate([[0], np.cumsum(lengths)])]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat.filter(pa.array(keep)), mask=lists.is_null())


def token_occurrences(docs: DataFrame, text_cols: list[str]) -> DataFrame:
    """(token, n) counts of filtered tokens over ``text_cols`` of ``docs``."""
    stop_words = pa.array(english_stop_words())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch.columns:
                yield pa.RecordBatch.from_arrays(pc.value_counts(split_texts(texts, stop_words).flatten()).flatten(), ["token", "n_occurrences"])

    counted = docs.select(*[F.lower(c).alias(f"text_{i}") for i, c in enumerate(text_cols)]).mapInArrow(count, "token string, n_occurrences bigint")
    return counted.groupBy("token").agg(F.sum("n_occurrences").alias("n_occurrences"))


def build_vocabulary(occurrences: list[DataFrame]) -> DataFrame:
    """(token, stem, n_occurrences) over all given occurrence counts."""
    union = occurrences[0]
    for o in occurrences[1:]:
        union = union.unionByName(o)
    counted = union.groupBy("token").agg(F.sum("n_occurrences").alias("n_occurrences"))
    return add_stem_column(counted, "token", "stem").select("token", "stem", "n_occurrences")


def extend_vocabulary(occurrences: list[DataFrame], known: list[DataFrame]) -> DataFrame:
    """``build_vocabulary`` that takes the stems of tokens in the ``known`` vocabularies and stems only new ones."""
    if not known:
        return build_vocabulary(occurrences)
    counted = reduce(DataFrame.unionByName, occurrences).groupBy("token").agg(F.sum("n_occurrences").alias("n_occurrences"))
    stems = reduce(DataFrame.union, [k.select("token", "stem") for k in known]).distinct()
    looked_up = counted.join(stems.hint("merge"), "token", "left").withColumn("_new", F.when(F.col("stem").isNull(), F.col("token")))
    return add_stem_column(looked_up, "_new", "_new_stem").select("token", F.coalesce("stem", "_new_stem").alias("stem"), "n_occurrences")


def common_tokens(vocabulary: DataFrame) -> DataFrame | None:
    """Tokens with more occurrences than one task should look up, with a salt count; None if there are none."""
    total = vocabulary.agg(F.sum("n_occurrences")).first()[0] or 0
    partitions = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hot_counts(vocabulary.select("token", F.col("n_occurrences").alias("n")), "token", total, partitions)


#: Up to this number, the words that stemming changes are sent to every task; of more, each block of texts gets its own.
BROADCAST_WORDS = 1_000_000


def replace_words(lists: pa.Array, words: pa.Array, replacements: pa.Array) -> pa.Array:
    """Lists of strings with each of ``words`` replaced; other strings and null lists stay."""
    flat = lists.flatten()
    found = pc.index_in(flat, value_set=words.cast(flat.type))
    ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    return pa.ListArray.from_arrays(offsets, pc.coalesce(replacements.cast(flat.type).take(found), flat), mask=lists.is_null())


def _changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that stemming changes. As a condition on columns, Spark would repeat all stages of the stemmer in one expression."""
    for batch in batches:
        yield batch.filter(pc.not_equal(batch.column("token"), batch.column("stem")))


def look_up_stems(
    docs: DataFrame,
    keys: list[str],
    fields: dict[str, str],
    vocabulary: DataFrame,
    carry: list[str] | None = None,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """``stem_documents`` that shuffles no text while the words that stemming changes fit every task, and no single token beyond.

    ``vocabulary`` must have every token of the texts.
    """
    carry = carry or []
    changes = vocabulary.select("token", "stem").mapInArrow(_changed, "token string, stem string")
    changed = changes.limit(broadcast_words + 1).toArrow()
    stop_words = pa.array(english_stop_words())
    if changed.num_rows > broadcast_words:
        texts = docs.select(*keys, *[F.lower(text).alias(out) for out, text in fields.items()], *carry)
        split = F.arrow_udf(lambda lowered: split_texts(lowered, stop_words), "array<string>")
        words = F.concat(*[F.coalesce(split(out), F.array().cast("array<string>")) for out in fields])
        schema = T.StructType([T.StructField(f.name, T.ArrayType(T.StringType()) if f.name in fields else f.dataType) for f in texts.schema])

        def stem_block(block: pa.Table, rows: pa.Table) -> pa.Table:
            known = [rows[c].combine_chunks() for c in ("word", "stem")]
            for out in fields:
                lists = [replace_words(split_texts(part, stop_words), *known) for part in block[out].chunks]
                block = block.set_column(block.column_names.index(out), out, pa.chunked_array(lists, pa.list_(block[out].type)))
            return block

        n_words = vocabulary.agg(F.sum("n_occurrences")).first()[0]
        return with_rows_of_words(texts, keys, words, n_words, changes.withColumnRenamed("token", "word"), stem_block, schema)
    sent = docs.sparkSession.sparkContext.broadcast(changed.combine_chunks())

    def stems(lowered: pa.Array) -> pa.Array:
        return replace_words(split_texts(lowered, stop_words), *(pa.concat_arrays(sent.value.column(c).chunks or [pa.array([], pa.string())]) for c in ("token", "stem")))

    look_up = F.arrow_udf(stems, "array<string>")
    return docs.select(*keys, *[look_up(F.lower(text)).alias(out) for out, text in fields.items()], *carry)


def stem_documents(
    docs: DataFrame,
    keys: list[str],
    fields: dict[str, str],
    vocabulary: DataFrame,
    common: DataFrame | None,
    carry: list[str] | None = None,
) -> DataFrame:
    """Replace each text column by its stem list.

    ``fields`` maps an output column to a text column of ``docs``. ``keys``
    must identify a row of ``docs``; ``carry`` lists columns that depend only
    on the keys and are kept. ``common`` comes from ``common_tokens``. Null text gives a null list, text without
    content words an empty list.
    """
    carry = carry or []
    names = list(fields)
    exploded = []
    for i, (out, text) in enumerate(fields.items()):
        # Tokens go into a column first: referring to the token expression twice
        # next to a generator makes Spark evaluate it far more slowly.
        tokenized = docs.withColumn("_tokens", filtered_tokens(F.col(text)))
        exploded.append(
            tokenized.select(
                *keys,
                *carry,
                F.lit(i).alias("_f"),
                F.col("_tokens").isNull().alias("_null"),
                F.posexplode_outer("_tokens").alias("_pos", "token"),
            )
        )
    rows = exploded[0]
    for e in exploded[1:]:
        rows = rows.unionByName(e)
    looked_up = salted_join(rows, vocabulary.select("token", "stem"), "token", [*keys, "_pos"], "left", common)
    aggs = []
    for i, out in enumerate(names):
        entries = F.collect_list(
            F.when((F.col("_f") == i) & F.col("_pos").isNotNull(), F.struct("_pos", "stem"))
        )
        is_null = F.max(F.when(F.col("_f") == i, F.col("_null")))
        aggs.append(
            F.when(is_null, F.lit(None).cast("array<string>"))
            .otherwise(F.transform(F.sort_array(entries), lambda e: e["stem"]))
            .alias(out)
        )
    aggs += [F.first(c).alias(c) for c in carry]
    return looked_up.groupBy(*keys).agg(*aggs)
