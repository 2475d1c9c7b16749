"""Looking up the words of texts in a table that is too large to send to every task.

Texts are dealt into blocks by their keys, and each block gets the table's rows of its own different
words. So a text is shuffled once, as a whole, and a common word once per block instead of once per use.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Words of a block's texts, repeats counted. A task holds one block at a time.
BLOCK_WORDS = 1 << 20


def with_rows_of_words(
    texts: DataFrame,
    keys: list[str],
    words: Column,
    n_words: int,
    table: DataFrame,
    run: Callable[[pa.Table, pa.Table], pa.Table],
    schema: T.StructType,
) -> DataFrame:
    """``run`` on each block of ``texts`` and the rows of ``table`` for its words.

    ``words`` lists a text's words, ``n_words`` is their number in all texts, and ``table`` has one row for each
    ``word``. ``keys`` only spread the texts: they may repeat or be null.
    """
    blocks = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_words // BLOCK_WORDS + 1)
    dealt = texts.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(blocks)).cast("int"))
    asked = dealt.select(F.col("_block").alias("_asking"), F.explode(words).alias("word")).distinct()
    found = asked.join(table.hint("merge"), "word")

    def run_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        return run(block.drop_columns("_block"), rows.drop_columns("_asking"))

    return dealt.groupBy("_block").cogroup(found.groupBy("_asking")).applyInArrow(run_block, schema)
