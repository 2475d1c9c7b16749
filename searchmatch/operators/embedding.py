"""Skip-gram word vectors and pooled document embeddings (MLlib Word2Vec).

Training uses MLlib's distributed Word2Vec with the settings of the original
pipeline: 100 dimensions, minimum count 5, window 5, one pass, step 0.025. The
vocabulary and its vectors live on the driver, as MLlib requires, and the
minimum count bounds their size. Inputs must be sorted within partitions by a
unique key before fitting, so a seeded fit repeats on the same layout. Texts
that count many times are sorted before they are repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchmatch.operators.word_blocks import with_rows_of_words

VECTOR_SIZE = 100
MIN_COUNT = 5
WINDOW = 5
STEP = 0.025
MAX_ITER = 1
MAX_SENTENCE_LENGTH = 1000


class EmptyVocabulary(ValueError):
    """No stem of a field occurs often enough to get a word vector."""


def fit_word_vectors(sentences: DataFrame, stems_col: str, seed: int, partitions: int, min_count: int = MIN_COUNT) -> Word2VecModel:
    """Fit Word2Vec on the non-null stem lists of ``sentences``, in their order."""
    estimator = Word2Vec(
        vectorSize=VECTOR_SIZE,
        minCount=min_count,
        windowSize=WINDOW,
        maxIter=MAX_ITER,
        stepSize=STEP,
        numPartitions=partitions,
        maxSentenceLength=MAX_SENTENCE_LENGTH,
        seed=seed,
        inputCol=stems_col,
        outputCol="_embedding",
    )
    try:
        return estimator.fit(sentences.where(F.col(stems_col).isNotNull()).select(stems_col))
    except IllegalArgumentException as error:
        if "vocabulary size should be > 0" not in str(error):
            raise
        raise EmptyVocabulary(f"no stem of {stems_col} occurs {min_count} times or more") from error


def word_vector_table(model: Word2VecModel) -> DataFrame:
    """(word, vector) with the vector as an array of doubles."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


#: Word vectors up to this size are sent to every task; of more, each block of texts gets those of its words.
BROADCAST_BYTES = 64 << 20


def fits_tasks(model: Word2VecModel, broadcast_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the vectors of ``model`` are small enough to be sent to every task."""
    return model.getVectors().count() * model.getVectorSize() * 4 <= broadcast_bytes


def add_embedding(
    df: DataFrame, model: Word2VecModel, stems_col: str, out_col: str, keys: list[str], broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Pooled embedding: sum of known stems' vectors over the count of all stems.

    No known stem gives zeros and a null list gives null. ``keys`` name a row of ``df``.
    """
    if not fits_tasks(model, broadcast_bytes):
        return _add_joined_embedding(df, model.getVectors(), model.getVectorSize(), stems_col, out_col, keys)
    tmp = f"_{out_col}_in"
    vec = f"_{out_col}_vec"
    m = model.copy()
    m.setInputCol(tmp)
    m.setOutputCol(vec)
    out = m.transform(df.withColumn(tmp, F.coalesce(F.col(stems_col), F.array().cast("array<string>"))))
    dense = vector_to_array(F.col(vec))
    return out.withColumn(
        out_col, F.when(F.col(stems_col).isNull(), F.lit(None).cast("array<double>")).otherwise(dense)
    ).drop(tmp, vec)


def pool(lists: pa.Array, words: pa.Array, vectors: np.ndarray, slice_words: int = 1 << 16) -> pa.Array:
    """Sum of the vectors of each list's known words over its length; zeros for empty lists, null for null."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    codes = pc.fill_null(pc.index_in(lists.flatten(), value_set=words), len(words)).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lists)), lengths)[codes < len(words)]
    codes = codes[codes < len(words)]
    sums = np.zeros((len(lists), vectors.shape[1]))
    for start in range(0, len(codes), slice_words):
        row, first = np.unique(rows[start : start + slice_words], return_index=True)
        sums[row] += np.add.reduceat(vectors[codes[start : start + slice_words]], first, axis=0)
    sums /= np.maximum(lengths, 1)[:, None]
    offsets = pa.array(np.arange(len(lists) + 1) * vectors.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(sums.ravel()), mask=lists.is_null())


def _add_joined_embedding(df: DataFrame, vectors: DataFrame, size: int, stems_col: str, out_col: str, keys: list[str]) -> DataFrame:
    """``add_embedding`` that gives each block of rows the vectors of its own words."""
    table = vectors.select("word", vector_to_array("vector", "float32").alias("vector"))
    n_words = df.agg(F.sum(F.size(stems_col))).first()[0] or 0

    def pool_block(block: pa.Table, rows: pa.Table) -> pa.Table:
        words = rows["word"].combine_chunks()
        known = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
        pooled = [pool(part, words.cast(part.type.value_type), known) for part in block[stems_col].chunks]
        return block.append_column(out_col, pa.chunked_array(pooled, pa.list_(pa.float64())))

    schema = T.StructType([*df.schema, T.StructField(out_col, T.ArrayType(T.DoubleType()))])
    return with_rows_of_words(df, keys, F.col(stems_col), n_words, table, pool_block, schema)


def replicate(df: DataFrame, count_col: str, key: str, chunk: int = 4096) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over tasks, in the order of ``key`` within each.

    Rows are first split into chunks of at most ``chunk`` copies, the chunks
    are hash-partitioned and sorted, and only then expanded. So a row that must
    appear millions of times is expanded by many tasks instead of one, and no
    copy is shuffled or sorted.
    """
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.ceil(n / chunk).cast("int") - 1)))
    size = F.least(F.lit(chunk), n - F.col("_chunk") * chunk)
    placed = chunks.repartition("_chunk", key).sortWithinPartitions(key, "_chunk")
    return placed.withColumn("_copy", F.explode(F.sequence(F.lit(1), size.cast("int")))).drop("_chunk", "_copy")
