"""Hashed term frequencies, inverse document frequencies and TF-IDF vectors.

A stem's bucket is Spark's 32-bit Murmur3 hash (seed 42) of its UTF-8 bytes
modulo the number of buckets, the hashing of the original MLlib HashingTF.
Term counts are built JVM-side by a ``CountVectorizerModel`` whose vocabulary
is the bucket ids, giving MLlib sparse vectors. Document frequencies are a
weighted SQL aggregate over the vectors' bucket indices, so a document that
stands for several rows (a product's attributes shared by all its pairs) is
counted once per row without being copied.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchmatch.functions.similarity import norm

NUM_BUCKETS = 10_000


def bucket_of(stem: Column, num_buckets: int = NUM_BUCKETS) -> Column:
    """Hash bucket (0 to num_buckets - 1) of a stem."""
    return F.pmod(F.hash(stem), F.lit(num_buckets))


def add_term_counts(df: DataFrame, stems_col: str, out_col: str, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add the sparse vector of per-bucket stem counts of ``stems_col``.

    Null stem lists get an empty vector; callers keep or drop them by the list.
    """
    tmp = f"_{out_col}_buckets"
    buckets = F.transform(
        F.coalesce(F.col(stems_col), F.array().cast("array<string>")),
        lambda s: bucket_of(s, num_buckets).cast("string"),
    )
    model = CountVectorizerModel.from_vocabulary(
        [str(i) for i in range(num_buckets)], inputCol=tmp, outputCol=out_col
    )
    return model.transform(df.withColumn(tmp, buckets)).drop(tmp)


# Bucket id that counts every document of the population in the same pass.
_ALL_DOCS = -1


def document_buckets(stems: Column, num_buckets: int = NUM_BUCKETS) -> Column:
    """The different buckets of a document's stems, and -1 for the document itself; null for null."""
    buckets = F.array_distinct(F.transform(stems, lambda s: bucket_of(s, num_buckets).cast("int")))
    return F.concat(F.array(F.lit(_ALL_DOCS)), buckets)


def document_frequencies(docs: DataFrame, stems_col: str, weight_col: str | None = None, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """(bucket, df) per bucket with at least one document, plus bucket -1 holding N.

    One pass: each document contributes its weight to every bucket it contains
    and to the extra bucket -1, so the population size comes out of the same
    aggregate as the document frequencies.
    """
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    return (
        docs.select(weight.alias("_w"), F.explode(document_buckets(F.col(stems_col), num_buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.sum("_w").alias("df"))
    )


def idf_table(frequencies: DataFrame, fields: tuple[str, ...], num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """(field, bucket, n_docs, df, idf) for each of ``fields`` and every bucket.

    ``frequencies`` has (field, bucket, df) from ``document_frequencies``; idf is
    ln((N+1)/(df+1)) with no minimum frequency, so unseen buckets get ln(N+1)
    and all buckets of a field without documents get 0.
    """
    totals = frequencies.where(F.col("bucket") == _ALL_DOCS).select("field", F.col("df").alias("n_docs"))
    per_field = frequencies.where(F.col("bucket") != _ALL_DOCS)
    buckets = frequencies.sparkSession.range(num_buckets).select(
        F.explode(F.array(*map(F.lit, fields))).alias("field"), F.col("id").cast("int").alias("bucket")
    )
    # ``totals`` has at most one row per field.
    return (
        buckets.join(F.broadcast(totals), "field", "left")
        .join(per_field, ["field", "bucket"], "left")
        .select(
            "field",
            "bucket",
            F.coalesce(F.col("n_docs"), F.lit(0)).cast("long").alias("n_docs"),
            F.coalesce(F.col("df"), F.lit(0)).cast("long").alias("df"),
        )
        .withColumn("idf", F.log((F.col("n_docs") + 1.0) / (F.col("df") + 1.0)))
    )


def fit_idf(
    docs: DataFrame, stems_col: str, weight_col: str | None = None, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """(bucket, n_docs, df, idf) for every bucket of one population."""
    freq = document_frequencies(docs, stems_col, weight_col, num_buckets).withColumn("field", F.lit(""))
    return idf_table(freq, ("",), num_buckets).drop("field")


def idf_vector(idf_table: DataFrame, num_buckets: int = NUM_BUCKETS):
    """The idf table as a dense MLlib vector; its size is fixed by the bucket count."""
    values = [0.0] * num_buckets
    for row in idf_table.select("bucket", "idf").collect():
        values[row["bucket"]] = float(row["idf"])
    return Vectors.dense(values)


def add_tfidf(df: DataFrame, tf_col: str, out_col: str, idf) -> DataFrame:
    """TF-IDF vector: term counts times the field's idf, with no normalisation."""
    return ElementwiseProduct(scalingVec=idf, inputCol=tf_col, outputCol=out_col).transform(df)


def nonzero_map(indices: Column, values: Column) -> Column:
    """Bucket-to-weight map of the nonzero weights."""
    return F.map_filter(F.map_from_arrays(indices, values), lambda k, v: v != 0.0)


def weighted_vectors(
    docs: DataFrame,
    stems_col: str,
    idf,
    prefix: str,
    num_buckets: int = NUM_BUCKETS,
    keep_vectors: bool = False,
) -> DataFrame:
    """Add ``<prefix>_idx``, ``<prefix>_val`` (TF-IDF) and ``<prefix>_norm`` to ``docs``.

    With ``keep_vectors`` the MLlib TF-IDF vector stays as ``<prefix>_vec``.
    Rows with null stems get null arrays and norm 0.
    """
    tf = f"_{prefix}_tf"
    vec = f"{prefix}_vec"
    out = add_tfidf(add_term_counts(docs, stems_col, tf, num_buckets), tf, vec, idf)
    is_null = F.col(stems_col).isNull()
    u = F.unwrap_udt(F.col(vec))
    out = out.withColumn(f"{prefix}_idx", F.when(~is_null, u["indices"])).withColumn(
        f"{prefix}_val", F.when(~is_null, u["values"])
    )
    out = out.withColumn(f"{prefix}_norm", norm(F.col(f"{prefix}_val"))).drop(tf)
    return out if keep_vectors else out.drop(vec)


def exploded_counts(docs: DataFrame, key_cols: list[Column], stems_col: str, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """(keys..., bucket, count) rows of the term-count vectors of non-null stem lists."""
    tf = add_term_counts(docs.where(F.col(stems_col).isNotNull()), stems_col, "_tf", num_buckets)
    u = F.unwrap_udt(F.col("_tf"))
    return tf.select(
        *key_cols, F.inline(F.arrays_zip(u["indices"].alias("bucket"), u["values"].alias("count")))
    )


def unhashed_idf(docs: DataFrame, stems_col: str, weight_col: str | None = None) -> DataFrame:
    """(stem, n_docs, df, idf) per distinct stem of the population's documents."""
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    pop = docs.where(F.col(stems_col).isNotNull())
    n_docs = pop.agg(F.coalesce(F.sum(weight), F.lit(0)).alias("n")).first()["n"]
    per_stem = (
        pop.select(weight.alias("_w"), F.explode(F.array_distinct(F.col(stems_col))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("_w").alias("df"))
    )
    return per_stem.select(
        "stem",
        F.lit(n_docs).cast("long").alias("n_docs"),
        F.col("df").cast("long").alias("df"),
    ).withColumn("idf", F.log((F.col("n_docs") + 1.0) / (F.col("df") + 1.0)))

