"""Jobs over text: tokens, stop words, stems, hashed counts and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchmatch.functions.text import remove_stop_words, tokenize
from searchmatch.operators import judgments, weighting
from searchmatch.plans.corpus import FIELDS, corpus_for


def tokenize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and query tokens of every distinct judgment id."""
    j = judgments.one_per_id(corpus_for(spark, data_dir).judgments)
    return j.select(
        "id",
        tokenize(F.col("product_title")).alias("title_tokens"),
        tokenize(F.col("search_term")).alias("query_tokens"),
    )


def stopword_filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and query tokens without English stop words."""
    t = tokenize_fields(spark, data_dir)
    return t.select(
        "id",
        remove_stop_words(F.col("title_tokens")).alias("title_filtered"),
        remove_stop_words(F.col("query_tokens")).alias("query_filtered"),
    )


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct filtered token of the four fields with its stem and count."""
    return corpus_for(spark, data_dir).vocabulary


def stemmed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem lists of titles, queries, description rows and attribute texts."""
    return corpus_for(spark, data_dir).stemmed_tokens


def _attribute_pairs(c) -> DataFrame:
    """(id, product_uid, attr_stems) per pair, a missing attribute text as [""]."""
    return c.attribute_pairs(c.pair_attribute_stems.select("product_uid", "attr_stems"))


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(field, doc_key, bucket, count) of every document's hashed stem counts."""
    c = corpus_for(spark, data_dir)
    n = c.num_buckets
    js = c.judgment_stems
    parts = [
        weighting.exploded_counts(js, [F.lit("title").alias("field"), F.col("id").alias("doc_key")], "title_stems", n),
        weighting.exploded_counts(js, [F.lit("query").alias("field"), F.col("id").alias("doc_key")], "query_stems", n),
        weighting.exploded_counts(
            c.description_stems, [F.lit("description").alias("field"), F.col("product_uid").alias("doc_key")], "desc_stems", n
        ),
        weighting.exploded_counts(
            _attribute_pairs(c), [F.lit("attributes").alias("field"), F.col("id").alias("doc_key")], "attr_stems", n
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("field", "doc_key", F.col("bucket").cast("int"), F.col("count").cast("double"))


def idf_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency per field and hash bucket, kept as a table."""
    return corpus_for(spark, data_dir).idf_statistics


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(field, doc_key, bucket, weight): hashed counts times the field's idf."""
    c = corpus_for(spark, data_dir)
    counts = hashed_term_counts(spark, data_dir)
    idf = F.broadcast(c.idf_statistics.select("field", "bucket", "idf"))
    return counts.join(idf, ["field", "bucket"]).select(
        "field", "doc_key", "bucket", (F.col("count") * F.col("idf")).alias("weight")
    )


def tfidf_vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean length of every usable judgment's title and query TF-IDF vector."""
    v = corpus_for(spark, data_dir).judgment_vectors()
    return v.select("id", F.col("t_norm").alias("title_norm"), F.col("q_norm").alias("query_norm"))


def unhashed_idf_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency and idf per distinct stem of each field."""
    return corpus_for(spark, data_dir).unhashed_idf()


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stems and their occurrences per hash bucket."""
    c = corpus_for(spark, data_dir)
    stems = c.vocabulary.groupBy("stem").agg(F.sum("n_occurrences").alias("n"))
    return (
        stems.withColumn("bucket", weighting.bucket_of(F.col("stem"), c.num_buckets).cast("int"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n_stems"), F.sum("n").cast("long").alias("n_occurrences"))
    )


def product_attribute_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute idf fitted over attribute documents (one per product) instead of pairs."""
    c = corpus_for(spark, data_dir)
    docs = c.attribute_stems.where(F.col("attr_stems").isNotNull())
    return weighting.fit_idf(docs, "attr_stems", None, c.num_buckets)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stems (1% relative error) and exact stem count per field."""
    c = corpus_for(spark, data_dir)
    parts = []
    for field in FIELDS:
        docs, stems, weight = c.population(field)
        w = F.col(weight) if weight else F.lit(1)
        exploded = docs.select(w.cast("long").alias("_w"), F.explode(F.col(stems)).alias("stem"))
        parts.append(
            exploded.agg(
                F.approx_count_distinct("stem", 0.01).cast("double").alias("approx_distinct"),
                F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("n_tokens"),
            ).select(F.lit(field).alias("field"), "approx_distinct", "n_tokens")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
