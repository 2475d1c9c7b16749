"""Product-side tables: attribute documents, description checks and the pair join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchmatch.operators.skew import salted_join


def attribute_parts(attributes: DataFrame) -> DataFrame:
    """(product_uid, name, value): each product's distinct names, and its distinct values, as one text each.

    Names and values are each sorted by code point and joined by single spaces;
    rows without a product are ignored. ``collect_set`` removes repeats map-side
    before the shuffle, so each product contributes only its distinct strings.
    """
    sets = (
        attributes.where(F.col("product_uid").isNotNull())
        .groupBy("product_uid")
        .agg(
            F.sort_array(F.collect_set("name")).alias("names"),
            F.sort_array(F.collect_set("value")).alias("values"),
        )
    )
    return sets.select("product_uid", F.concat_ws(" ", "names").alias("name"), F.concat_ws(" ", "values").alias("value"))


def attribute_documents(attributes: DataFrame) -> DataFrame:
    """One text per product: its distinct names, a space, then its distinct values."""
    return attribute_parts(attributes).select("product_uid", F.concat("name", F.lit(" "), "value").alias("attributes"))


def attribute_name_stats(attributes: DataFrame) -> DataFrame:
    """Products, distinct values and spellings of each attribute name, case and final spaces aside."""
    named = attributes.where(F.col("product_uid").isNotNull() & F.col("name").isNotNull())
    return named.groupBy(F.rtrim(F.lower("name")).alias("attribute_name")).agg(
        F.count_distinct("product_uid").alias("n_products"),
        F.count_distinct("value").alias("n_values"),
        F.count_distinct("name").alias("n_spellings"),
    )


def in_text_order(parts: DataFrame) -> DataFrame:
    """``parts`` in the order of product_uid as text, with the partition and the row in it as ``place``."""
    return parts.orderBy(F.col("product_uid").cast("string")).withColumn("place", F.monotonically_increasing_id())


def with_positions(ordered: DataFrame) -> DataFrame:
    """Number the rows of a saved table of ``in_text_order`` from 1.

    Each partition's rows follow those of all before it. Only the partitions'
    sizes, one row each, meet in one task.
    """
    placed = ordered.withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    row = F.col("place") - F.shiftleft("part", 33)
    return placed.join(F.broadcast(starts), "part").select(
        (F.col("start") + row + 1).alias("position"), "product_uid", "name", "value"
    )


def description_duplicates(descriptions: DataFrame) -> DataFrame:
    """Products delivered with two or more description rows.

    ``n_texts`` counts distinct texts by exact comparison, null counting once.
    """
    per_product = descriptions.groupBy("product_uid").agg(
        F.count("*").alias("n_rows"),
        (
            F.count_distinct("product_description")
            + F.max(F.col("product_description").isNull().cast("long"))
        ).alias("n_texts"),
    )
    return per_product.where(F.col("n_rows") >= 2)


def joined_pairs(
    labels: DataFrame, descriptions: DataFrame, attribute_docs: DataFrame, hot: DataFrame | None
) -> DataFrame:
    """Pairs with the description text of their row and the product's attribute text."""
    products = descriptions.join(attribute_docs, "product_uid", "left")
    pairs = salted_join(labels, products, "product_uid", ["id"], "inner", hot)
    return pairs.select("id", "product_uid", "label", "product_description", "attributes")


def with_described(labels: DataFrame, descriptions: DataFrame, hot: DataFrame | None) -> DataFrame:
    """``labels`` with ``described``: whether the product has a description row."""
    products = descriptions.select("product_uid").distinct().withColumn("_found", F.lit(True))
    joined = salted_join(labels, products, "product_uid", ["id"], "left", hot)
    return joined.withColumn("described", F.col("_found").isNotNull()).drop("_found")


def orphan_judgments(labels: DataFrame, descriptions: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Usable judgments whose product has no description row at all."""
    return with_described(labels, descriptions, hot).where(~F.col("described")).select("id", "product_uid")
