"""Jobs over the judgment feed and the product catalogue.

Each job takes a Spark session and the input folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchmatch.operators import catalog, judgments
from searchmatch.plans.corpus import corpus_for


def judgment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable judgments with the grade as a number and the binary relevant flag."""
    return corpus_for(spark, data_dir).labels


def judgment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgments whose relevance is missing or unreadable, saved as their own table."""
    c = corpus_for(spark, data_dir)
    return c.ws.table("judgment_quarantine", lambda: judgments.judgment_quarantine(c.judgments))


def latest_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (product, exact search text) with its latest usable judgment, saved for the judgments as they are now."""
    c = corpus_for(spark, data_dir)
    return c.ws.table("latest_judgments", lambda: judgments.latest_per_pair(c.valid))


def label_noise_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The squared error that remains between repeated judgments of the same pair."""
    return judgments.label_noise(corpus_for(spark, data_dir).valid)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of usable judgments per label value."""
    return judgments.label_distribution(corpus_for(spark, data_dir).labels)


def product_judgment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per judged product: judgments, distinct searches, mean label, relevant share."""
    c = corpus_for(spark, data_dir)
    return judgments.product_judgment_stats(c.valid, c.descriptions)


def attribute_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attribute text per product: distinct names, then distinct values."""
    return corpus_for(spark, data_dir).attribute_docs


def attribute_name_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each attribute name is used and spelt, to clean the attribute feed."""
    return catalog.attribute_name_stats(corpus_for(spark, data_dir).attributes)


def sort_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute names and values of all products, numbered in the order of their keys as text."""
    c = corpus_for(spark, data_dir)
    ordered = c.ws.table("products_in_order", lambda: catalog.in_text_order(catalog.attribute_parts(c.attributes)))
    return catalog.with_positions(ordered)


def description_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than one description row."""
    return catalog.description_duplicates(corpus_for(spark, data_dir).descriptions)


def joined_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable judgments joined to description rows and attribute texts."""
    c = corpus_for(spark, data_dir)
    return catalog.joined_pairs(c.labels, c.descriptions.drop("desc_row"), c.attribute_docs, c.hot_products)


def orphan_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable judgments of products with no description row."""
    c = corpus_for(spark, data_dir)
    return catalog.orphan_judgments(c.labels, c.descriptions, c.hot_products)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training or test side of every judgment that has a pair, by a hash of its id."""
    from searchmatch.operators.models import split_side

    c = corpus_for(spark, data_dir)
    labels = catalog.with_described(c.labels, c.descriptions, c.hot_products)
    return labels.where("described").select("id", split_side(F.col("id")).alias("split"))


# Expected-result SQL (DuckDB dialect) over views named like the input tables. Tests
# run each statement and compare its rows with the matching job above.

_USABLE = r"""
    WITH one AS (
        SELECT * FROM judgments QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
    ), parsed AS (
        SELECT *,
               regexp_replace(relevance, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS trimmed
        FROM one
    ), labelled AS (
        SELECT *,
               CASE WHEN regexp_matches(trimmed, '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$')
                    THEN CAST(trimmed AS DOUBLE) END AS label
        FROM parsed
    )
"""

JUDGMENT_LABELS_SQL = _USABLE + """
    SELECT id, product_uid, label, CASE WHEN label >= 2 THEN 1.0 ELSE 0.0 END AS relevant
    FROM labelled WHERE label IS NOT NULL
"""

JUDGMENT_QUARANTINE_SQL = _USABLE + """
    SELECT id, product_uid, relevance,
           CASE WHEN relevance IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
    FROM labelled WHERE label IS NULL
"""

LABEL_DISTRIBUTION_SQL = _USABLE + """
    SELECT label, count(*) AS n_judgments,
           count(*) / sum(count(*)) OVER () AS share
    FROM labelled WHERE label IS NOT NULL GROUP BY label
"""

PRODUCT_JUDGMENT_STATS_SQL = _USABLE + """
    SELECT l.product_uid, count(*) AS n_judgments, count(DISTINCT search_term) AS n_searches,
           avg(label) AS mean_label, avg(CASE WHEN label >= 2 THEN 1.0 ELSE 0.0 END) AS share_relevant,
           bool_or(d.product_uid IS NOT NULL) AS has_description
    FROM labelled l
    LEFT JOIN (SELECT DISTINCT product_uid FROM descriptions) d ON l.product_uid = d.product_uid
    WHERE label IS NOT NULL GROUP BY l.product_uid
"""

LATEST_JUDGMENTS_SQL = _USABLE + """
    SELECT product_uid, search_term,
           arg_max(id, (judged_at, id)) AS id,
           arg_max(label, (judged_at, id)) AS label,
           max(judged_at) AS judged_at,
           count(DISTINCT id) AS n_judgments
    FROM labelled WHERE label IS NOT NULL GROUP BY product_uid, search_term
"""

ATTRIBUTE_DOCUMENTS_SQL = """
    SELECT product_uid,
           array_to_string(list_sort(list_distinct(list(name))), ' ') || ' ' ||
           array_to_string(list_sort(list_distinct(list(value))), ' ') AS attributes
    FROM product_attributes WHERE product_uid IS NOT NULL GROUP BY product_uid
"""

DESCRIPTION_DUPLICATES_SQL = """
    SELECT product_uid, count(*) AS n_rows,
           count(DISTINCT product_description) + max(CASE WHEN product_description IS NULL THEN 1 ELSE 0 END)
               AS n_texts
    FROM descriptions GROUP BY product_uid HAVING count(*) >= 2
"""

ORPHAN_JUDGMENTS_SQL = _USABLE + """
    SELECT id, product_uid FROM labelled
    WHERE label IS NOT NULL AND product_uid NOT IN (SELECT product_uid FROM descriptions)
"""

JOINED_PAIRS_SQL = _USABLE + """, docs AS (""" + ATTRIBUTE_DOCUMENTS_SQL + """)
    SELECT l.id, l.product_uid, l.label, d.product_description, a.attributes
    FROM labelled l
    JOIN descriptions d ON l.product_uid = d.product_uid
    LEFT JOIN docs a ON l.product_uid = a.product_uid
    WHERE l.label IS NOT NULL
"""

TRAIN_TEST_SPLIT_SQL = _USABLE + """
    SELECT id,
           CASE WHEN CAST(('0x' || substr(md5(CAST(id AS VARCHAR) || ':12345'), 1, 8)) AS UBIGINT)
                     / 4294967296.0 < 0.6 THEN 'train' ELSE 'test' END AS split
    FROM labelled
    WHERE label IS NOT NULL AND product_uid IN (SELECT product_uid FROM descriptions)
"""

ATTRIBUTE_NAME_STATS_SQL = """
SELECT rtrim(lower(name), ' ') AS attribute_name,
       count(DISTINCT product_uid) AS n_products,
       count(DISTINCT value) AS n_values,
       count(DISTINCT name) AS n_spellings
FROM product_attributes
WHERE product_uid IS NOT NULL AND name IS NOT NULL
GROUP BY 1
"""

SORT_BY_PRODUCT_SQL = """
SELECT row_number() OVER (ORDER BY CAST(product_uid AS VARCHAR)) AS position,
       product_uid,
       coalesce(string_agg(DISTINCT name, ' ' ORDER BY name), '') AS name,
       coalesce(string_agg(DISTINCT value, ' ' ORDER BY value), '') AS value
FROM product_attributes
WHERE product_uid IS NOT NULL
GROUP BY product_uid
"""

LABEL_NOISE_FLOOR_SQL = _USABLE + """
    , pairs AS (
        SELECT count(*) AS n, var_pop(label) * count(*) AS squares, CAST(min(label) < 2 AND max(label) >= 2 AS INT) AS flipped
        FROM labelled WHERE label IS NOT NULL GROUP BY product_uid, search_term HAVING count(*) > 1
    )
    SELECT count(*) AS n_pairs, coalesce(sum(n), 0) AS n_judgments,
        sum(squares) / nullif(sum(n) - count(*), 0) AS noise_mse, avg(flipped) AS share_flipped
    FROM pairs
"""
