"""Queries with expected-result SQL, compared with DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from searchmatch.plans import cleaning

CASES = {
    "judgment_labels": (cleaning.judgment_labels, cleaning.JUDGMENT_LABELS_SQL),
    "judgment_quarantine": (cleaning.judgment_quarantine, cleaning.JUDGMENT_QUARANTINE_SQL),
    "label_distribution": (cleaning.label_distribution, cleaning.LABEL_DISTRIBUTION_SQL),
    "label_noise_floor": (cleaning.label_noise_floor, cleaning.LABEL_NOISE_FLOOR_SQL),
    "product_judgment_stats": (cleaning.product_judgment_stats, cleaning.PRODUCT_JUDGMENT_STATS_SQL),
    "latest_judgments": (cleaning.latest_judgments, cleaning.LATEST_JUDGMENTS_SQL),
    "attribute_documents": (cleaning.attribute_documents, cleaning.ATTRIBUTE_DOCUMENTS_SQL),
    "attribute_name_stats": (cleaning.attribute_name_stats, cleaning.ATTRIBUTE_NAME_STATS_SQL),
    "sort_by_product": (cleaning.sort_by_product, cleaning.SORT_BY_PRODUCT_SQL),
    "description_duplicates": (cleaning.description_duplicates, cleaning.DESCRIPTION_DUPLICATES_SQL),
    "orphan_judgments": (cleaning.orphan_judgments, cleaning.ORPHAN_JUDGMENTS_SQL),
    "joined_pairs": (cleaning.joined_pairs, cleaning.JOINED_PAIRS_SQL),
    "train_test_split": (cleaning.train_test_split, cleaning.TRAIN_TEST_SPLIT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, folder, name):
    data = f"{data_root}/{folder}"
    job, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("judgments", "descriptions", "product_attributes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = job(spark, data).collect()
    assert _rows(got) == _rows(expected)
