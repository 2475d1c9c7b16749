"""Texts that count many times come in order, without a sort of their copies."""

from searchmatch.operators import embedding


def test_copies_come_sorted(spark):
    rows = spark.createDataFrame([(i, ["w"], n) for i, n in enumerate([3, 1, 11, 5])], "product int, stems array<string>, n long")
    copies = embedding.replicate(rows, "n", "product", chunk=4)
    parts = copies.select("product").rdd.glom().collect()
    assert sorted(r.product for part in parts for r in part) == [0] * 3 + [1] + [2] * 11 + [3] * 5
    assert all([r.product for r in part] == sorted(r.product for r in part) for part in parts)
