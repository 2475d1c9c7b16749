"""Streaming jobs give the batch answer whatever the batch sizes, replays or restarts."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from searchmatch.plans import cleaning
from searchmatch.plans.corpus import Corpus
from searchmatch.plans.workspace import Workspace
from searchmatch.sources.tables import JUDGMENTS
from searchmatch.streaming import jobs


def _split_into_files(src, folder, parts):
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for k in range(parts):
        pq.write_table(table.slice(k * step, step), f"{folder}/part-{k:03d}.parquet")


def _stream(spark, folder, schema, files_per_batch):
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def test_ingest_and_daily_match_batch_across_restarts(spark, data_root, scratch_dir):
    data = f"{data_root}/odd"
    src = f"{scratch_dir}/judgments"
    import os

    os.makedirs(src)
    _split_into_files(f"{data}/judgments.parquet", src, 5)
    clean, quarantine = jobs.ingest_judgments(spark, data, _stream(spark, src, JUDGMENTS, 2), name="t_ingest")
    # A restart with nothing new leaves both tables unchanged.
    clean, quarantine = jobs.ingest_judgments(spark, data, _stream(spark, src, JUDGMENTS, 2), name="t_ingest")
    got = clean.read(spark, jobs.CLEAN_SCHEMA).drop("judged_at")
    expected = cleaning.judgment_labels(spark, data)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    q = quarantine.read(spark, jobs.QUARANTINE_SCHEMA)
    assert q.exceptAll(cleaning.judgment_quarantine(spark, data)).count() == 0
    assert q.join(got, "id").count() == 0

    daily = jobs.daily_relevance(spark, data, _stream(spark, src, JUDGMENTS, 1), name="t_daily")
    labels = Corpus(spark, data).valid
    batch = labels.groupBy(jobs.utc_day(F.col("judged_at")).alias("day")).agg(
        F.count("*").alias("n_judgments"),
        F.avg("label").alias("mean_label"),
        F.avg("relevant").alias("share_relevant"),
    )
    a = {r.day: (r.n_judgments, round(r.mean_label, 9), round(r.share_relevant, 9)) for r in daily.collect()}
    b = {r.day: (r.n_judgments, round(r.mean_label, 9), round(r.share_relevant, 9)) for r in batch.collect()}
    assert a == b


def test_workspace_reuses_complete_tables_only(spark, scratch_dir):
    ws = Workspace(spark, f"{scratch_dir}/ws")
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    assert ws.table("t", build).count() == 3
    assert ws.table("t", build).count() == 3
    assert len(calls) == 1


def test_losing_writer_leaves_no_nested_copy(spark, scratch_dir):
    import os

    ws = Workspace(spark, f"{scratch_dir}/ws2")
    assert ws.table("t", lambda: spark.range(3)).count() == 3
    staging = ws.staging_path("t")
    spark.range(5).write.parquet(staging)
    # Simulates a second writer whose rename lands after the first one published.
    ws._move(staging, ws.path("t"))
    assert not os.path.exists(f"{ws.path('t')}/{staging.rsplit('/', 1)[1]}")
    assert spark.read.parquet(ws.path("t")).count() == 3
