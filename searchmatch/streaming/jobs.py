"""Structured Streaming jobs over judgments and pending pairs.

Each job reads its input table as a file stream in file order, drops repeated
deliveries of an id with Spark's checkpointed deduplication state (every id
seen is remembered, however far apart the copies arrive), and hands each
micro-batch to ``foreachBatch``, which appends to folder-per-batch sinks. The
checkpoint and the sinks of a judgment stream stay where they are when files
are added, so a restarted job reads only the new ones and never counts an id
twice. Scores of pending pairs depend on all judgments, so they start anew
when these change. No watermark drops late rows: lateness only decides which
earlier day a row updates.

For large id spaces, run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so the deduplication state
lives on executor disks rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchmatch.functions.labels import binarize, relevance_label, relevance_problem
from searchmatch.plans.corpus import corpus_for
from searchmatch.plans.scoring import SCORE_SCHEMA, PairScorer
from searchmatch.plans.workspace import Workspace
from searchmatch.sources.tables import JUDGMENTS, PENDING_PAIRS, table_path
from searchmatch.streaming.batches import BatchFolderSink, home_of


def stream_source(spark: SparkSession, data_dir: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of table ``name``, oldest files first; ``files_per_batch`` limits a micro-batch.

    The last character of the path is written as a one-letter glob class so a
    table stored as one file and a table stored as a folder both resolve.
    """
    path = table_path(data_dir, name)
    pattern = path[:-1] + f"[{path[-1]}]"
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def utc_day(ts):
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


CLEAN_SCHEMA = "id bigint, product_uid bigint, label double, relevant double, judged_at timestamp"
QUARANTINE_SCHEMA = "id bigint, product_uid bigint, relevance string, reason string"
DAILY_PARTIAL_SCHEMA = "day date, n bigint, sum_label double, sum_relevant double"


def ingest_judgments(spark: SparkSession, data_dir: str, source: DataFrame | None = None, name: str = "judgment_ingest"):
    """Run the ingest stream to the end; returns (clean sink, quarantine sink)."""
    ws = Workspace.for_state(spark, data_dir)
    folder = f"streams/{name}" if source is not None else home_of(ws, name, table_path(data_dir, "judgments"))
    clean = BatchFolderSink(ws, f"{folder}/clean")
    quarantine = BatchFolderSink(ws, f"{folder}/quarantine")
    stream = source if source is not None else stream_source(spark, data_dir, "judgments", JUDGMENTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select(
            "id", "product_uid", "relevance", "judged_at",
            relevance_label(F.col("relevance")).alias("label"),
            relevance_problem(F.col("relevance")).alias("reason"),
        ).persist()
        try:
            clean.write(
                parsed.where(F.col("reason").isNull()).select(
                    "id", "product_uid", "label", binarize(F.col("label")).alias("relevant"), "judged_at"
                ),
                batch_id,
            )
            quarantine.write(
                parsed.where(F.col("reason").isNotNull()).select("id", "product_uid", "relevance", "reason"),
                batch_id,
            )
        finally:
            parsed.unpersist()

    query = (
        stream.dropDuplicates(["id"])
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", ws.path(f"{folder}/checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return clean, quarantine


def stream_judgment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean labelled judgments ingested from the stream, each id once."""
    clean, _ = ingest_judgments(spark, data_dir)
    return clean.read(spark, CLEAN_SCHEMA)


def stream_judgment_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine side of the ingest stream."""
    _, quarantine = ingest_judgments(spark, data_dir)
    return quarantine.read(spark, QUARANTINE_SCHEMA)


def daily_relevance(spark: SparkSession, data_dir: str, source: DataFrame | None = None, name: str = "daily_relevance") -> DataFrame:
    """Run the daily stream to the end and return the per-day table."""
    ws = Workspace.for_state(spark, data_dir)
    folder = f"streams/{name}" if source is not None else home_of(ws, name, table_path(data_dir, "judgments"))
    partials = BatchFolderSink(ws, f"{folder}/partials")
    stream = source if source is not None else stream_source(spark, data_dir, "judgments", JUDGMENTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = batch.select(
            "judged_at", relevance_label(F.col("relevance")).alias("label"),
            relevance_problem(F.col("relevance")).alias("reason"),
        ).where(F.col("reason").isNull())
        partials.write(
            valid.groupBy(utc_day(F.col("judged_at")).alias("day")).agg(
                F.count("*").alias("n"),
                F.sum("label").alias("sum_label"),
                F.sum(binarize(F.col("label"))).alias("sum_relevant"),
            ),
            batch_id,
        )

    query = (
        stream.dropDuplicates(["id"])
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", ws.path(f"{folder}/checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    per_day = partials.read(spark, DAILY_PARTIAL_SCHEMA).groupBy("day").agg(
        F.sum("n").alias("n"), F.sum("sum_label").alias("sl"), F.sum("sum_relevant").alias("sr")
    )
    return per_day.select(
        "day",
        F.col("n").alias("n_judgments"),
        (F.col("sl") / F.col("n")).alias("mean_label"),
        (F.col("sr") / F.col("n")).alias("share_relevant"),
    )


def stream_daily_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day judgment counts, mean label and relevant share, kept up to date by a stream."""
    return daily_relevance(spark, data_dir)


def score_pending_stream(spark: SparkSession, data_dir: str, source: DataFrame | None = None, name: str = "pending_scores") -> DataFrame:
    """Run the pending-pair scoring stream to the end and return the sink."""
    c = corpus_for(spark, data_dir)
    scorer = PairScorer(c)
    folder = f"streams/{name}" if source is not None else home_of(c.ws, name, table_path(data_dir, "pending_pairs"))
    sink = BatchFolderSink(c.ws, f"{folder}/scores")
    stream = source if source is not None else stream_source(spark, data_dir, "pending_pairs", PENDING_PAIRS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select("id", "product_uid", "product_title", "search_term").persist()
        try:
            sink.write(scorer.score(pairs), batch_id)
        finally:
            pairs.unpersist()

    query = (
        stream.dropDuplicates(["id"])
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", c.ws.path(f"{folder}/checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return sink.read(spark, SCORE_SCHEMA)


def stream_score_pending_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending pairs scored as they stream in, with judgment statistics frozen beforehand."""
    return score_pending_stream(spark, data_dir)
