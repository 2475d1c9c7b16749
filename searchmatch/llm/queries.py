"""Named jobs over the tables of a corpus folder. Each takes a Spark session and the folder's path."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchmatch.llm import bpe, chat, decontamination, fill_in_middle, line_dedup, main_text, near_duplicates, repetition, substring_dedup


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def repetition_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, line and repetition counts of each document, and whether the quality rules keep it."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    return repetition.apply_rules(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(spark, documents, tokenizer_path()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha256(F.col("token_ids")).alias("ids_sha256"),
        sha256(F.col("decoded_text")).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and the items."""
    documents = decontamination.keyed(table(spark, sf_dir, "documents").select("doc_id", "text"))
    found = decontamination.contamination(documents, table(spark, sf_dir, "benchmark"))
    return documents.select("doc_id", "doc_key").join(found, "doc_key").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's text without runs of lines that stand earlier in the corpus."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(documents).select("doc_id", "text", "n_removed_lines")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and trained text, read back from its written-out examples."""
    conversations = chat.format_conversations(turns)
    said = F.col("said")
    example = F.concat("context", "reply", F.lit(chat.END))
    last = chat.read_turns(F.concat(F.lit(chat.TURN), F.substring_index(example, chat.TURN, -1)))[0]
    trained = F.when(last["role"] == "assistant", last["text"])
    loss = (
        chat.example_texts(conversations)
        .select("conv_id", F.length("context").alias("context_chars"), trained.alias("text"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("context_chars", "text"))).alias("said"))
        .select("conv_id", F.array_join(said["text"], "").alias("loss"))
    )
    turns_read = chat.read_turns(F.col("formatted"))
    whole = conversations.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), turns_read.alias("turns"))
    text = F.coalesce("loss", F.lit(""))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.join(loss.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha256(written).alias("turns_sha256"),
        F.length(text).cast("long").alias("loss_chars"),
        sha256(text).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of copies and near-copies of each document, named by its smallest doc_id, and its size."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    grouped = near_duplicates.with_groups(documents).select("doc_id", "group_key")
    groups = grouped.groupBy("group_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return grouped.join(groups, "group_key").select("doc_id", "class_id", "class_size")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page, without menus, adverts and other boilerplate."""
    pages = main_text.extract_main_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that stand twice in the corpus."""
    left = substring_dedup.remove_repeated_strings(table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", sha256(F.col("kept")).alias("kept_sha256"))


def middle_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fill-in-middle form, and digests of the written text and of the one rebuilt from it."""
    written = fill_in_middle.fill_in_middle(table(spark, sf_dir, "documents").select("doc_id", "text"), "doc_id")
    restored = fill_in_middle.rebuilt(F.col("output"), F.col("form"))
    return written.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", sha256(F.col("output")).alias("output_sha256"), sha256(restored).alias("restored_sha256")
    )
