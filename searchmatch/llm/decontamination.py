"""Finds passages of benchmark texts in a corpus with a positional inverted index.

The index has one row for each benchmark term and document, with the positions where the term stands.
Phrases are looked up from their two rarest terms: their position lists, shifted by the terms' place
in the phrase, are intersected first, which leaves few candidates. Those are then checked against the
lists of all their terms. A phrase whose terms all stand at their places is an exact match; with
``slack`` above 0, one whose terms all stand within so many words of their places is a near match.

A phrase is ``length`` consecutive words of an item; a shorter item is one phrase, and an item
without words is none. Words are runs of ASCII letters and digits and all other non-ASCII characters,
with A-Z in lower case. Null text has no words. Rows equal in id and text are looked up once and all
get the result. Items without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from searchmatch.llm.shared import document_key, packed, saved

PHRASE_WORDS = 10
#: Benchmark terms that one pass over the corpus looks for. More terms take more passes.
TERMS_AT_ONCE = 500_000

_LOWER = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
_POSTING = "doc_key binary, term string, positions array<int>"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LOWER).split()


def split_words(texts: pa.Array) -> pa.Array:
    return pa.array([[w.decode() for w in words(t.as_py())] for t in texts], pa.list_(pa.string()))


def postings(documents: DataFrame, terms: list[str]) -> DataFrame:
    """Position lists of the terms in each document, and under the null term the number of its words."""
    numbers = documents.sparkSession.sparkContext.broadcast({t.encode(): k for k, t in enumerate(terms)})
    names = documents.sparkSession.sparkContext.broadcast(terms)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, dictionary = numbers.value, pa.array([*names.value, None], pa.string())
        for batch in batches:
            owner, term, starts, positions, total = [], [], [], [], 0
            for row, text in enumerate(batch.column("text")):
                found = words(text.as_py())
                ids = np.array([known.get(w, -1) for w in found], np.int32)
                place = np.flatnonzero(ids >= 0)
                place = place[np.argsort(ids[place], kind="stable")]
                ordered = ids[place]
                first = np.flatnonzero(np.diff(ordered, prepend=-1))
                owner.append(np.full(len(first) + 1, row))
                term.append(np.append(ordered[first], len(dictionary) - 1))
                starts.append(np.append(first, len(ordered)) + total)
                positions.append(np.append(place, len(found)).astype(np.int32))
                total += len(place) + 1
            if owner:
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(np.concatenate(starts), total), pa.int32()), pa.array(np.concatenate(positions))
                )
                keys = batch.column("doc_key").take(pa.array(np.concatenate(owner)))
                yield pa.RecordBatch.from_arrays([keys, dictionary.take(pa.array(np.concatenate(term))), lists], ["doc_key", "term", "positions"])

    return documents.select("doc_key", "text").mapInArrow(build, _POSTING)


def corpus_index(documents: DataFrame, phrase_terms: DataFrame) -> DataFrame:
    """The saved index of ``phrase_terms`` over ``documents`` (doc_key, text)."""
    vocabulary = saved(phrase_terms.distinct())
    passes = max(1, -(-vocabulary.count() // TERMS_AT_ONCE))
    parts = []
    for k in range(passes):
        terms = [r.term for r in vocabulary.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == k).collect()]
        part = postings(documents, sorted(terms))
        parts.append(part if k == 0 else part.where("term IS NOT NULL"))
    index = parts[0]
    for part in parts[1:]:
        index = index.union(part)
    return saved(index)


def phrases(items: DataFrame, length: int) -> DataFrame:
    """One row for each word of each phrase: item_id, phrase (its first word's place), slot, term."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), F.arrow_udf(split_words, "array<string>")("text").alias("words"))
    count = F.size("words")
    starts = F.sequence(F.lit(0), F.greatest(count - length, F.lit(0)))
    return (
        split.where((count > 0) & F.col("item_id").isNotNull())
        .distinct()
        .select("item_id", "words", F.explode(starts).alias("phrase"))
        .select("item_id", "phrase", F.xxhash64("words").alias("version"), F.posexplode(F.slice("words", F.col("phrase") + 1, length)).alias("slot", "term"))
    )


def find_phrases(documents: DataFrame, items: DataFrame, length: int = PHRASE_WORDS, slack: int = 0) -> tuple[DataFrame, DataFrame]:
    """Matches of the items' phrases in ``documents`` (doc_key, text), and each document's number of words.

    Matches have doc_key, item_id, start and n_words of the match, and ``exact``.
    """
    slots = saved(phrases(items, length))
    index = corpus_index(documents, slots.select("term"))
    counts = index.where("term IS NOT NULL").groupBy("term").agg(F.sum(F.size("positions")).alias("frequency"))
    phrase = ["item_id", "version", "phrase"]
    rarest = Window.partitionBy(*phrase).orderBy("frequency", "slot")
    ranked = slots.join(counts, "term").withColumn("rarity", F.row_number().over(rarest))
    ranked = saved(ranked.withColumn("n_slots", F.count("*").over(Window.partitionBy(*phrase))))
    # a phrase with a term that the corpus lacks has no match
    whole = slots.groupBy(*phrase).agg(F.count("*").alias("n_slots"))
    ranked = saved(ranked.join(whole, [*phrase, "n_slots"], "left_semi"))

    anchors = ranked.where("rarity <= 2").select("item_id", "version", "rarity", "term", (F.col("phrase") + F.col("slot")).alias("place"))
    found = index.join(saved(anchors.distinct()), "term").select("doc_key", "item_id", "version", "rarity", "place", F.explode("positions").alias("position"))
    hits = saved(found.withColumn("at", F.col("position") - F.col("place")).drop("position"))

    def places(rarity: int) -> DataFrame:
        """Where the documents have these terms, as the place that the item's first word would take."""
        own = hits.where(F.col("rarity") == rarity).drop("rarity")
        return own.withColumnsRenamed({"place": f"place{rarity}", "at": f"at{rarity}"})

    step = slack + 1
    near = F.explode(F.sequence(F.floor((F.col("at2") - slack) / step), F.floor((F.col("at2") + slack) / step)))
    pairs = ranked.groupBy(*phrase, "n_slots").agg(
        *(F.max(F.when(F.col("rarity") == k, F.col("phrase") + F.col("slot"))).alias(f"place{k}") for k in (1, 2))
    )
    first = places(1).withColumn("band", F.floor(F.col("at1") / step))
    both = first.join(places(2).withColumn("band", near), ["doc_key", "item_id", "version", "band"]).where(F.abs(F.col("at1") - F.col("at2")) <= slack)
    candidates = both.join(pairs, ["item_id", "version", "place1", "place2"]).select("doc_key", *phrase, "n_slots", F.col("at1").alias("at"))
    single = pairs.where("n_slots = 1").select("item_id", "version", "place1", "phrase", "n_slots")
    candidates = candidates.union(
        first.join(single, ["item_id", "version", "place1"]).select("doc_key", *phrase, "n_slots", F.col("at1").alias("at"))
    )
    candidates = saved(candidates.distinct())

    needed = candidates.join(ranked.select(*phrase, "slot", "term"), phrase)
    # the candidates are the smaller side, but grow with the corpus, so they are never broadcast
    lists = index.join(candidates.select("doc_key").distinct().hint("shuffle_hash"), "doc_key", "left_semi")
    away = F.array_min(F.transform("positions", lambda p: F.abs(p - F.col("at") - F.col("phrase") - F.col("slot"))))
    checked = needed.join(lists, ["doc_key", "term"]).withColumn("away", away).where(F.col("away") <= slack)
    matches = (
        checked.groupBy("doc_key", *phrase, "at", "n_slots")
        .agg(F.size(F.collect_set("slot")).alias("found"), F.max("away").alias("away"))
        .where("found = n_slots")
        .select("doc_key", "item_id", (F.col("at") + F.col("phrase")).alias("start"), F.col("n_slots").alias("n_words"), (F.col("away") == 0).alias("exact"))
    )
    lengths = index.where("term IS NULL").select("doc_key", F.col("positions")[0].cast("long").alias("n_words")).distinct()
    return matches, lengths


def contamination(documents: DataFrame, items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """``doc_key``, ``n_words``, ``n_hit`` (words inside exact matches) and sorted ``item_ids`` of each document.

    ``documents`` has doc_key and text; rows that share a key give one row.
    """
    matches, lengths = find_phrases(documents, items, length)
    spans = matches.where("exact").groupBy("doc_key", "start").agg(F.max("n_words").alias("n_words"), F.collect_set("item_id").alias("item_ids"))
    # a span counts the words that reach beyond all spans that begin before it
    earlier = Window.partitionBy("doc_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("n_words")
    fresh = F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    hit = (
        spans.withColumn("fresh", fresh)
        .groupBy("doc_key")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
    )
    none = F.array().cast("array<string>")
    return lengths.join(hit, "doc_key", "left").select(
        "doc_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids")
    )


def keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumn("doc_key", document_key("doc_id", "text"))


def uncontaminated(documents: DataFrame, items: DataFrame, length: int = PHRASE_WORDS) -> DataFrame:
    """The rows of ``documents`` without an exact match, with their own columns."""
    matches, _ = find_phrases(keyed(documents.select("doc_id", "text")), items, length)
    # saved, so that Spark knows how few they are and needn't shuffle the texts
    found = saved(matches.where("exact").select("doc_key").distinct())
    return packed(documents, "doc_key", "doc_id", "text").join(found, "doc_key", "left_anti").select("row.*")
