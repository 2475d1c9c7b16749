"""Tokenizer, stop-word filter and Porter2 stemmer."""

from pyspark.sql import functions as F

from porter2_plain import stem as plain_stem
from searchmatch.functions.stemming import add_stem_column
from searchmatch.functions.text import english_stop_words, filtered_tokens, remove_stop_words, tokenize


def _tokens(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.x for r in df.select(tokenize(F.col("t")).alias("x")).collect()]


def test_tokenize_edge_rules(spark):
    assert _tokens(spark, ["A  b "]) == [["a", "", "b"]]
    assert _tokens(spark, ["", " ", None]) == [[""], [], None]
    assert _tokens(spark, [" a\tb\nC"]) == [["", "a", "b", "c"]]
    # A no-break space is not a separator.
    assert _tokens(spark, ["1 in. Bolt"]) == [["1 in.", "bolt"]]


def test_stop_words_keep_order_repeats_and_empty_tokens(spark):
    assert len(english_stop_words()) == 181
    df = spark.createDataFrame([(["the", "bolt", "", "bolt", "in", "in.", "can"],)], "t array<string>")
    out = df.select(remove_stop_words(F.col("t")).alias("x")).first().x
    assert out == ["bolt", "", "bolt", "in."]


GOLDEN_STEMS = {
    "bolts": "bolt", "running": "run", "batteries": "batteri", "generously": "generous",
    "skies": "sky", "news": "news", "hoping": "hope", "caresses": "caress", "ponies": "poni",
    "ties": "tie", "feed": "feed", "agreed": "agre", "hopping": "hop", "fizzed": "fizz",
    "filing": "file", "happy": "happi", "seeing": "see", "communism": "communism",
    "consolingly": "consol", "knightly": "knight", "conspiracy": "conspiraci", "knives": "knive",
    "consolidated": "consolid", "constancy": "constanc", "kneeling": "kneel", "a": "a", "'s": "'s",
}


def test_stem_golden_words(spark):
    df = spark.createDataFrame([(w,) for w in GOLDEN_STEMS], "token string")
    got = {r.token: r.stem for r in add_stem_column(df).collect()}
    assert got == GOLDEN_STEMS
    assert {w: plain_stem(w) for w in GOLDEN_STEMS} == GOLDEN_STEMS


def test_stem_matches_plain_stemmer_on_whole_vocabulary(spark, data_root):
    parts = []
    for table, col in [
        ("judgments", "product_title"),
        ("judgments", "search_term"),
        ("descriptions", "product_description"),
        ("product_attributes", "value"),
    ]:
        df = spark.read.parquet(f"{data_root}/odd/{table}.parquet")
        parts.append(df.select(F.explode(filtered_tokens(F.col(col))).alias("token")))
    vocab = parts[0]
    for p in parts[1:]:
        vocab = vocab.union(p)
    rows = add_stem_column(vocab.distinct()).collect()
    assert len(rows) > 1000
    wrong = [(r.token, r.stem, plain_stem(r.token)) for r in rows if r.stem != plain_stem(r.token)]
    assert wrong == []
