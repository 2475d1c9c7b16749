"""Tokens of whole batches are those of the column expression."""

import pyarrow as pa
from pyspark.sql import functions as F

from searchmatch.functions.text import english_stop_words, filtered_tokens
from searchmatch.operators.vocabulary import split_texts


def test_tokens_of_a_batch(spark):
    texts = ["", " ", "\t\n ", "The  Drill\tis\x0bNEW \r\n", " the saw", None, "the", "É x a b", "a b c"]
    wanted = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(filtered_tokens(F.col("t"))).collect()]
    lowered = pa.array([t if t is None else t.lower() for t in texts])
    assert split_texts(lowered, pa.array(english_stop_words())).to_pylist() == wanted
    assert split_texts(lowered[3:7], pa.array(english_stop_words())).to_pylist() == wanted[3:7]
