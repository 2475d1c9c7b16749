"""Encoding against the tokenizers library, and an exact round trip."""

import os
import random
from sys import getsizeof

import numpy as np
import pytest
from tokenizers import Tokenizer

from searchmatch.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["a", "an", "ing", "e", "th", "er", "é", "日本", "-", "=", "  ", " ", "\n", "\t", " ", "<|endoftext|>", "1", "'s", "'", "😀", "st"]


@pytest.fixture(scope="module")
def expected():
    return Tokenizer.from_file(PATH)


def made_texts():
    draw = random.Random(5)
    texts = ["", " ", "<|endoftext|>", "a" * 20_000, " " * 3_000 + "x", "-=" * 5_000, "the" * 4_000]
    return texts + ["".join(draw.choices(PARTS[: draw.randint(1, len(PARTS))], k=draw.randint(0, 300))) for _ in range(400)]


def test_ids_and_decoded_texts_match_the_tokenizers_library(spark, expected):
    rows = [*enumerate(made_texts()), (-1, None), (-1, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 token_ids")
    found = bpe.round_trip(spark, frame, PATH).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = expected.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded_text == expected.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_ids_that_are_no_whole_text_decode_with_replacement_characters(expected):
    pieces = bpe.tokenizer(bpe.read_tokenizer(PATH)).pieces
    ids = expected.encode("日本😀é").ids
    for cut in range(len(ids)):
        for part in (ids[cut:], ids[:cut]):
            assert bpe.decode_ids(np.array(part, "<u4").tobytes(), pieces) == expected.decode(part)


def test_remembered_words_have_a_bound_in_bytes(expected, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 300_000)
    use, draw, most = bpe.Encoder(bpe.tokenizer(bpe.read_tokenizer(PATH))), random.Random(7), 0
    for _ in range(300):
        # made-up paragraphs of Chinese characters without white space, and short words
        text = " ".join("".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(draw.choice([2, 300]))) for _ in range(20))
        assert np.frombuffer(use.encode(text), "<u4").tolist() == expected.encode(text, add_special_tokens=False).ids
        most = max(most, sum(getsizeof(k) + getsizeof(v) for words in (use, use.older) for k, v in words.items()))
    assert 100_000 < most <= 600_000


def test_lookahead_grows_with_chains_of_merges():
    assert bpe.sufficient_lookahead([]) == 0
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"c", b"d")]) == 1
    assert bpe.sufficient_lookahead([(b"a", b"b"), (b"cc", b"ab"), (b"x", b"cc")]) == 4


def test_an_empty_table_gives_no_rows(spark):
    assert bpe.round_trip(spark, spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
