"""Conversations read back from their formatted examples. All turns are made up for the test."""

import hashlib

from searchmatch.llm import chat
from searchmatch.llm.queries import chat_digests

TEXTS = ["hi", "", None, "</s>[INST] ok [/INST]", "<|end|> <\\|end|> <\\\\|x", "<|turn|>assistant<|says|>é\n", "[\\INST] <\\s>", "$1 \\ \\$"]


def rows():
    made = [(c, t, role, TEXTS[(c + t) % len(TEXTS)]) for c in range(9) for t, role in enumerate(["system", "user", "assistant", None, "assistant"])]
    return made + [(20, 0, "user", "x"), (21, None, "assistant", "b"), (21, None, "assistant", "a"), (21, None, "assistant", "a"), (None, 1, "a|>\n", "x")]


def test_turns_and_trained_text_come_back(spark):
    frame = spark.createDataFrame(rows(), "conv_id long, turn long, role string, text string").selectExpr("*", "1 formatted", "2 replies")
    found = {r.conv_id: r for r in chat_digests(frame).collect()}
    by = {}
    for conv, turn, role, text in sorted(rows(), key=lambda r: tuple((v is not None, v) for v in r[:4])):
        by.setdefault(conv, []).append((role or "", text or ""))
    assert found.keys() == by.keys()
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for conv, turns in by.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))


def test_each_reply_has_all_earlier_turns_as_context(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    texts = chat.example_texts(chat.format_conversations(turns)).collect()
    first = "<|turn|>user<|says|>a<|end|><|turn|>assistant<|says|>"
    assert [(r.context, r.reply) for r in texts] == [(first, "b"), (first + "b<|end|><|turn|>assistant<|says|>", "c")]


def test_a_wrong_context_changes_the_trained_text(spark, monkeypatch):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    right, form = chat_digests(turns).first(), chat.format_conversations
    longer = "transform(replies, r -> struct(r.context_chars + 1 AS context_chars, r.reply AS reply))"
    monkeypatch.setattr(chat, "format_conversations", lambda t: form(t).selectExpr("conv_id", "formatted", f"{longer} AS replies"))
    assert chat_digests(turns).first().loss_sha256 != right.loss_sha256


def test_an_empty_table_gives_no_rows(spark):
    assert chat_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
