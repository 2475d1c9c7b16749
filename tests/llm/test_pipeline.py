"""The whole preparation on a small made-up corpus."""

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch_dir):
    draw = random.Random(2)
    say = lambda n: " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))
    clean = [say(60) for _ in range(5)]
    item, lines = say(12), f"{say(9)}\n{say(9)}\n{say(9)}"
    texts = [*clean, say(3), "a b c d e " * 9, clean[0], clean[1] + " more", f"{say(30)} {item} {say(9)}", f"{lines}\n{say(30)}", f"{say(30)}\n{lines}", None]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 10, 11]
    assert all(found[k].text == texts[k] for k in (0, 1, 2, 3, 4, 10)) and found[11].text == texts[11].split("\n")[0]
    assert all(len(r.token_ids) >= 4 * 12 and r.n_chars == len(r.text) for r in found.values())


def test_no_scraps_of_copies_and_all_columns_stay(spark, scratch_dir):
    draw = random.Random(4)
    lines = [" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(9)) for _ in range(60)]
    changed = [*lines[:30], lines[30].replace(lines[30].split()[4], "changed"), *lines[31:]]
    names = "doc_id long, text string, n_chars long, line_key string, row_key string, doc_key string, n_removed_lines string, removed_spans string"
    documents = spark.createDataFrame([(k, "\n".join(t), 0, *"abcde") for k, t in enumerate((lines, changed))], names)
    spark.createDataFrame([(1, "no such phrase")], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, scratch_dir)
    found = documents.collect()
    assert documents.columns == [part.split()[0] for part in names.split(", ")]
    assert [tuple(r) for r in found] == [(0, "\n".join(lines), len("\n".join(lines)), *"abcde")]


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
