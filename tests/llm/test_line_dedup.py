"""Removed lines against a direct pass over the corpus in order."""

import random

from searchmatch.llm import line_dedup


def expected(rows):
    seen, out = {}, {}
    for doc, text in sorted({r for r in rows if r[1] is not None}):
        lines, gone = text.split("\n"), set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k : k + 3])
            if "".join(window).strip() and seen.setdefault(window, (doc, k)) != (doc, k):
                gone |= {k, k + 1, k + 2}
        out[doc, text] = "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone)
    return out


def test_later_windows_go(spark):
    draw = random.Random(2)
    rows = [(k, "\n".join(draw.choices(["a", "b", "c é", "", "d"], k=draw.randint(0, 14)))) for k in range(80)]
    rows += [(90, None), (91, ""), (92, "a\nb"), (93, "z\ny\nx"), (93, "z\ny\nx"), (94, "z\ny\nx"), (95, "q\n" * 40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "text original", "1 line_key", "2 spans")
    found = line_dedup.remove_repeated_lines(frame).collect()
    truth = expected(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.text, r.n_removed_lines) == truth.get((r.doc_id, r.original), (None, 0))
    assert line_dedup.remove_repeated_lines(frame.limit(0)).collect() == []
