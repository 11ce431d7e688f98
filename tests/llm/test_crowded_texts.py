"""Texts made up for the test that hold very many matches or repeated lines at once."""

import re
import time

from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.secrets import BASE_RULES, find_secrets


def test_many_secrets_in_one_text(spark):
    text = "".join(f"{i:032x} é\n" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, text[:9_000])], "doc_id long, text string")
    begun = time.monotonic()
    found = {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in find_secrets(docs, rules=BASE_RULES).collect()}
    assert time.monotonic() - begun < 60
    assert found[1] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
    assert found[2] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text[:9_000])]


def test_many_repeated_lines_in_one_text(spark):
    lines = [f"line {i}" for i in range(60_000)]
    later = [*lines[:30_000], "new", *lines[30_000:], "end"]
    docs = spark.createDataFrame([(1, "\n".join(lines), 7, 8, "x"), (2, "\n".join(later), 7, 8, "y")],
                                 "doc_id long, text string, lines_removed int, _starts int, _id string")
    begun = time.monotonic()
    out = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert time.monotonic() - begun < 60
    assert out[1].text == "\n".join(lines) and out[1].lines_removed == 0
    assert (out[2].text, out[2].lines_removed, out[2]._starts, out[2]._id) == ("new\nend", 60_000, 8, "y")
