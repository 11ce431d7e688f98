"""Licence search against a word-by-word comparison, on texts made up for the test."""

import random
import re

import pytest

from tidemark.llm.licences import NAMES, NOTICES, licence_places

WORDS = ["mit", "license", "apache", "general", "public", "the", "of", "code", "gnu", "x"]


def _texts() -> list[str | None]:
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice([1, 2, 5, 60]))) for _ in range(150)]
    return [*texts, None, "", " .\n", "MIT\nLicense", "mit-license mit license, MIT LICENSE!", "mit licenses",
            "Éapache license", "general public license " * 5000, texts[0]]


def test_every_place_of_every_name(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, names string, n_words int")
    got = {r.id: r for r in licence_places(docs).collect()}
    assert got.keys() == set(range(len(texts)))
    for i, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        want = sorted((at, at + len(name.text.split()), name.label) for name in NAMES for at in range(len(words))
                      if words[at:at + len(name.text.split())] == name.text.split())
        assert got[i].n_words == len(words)
        assert [tuple(p) for p in got[i].names] == want


@pytest.mark.parametrize("notice", NOTICES, ids=lambda n: n.label)
def test_notices_stand_out_whole_edited_and_repeated(spark, notice):
    filler = "these words were made up for the test and say nothing of any copy or use " * 3
    edited = re.sub("^\\w+", "Hereby", notice.text) + " Amen"
    scattered = " of ".join(sorted(notice.text.split()))
    docs = spark.createDataFrame(list(enumerate([
        filler + notice.text + ". " + filler, edited, (notice.text + " " + filler) * 2, scattered, filler])),
        "doc_id long, text string")
    found = {r.id: [(n.label, round(n.share, 3)) for n in r.notices if n.label == notice.label]
             for r in licence_places(docs).collect()}
    assert found[0] == [(notice.label, 1.0)]
    assert len(found[2]) == 2
    assert found[3] == found[4] == []
    if not notice.key_phrases[0].startswith(notice.text.split()[0].lower()):
        assert len(found[1]) == 1 and 0.5 < found[1][0][1] <= 1


def test_no_texts(spark):
    assert licence_places(spark.createDataFrame([], "doc_id long, text string")).count() == 0
