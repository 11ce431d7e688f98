"""Find licences in texts through a positional index of their rarest words.

Each licence template is a wording. Its words and their places are indexed.
A word's weight is its rarity (inverse document frequency) over the whole
corpus, so the words that tell licences apart lead the search and "the" or
"software" don't.

* **Names** such as "mit license" count wherever their words stand one after
  the other. A name is looked up by its rarest word; where that word stands,
  the name's other words must stand at their distances from it.
* **Notices**, the longer wordings, may be changed in places. A notice comes
  into question where a text has all words of its key phrases. Then its rarest
  words in that text, ``LOOKUPS`` at most, are looked up: each place gives a
  start that the notice would have, and starts that lie close together are one
  candidate. Each candidate is verified: the key phrases must stand there, in
  order. The share of the notice's weight found there says how whole it is.

Templates are a bounded input of the caller and travel with the tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import load
from tidemark.llm.words import alphanumeric_words
from tidemark.session import ship_package

LOOKUPS = 12
DRIFT = 12


@dataclass(frozen=True)
class Name:
    label: str
    text: str


@dataclass(frozen=True)
class Notice:
    """A wording with the phrases that must be in it, in order."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


NAMES = (
    Name("mit", "mit license"),
    Name("apache", "apache license"),
    Name("gpl", "general public license"),
)

# The opening words of widely used notices, and other licences by name.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
           "fee is hereby granted", ("permission to use copy modify", "with or without fee")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the "
           "License at http://www.apache.org/licenses/", ("except in compliance with the license", "apache org")),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
           "published by the Free Software Foundation", ("redistribute it and or modify it", "gnu general public")),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License",
           ("mozilla public license",)),
    Notice("cc-by", "licensed under a Creative Commons Attribution License", ("creative commons attribution",)),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
)


def _words(text: str) -> list[bytes]:
    return alphanumeric_words(text.encode())


class _Index:
    """Places of the templates' words, and the words' weights."""

    def __init__(self, names: tuple[Name, ...], notices: tuple[Notice, ...], weight: dict[bytes, float]):
        self.weight, self.names, self.notices = weight, [], []
        for name in names:
            words = _words(name.text)
            self.names.append((max(range(len(words)), key=lambda i: weight[words[i]]), words, name.label))
        for notice in notices:
            places = defaultdict(list)
            for place, word in enumerate(_words(notice.text)):
                places[word].append(place)
            phrases = [_words(p) for p in notice.key_phrases]
            self.notices.append((notice.label, dict(places), phrases, {w for p in phrases for w in p}))
        self.known = frozenset(weight)

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """The number of words, ``start, end, label`` of names and ``start, end, label, share`` of notices."""
        words = alphanumeric_words(text)
        present = self.known.intersection(words)
        names = [n for n in self.names if present.issuperset(n[1])]
        notices = [n for n in self.notices if present >= n[3]]
        if not names and not notices:
            return len(words), [], []
        standing = {word: [] for word in present}
        for place, word in enumerate(words):
            if word in standing:
                standing[word].append(place)
        found = [(place - rarest, place - rarest + len(name), label) for rarest, name, label in names
                 for place in standing[name[rarest]]
                 if place >= rarest and words[place - rarest:place - rarest + len(name)] == name]
        return len(words), sorted(found), sorted(hit for n in notices for hit in self._notice_in(words, standing, *n[:3]))

    def _notice_in(self, words: list[bytes], standing: dict[bytes, list[int]], label: str,
                   places: dict[bytes, list[int]], phrases: list[list[bytes]]) -> Iterator[tuple]:
        length = sum(map(len, places.values()))
        rare = sorted(places.keys() & standing.keys(), key=lambda w: (-self.weight[w], w))[:LOOKUPS]
        starts = sorted({at - place for word in rare for place in places[word] for at in standing[word]})
        whole = sum(self.weight[w] for w in places)
        behind = candidate = None
        for start in starts:
            if candidate is not None and start <= candidate + DRIFT:
                continue
            candidate = start
            span = _phrases_at(words, standing, phrases, start - DRIFT, start + length + 2 * DRIFT)
            if span is None or span[0] == behind:
                continue
            behind = span[0]
            share = sum(self.weight[w] for w in places
                        if _any_between(standing.get(w, ()), start - DRIFT, start + length + 2 * DRIFT)) / whole
            yield (*span, label, share)


def _phrases_at(words: list[bytes], standing: dict[bytes, list[int]], phrases: list[list[bytes]],
                low: int, high: int) -> tuple[int, int] | None:
    """From the first key phrase to the end of the last, if all stand in order between ``low`` and ``high``."""
    first = None
    for phrase in phrases:
        places = standing[phrase[0]]
        for i in range(bisect_left(places, low), len(places)):
            if places[i] > high:
                return None
            if words[places[i]:places[i] + len(phrase)] == phrase:
                first = places[i] if first is None else first
                low = places[i] + len(phrase)
                break
        else:
            return None
    return first, low


def _any_between(places: list[int] | tuple, low: int, high: int) -> bool:
    at = bisect_left(places, low)
    return at < len(places) and places[at] <= high


def _frequencies(known: frozenset[bytes]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(known.intersection(alphanumeric_words(text)))
            counts[b""] += len(batch)
        yield pd.DataFrame(counts.items(), columns=["word", "texts"])
    return run


def _scan(index: _Index):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [index.scan(text) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "n_words": [n for n, _, _ in found],
                "names": [[{"start": a, "end": b, "label": c} for a, b, c in names] for _, names, _ in found],
                "notices": [[{"start": a, "end": b, "label": c, "share": s} for a, b, c, s in notices]
                            for _, _, notices in found]})
    return run


def licence_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", names: tuple[Name, ...] = NAMES,
                   notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """``id, n_words, names, notices`` for every row, in word positions from 0 (end exclusive).

    ``names`` lists every place of every name; ``notices`` the verified
    wordings, from their first to their last key phrase, with the share of the
    wording that stands there. Null and empty texts have no words and no
    licences; repeated rows are texts like any other; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    known = frozenset(w for template in (*names, *notices) for w in _words(template.text))
    known |= {w for notice in notices for phrase in notice.key_phrases for w in _words(phrase)}
    counts = {bytes(r["word"]): r["n"] for r in
              texts.select("text").mapInPandas(_frequencies(known), "word binary, texts long")
              .groupBy("word").agg(F.sum("texts").alias("n")).collect()}
    weight = {word: log(1 + counts.get(b"", 0) / (1 + counts.get(word, 0))) + 1e-9 for word in known}
    place = "start:long,end:long,label:string"
    return texts.mapInPandas(
        _scan(_Index(names, notices, weight)), f"id {texts.schema['id'].dataType.simpleString()}, n_words long, "
        f"names array<struct<{place}>>, notices array<struct<{place},share:double>>")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and how whole the wording is.

    A name found gives the score 1, otherwise it is the greatest share of a notice.
    """
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named, starts = F.col("names.label"), F.col("names.start")
    return licence_places(load(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, F.col("notices.label"))).alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.col("notices.share")), F.lit(0.0)))
        .alias("score"))
