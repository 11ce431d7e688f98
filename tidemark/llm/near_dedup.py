"""Near-duplicate documents by a multi-index join of b-bit MinHash signatures.

A document is the set of its word shingles. Equal sets are one class from the
start. A signature keeps 16 bits of each of 50 minima, in 10 chunks of 5. If
two signatures differ in at most 19 places, some chunk differs in at most one
(pigeonhole), so the classes are indexed under every chunk with each one of
its places left out: 50 keys a class find every pair up to that distance.
Two sets of similarity 0.8 differ in 10 places on average, and miss every key
about once in 600,000 pairs.

Pairs within a key are never listed. Each key's smallest class is its pivot,
and all others are compared with it on their full shingle sets. Classes that
the pivot has joined need no further comparison with each other. Keys that
still hold several components get eight more pivots, taken from the classes
nearest to the first: such classes have few changes of their own and join
most of what can be joined. What is open then is compared with the rest of
the key. Both steps leave pairs out whose distances to the first pivot differ
by more than the allowed distance (Jaccard distance is a metric, so such a
pair cannot be near) or where too many of 1024 parity bits differ: each
shingle that only one of two sets has flips one bit, so the bits that differ
are never more than the shingles that do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.storage import load, stored
from tidemark.llm.words import mixed, shingle_hashes, spaced_words, word_hashes
from tidemark.session import ship_package

CHUNKS, PLACES = 10, 5
PARITIES = 1024
SECOND_PIVOTS = 8
_SEEDS = mixed(np.arange(1, 2 * CHUNKS * PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS, _SHIFTS = _SEEDS[::2] | np.uint64(1), _SEEDS[1::2]


def _shingle_set(text: bytes, size: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(spaced_words(text)), size))


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 2048):  # bounded memory for long documents
        least = np.minimum(least, (shingles[at:at + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    return mixed(least).astype(np.uint16)


def _parities(shingles: np.ndarray) -> list[int]:
    """For each of 1024 hash places, whether an odd number of shingles falls there, as 64-bit numbers."""
    odd = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % PARITIES, minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _classes(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                s = _shingle_set(text, size) if text else ()
                out.append((len(s), int.from_bytes(blake2b(s.tobytes(), digest_size=8).digest(), "big",
                                                   signed=True), _signature(s).tobytes(), _parities(s))
                           if len(s) else (0, None, None, None))
            n, cls, signature, parities = zip(*out, strict=True) if out else ((), (), (), ())
            yield pd.DataFrame({"id": batch["id"], "version": batch["version"], "n_shingles": n,
                                "class": pd.array(cls, dtype="Int64"), "signature": signature,
                                "parities": parities})
    return run


def _index_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if batch.empty:
            continue
        rows = np.frombuffer(b"".join(batch["signature"]), dtype=np.uint16).reshape(len(batch), CHUNKS, PLACES)
        for chunk in range(CHUNKS):
            for out in range(PLACES):
                kept = np.delete(rows[:, chunk], out, axis=1).astype(np.uint64)
                key = np.full(len(batch), chunk * PLACES + out + 1, dtype=np.uint64)
                for place in kept.T:
                    key = mixed(key * np.uint64(65537) + place)
                yield pd.DataFrame({"key": key.view(np.int64), "class": batch["class"]})


def _similarity(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, held = None, None
        for batch in batches:
            common, union = [], []
            for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"], strict=True):
                if b != last:  # rows of one pivot mostly follow each other
                    last, held = b, _shingle_set(text_b, size)
                own = _shingle_set(text_a, size)
                common.append(len(np.intersect1d(own, held, assume_unique=True)))
                union.append(len(own) + len(held) - common[-1])
            yield pd.DataFrame({"a": batch["a"], "b": batch["b"], "common": common, "total": union})
    return run


def _compared(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The sizes of intersection and union of the full shingle sets, for each pair of classes."""
    left, right = (texts.select(F.col("class").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInPandas(_similarity(size), "a long, b long, common long, total long"))


def _open_pairs(left: DataFrame, right: DataFrame, percent: int, also: Column) -> DataFrame:
    """Pairs of classes that share a key, aren't joined yet and may be near by pivot distance and parity bits."""
    flipped = reduce(lambda x, y: x + y, (F.bit_count(F.col(f"x.p{i}").bitwiseXOR(F.col(f"y.p{i}")))
                                          for i in range(PARITIES // 64)))
    return (left.alias("x").join(right.alias("y"), (F.col("x.key") == F.col("y.key"))
                                 & (F.col("x.component") != F.col("y.component")) & also
                                 & (F.abs(F.col("x.distance") - F.col("y.distance")) <= 1 - percent / 100 + 1e-9)
                                 & (flipped * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)))
            .select(F.greatest("x.class", "y.class").alias("a"), F.least("x.class", "y.class").alias("b"))
            .distinct())


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``groups`` with more links between their nodes."""
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
                      .union(links.select("a", "b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``id, version`` (hash of the text), ``n_shingles, component, component_id`` for every document.

    Two documents are linked when their shingle sets share at least
    ``percent`` of their union; ``component`` tells the resulting groups apart,
    ``component_id`` is the smallest id that links reach. A document of fewer words than a shingle is one shingle; one
    without words, or a null text, links with nothing. Repeated rows and
    repeated ids are documents like any other.
    """
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                         F.col(text_col).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    rows = stored(source.mapInPandas(_classes(shingle_words),
                                     f"id {id_type}, version long, n_shingles long, class long, signature binary, "
                                     "parities array<long>"),
                  "near-classes")
    classes = (rows.where("class is not null").groupBy("class")
               .agg(F.min("signature").alias("signature"), F.min("id").alias("id"),
                    F.min("parities").alias("parities"), F.min("n_shingles").alias("n"),
                    F.min(F.struct("id", "version")).alias("place")))
    keys = stored(classes.select("class", "signature").mapInPandas(_index_keys, "key long, class long"),
                  "near-keys")
    shared = (keys.groupBy("key").agg(F.min("class").alias("pivot"), F.max("class").alias("last"))
              .where("pivot <> last").drop("last"))
    members = stored(keys.join(shared, "key"), "near-members")

    wanted = members.select("class").distinct().join(classes.select("class", "place"), "class")
    texts = stored(source.dropDuplicates(["id", "version"]).join(
        wanted, source["id"].eqNullSafe(F.col("place.id")) & (source["version"] == F.col("place.version")))
        .select("class", "text"), "near-texts")
    to_pivot = stored(_compared(members.where("class <> pivot").select(
        F.col("class").alias("a"), F.col("pivot").alias("b")).distinct(), texts, shingle_words), "near-pivots")
    near = F.col("common") * 100 >= F.col("total") * percent
    links = to_pivot.where(near).select("a", "b")

    groups = components(links)
    placed = (members.join(to_pivot.select(F.col("a").alias("class"), F.col("b").alias("pivot"),
                                           (1 - F.col("common") / F.col("total")).alias("distance")),
                           ["class", "pivot"], "left")
              .join(groups.withColumnRenamed("node", "class"), "class", "left")
              .select("key", "class", "pivot", F.coalesce("distance", F.lit(0.0)).alias("distance"),
                      F.coalesce("component", "class").alias("component")))
    open_keys = (placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low <> high").select("key"))
    sketches = classes.select("class", "n", *(F.col("parities")[i].alias(f"p{i}") for i in range(PARITIES // 64)))
    placed = stored(placed.join(open_keys, "key").join(sketches, "class"), "near-open")
    central = (placed.where("class <> pivot").groupBy("key")
               .agg(F.array(*(F.min(F.when(F.pmod("class", F.lit(SECOND_PIVOTS)) == i, F.struct("distance", "class")))
                              for i in range(SECOND_PIVOTS))).alias("least"))
               .select("key", F.explode("least.class").alias("class")).where("class is not null")
               .withColumn("second", F.lit(True)))
    placed = stored(placed.join(central, ["key", "class"], "left").withColumn("second", F.coalesce("second", F.lit(False))),
                    "near-central")
    others = placed.where("class <> pivot")
    pairs = _open_pairs(others, others.where("second"), percent, F.lit(True))
    groups = _joined(groups, _compared(pairs, texts, shingle_words).where(near))

    placed = stored(placed.where("class <> pivot and not second").drop("component")
                    .join(groups.withColumnRenamed("node", "class"), "class", "left")
                    .withColumn("component", F.coalesce("component", "class")), "near-rest")
    pairs = _open_pairs(placed.where(F.col("distance") * 100 > 100 - percent), placed, percent,
                        (F.col("y.distance") * 100 <= 100 - percent) | (F.col("x.class") < F.col("y.class")))
    groups = _joined(groups, _compared(pairs, texts, shingle_words).where(near))

    named = (classes.select("class", "id").join(groups.withColumnRenamed("node", "class"), "class", "left")
             .withColumn("component", F.coalesce("component", "class")))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    return (rows.drop("signature", "parities").join(named.select("class", "component"), "class", "left")
            .join(smallest, "component", "left")
            .select("id", "version", "n_shingles", "component",
                    F.coalesce("component_id", "id").alias("component_id")))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest id.

    Documents without words all stay.
    """
    found = near_duplicates(docs, id_col, text_col, **options)
    first = (found.where("component is not null").groupBy("component")
             .agg(F.min(F.struct("id", "version")).alias("_first")).select("_first.*"))
    stay = first.select(F.col("id").alias("_id"), F.col("version").alias("_version"))
    wordless = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]")), F.lit(0)) == 0
    chosen = (docs.join(stay, docs[id_col].eqNullSafe(stay["_id"])
                        & (F.xxhash64(docs[text_col]) == stay["_version"]), "left_semi")
              .dropDuplicates([id_col, text_col]))
    return chosen.union(docs.where(wordless))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    found = near_duplicates(load(spark, tables_dir, "documents"), shingle_words=2)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
