"""Find benchmark passages in documents by a prefix-filtered join of word windows.

A benchmark item counts as leaked where ten of its consecutive words stand in
a document (an item of fewer words: all of them). A document that contains a
window contains every word pair of it, so it is enough to look for the pair
that the fewest documents have: the window's prefix. Pairs are ordered by
their document frequency in the whole corpus. Where a document has a prefix
pair, its place in the window fixes where the window would start; the window
must fit between the document's ends, and is then compared word by word.

Windows are the small side. They go to the tasks in blocks of bounded size,
one pass over the documents for each block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import load, stored
from tidemark.llm.words import alphanumeric_words, shingle_hashes, word_hashes
from tidemark.session import ship_package

WINDOWS_PER_PASS = 200_000
_FILTER_BITS = np.uint64(20)


class _Lookup:
    """Which of many hashes belong to a small set; most are settled by a table of their top bits."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.table = np.zeros(1 << int(_FILTER_BITS), dtype=bool)
        self.table[self.hashes >> (np.uint64(64) - _FILTER_BITS)] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.empty(0, dtype=np.int64)
        at = np.flatnonzero(self.table[hashes >> (np.uint64(64) - _FILTER_BITS)])
        near = np.searchsorted(self.hashes, hashes[at])
        return at[self.hashes[np.minimum(near, len(self.hashes) - 1)] == hashes[at]]


def _pairs(words: list[bytes], singles: bool) -> np.ndarray:
    """A hash per word pair, then one per word if some window is a single word."""
    hashes = word_hashes(words)
    pairs = shingle_hashes(hashes, 2)[:max(0, len(words) - 1)]
    return np.concatenate([pairs, shingle_hashes(hashes, 1)]) if singles else pairs


def _item_windows(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = alphanumeric_words(text or b"")
                rows += {(b" ".join(words[i:i + size]), item)
                         for i in range(max(1, len(words) - size + 1)) if words}
            yield pd.DataFrame(rows, columns=["window", "item"])
    return run


def _frequencies(wanted: np.ndarray, singles: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup, counts = _Lookup(wanted), np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text:
                    hashes = _pairs(alphanumeric_words(text), singles)
                    found = np.unique(hashes[lookup.places(hashes)])
                    counts[np.searchsorted(wanted, found)] += 1
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": wanted[some].view(np.int64), "documents": counts[some]})
    return run


def _search(windows: list[tuple[bytes, list]], frequency: dict[int, int], singles: bool):
    """Adds the hit word spans and the items found to each document."""
    by_prefix = defaultdict(list)
    for text, items in windows:
        words = text.split(b" ")
        hashes = _pairs(words, len(words) == 1)
        place = min(range(len(hashes)), key=lambda i: (frequency.get(int(hashes[i]), 0), i))
        by_prefix[int(hashes[place])].append((place, words, items))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = _Lookup(np.fromiter(by_prefix, dtype=np.uint64, count=len(by_prefix)))
        for batch in batches:
            sizes, spans, found = [], [], []
            for text, old_spans, old_items in zip(batch["text"], batch["spans"], batch["items"], strict=True):
                words = alphanumeric_words(text or b"")
                hashes, pairs = _pairs(words, singles), max(0, len(words) - 1)
                items, hit = set(old_items), np.zeros(len(words) + 2, dtype=bool)
                for span in old_spans:
                    hit[span["start"] + 1:span["end"] + 1] = True
                for at in lookup.places(hashes):
                    for place, window, owners in by_prefix[int(hashes[at])]:
                        start = (at - pairs if at >= pairs else at) - place
                        if 0 <= start <= len(words) - len(window) and words[start:start + len(window)] == window:
                            hit[start + 1:start + len(window) + 1] = True
                            items.update(owners)
                edges = np.flatnonzero(hit[1:] != hit[:-1])
                sizes.append(len(words))
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                found.append(sorted(items))
            yield batch.assign(n_words=sizes, spans=spans, items=found)
    return run


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window_words: int = 10,
                   least_words: int = 1) -> DataFrame:
    """``id, version`` (hash of the text), ``n_words, spans, items`` for every document.

    ``spans`` are the word ranges (end exclusive) inside any occurrence of a
    window, merged; ``items`` are the ids, as strings, of the items whose
    windows occur. Windows of fewer than ``least_words`` words are left out.
    Null and empty texts have no words and no windows; repeated rows are
    documents like any other; a null item id counts for the spans only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).cast("binary").alias("text"))
    windows = stored(items.mapInPandas(_item_windows(window_words), "window binary, item string")
                     .where(F.size(F.split(F.col("window").cast("string"), " ")) >= least_words)
                     .groupBy("window").agg(F.collect_set("item").alias("items")), "benchmark-windows")
    blocks = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                         F.col(text_col).cast("binary").alias("text"))
    schema = (f"id {source.schema['id'].dataType.simpleString()}, version long, text binary, n_words long, "
              "spans array<struct<start:int,end:int>>, items array<string>")
    found = source.select("*", F.lit(0).cast("long").alias("n_words"),
                          F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
                          F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        part = [(bytes(w), list(ids)) for w, ids in windows.where(
            F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).toLocalIterator()]
        words = [w.split(b" ") for w, _ in part]
        singles = any(len(w) == 1 for w in words)
        wanted = np.unique(np.concatenate([np.empty(0, np.uint64), *(_pairs(w, len(w) == 1) for w in words)]))
        frequency = {r["pair"] % 2 ** 64: r["n"] for r in
                     source.select("text").mapInPandas(_frequencies(wanted, singles), "pair long, documents long")
                     .groupBy("pair").agg(F.sum("documents").alias("n")).toLocalIterator()}
        found = found.mapInPandas(_search(part, frequency, singles), schema)
        if block + 1 < blocks:
            found = stored(found, "benchmark-hits")
    return found.drop("text")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and which items it holds."""
    found = benchmark_hits(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_words", hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
