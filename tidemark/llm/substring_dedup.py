"""Remove every byte inside a long string that occurs more than once in the corpus.

Strings of 200 bytes are compared through suffix arrays, but only where a
repeat is possible. Each 200-byte window is tied to the smallest hash of its
64-byte pieces, its anchor: equal windows have equal anchors at equal places.
Neighbouring windows with one anchor form a segment. Shorter pieces would make
fewer segments, but common phrases would then tie together ever more texts as
the corpus grows.

- An anchor that occurs once has no repeated window.
- Segments that are equal as a whole repeat as a whole. They are counted, so
  groups of copies meet only as counts.
- Where an anchor has different segments, one of each kind goes to a shard,
  with all others of its anchor. The shard's suffix array, built by induced
  sorting, and its common prefixes tell which windows repeat.
- Where an anchor has more kinds of segments than one shard holds, as at the
  edges of a passage quoted in very many surroundings, its windows are spread
  and counted one by one instead, so no task needs all of its segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import load, stored
from tidemark.llm.suffixes import RangeHashes, prefix_repeats, suffix_array
from tidemark.session import ship_package

PLACE_BITS = 20
SHARD_BYTES = 1 << 20
BATCH_SEGMENTS = 2048


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, from the running minima of blocks."""
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def _segments(length: int):
    piece = max(1, length * 8 // 25)

    def of(data: np.ndarray) -> tuple[np.ndarray, ...]:
        hashes = RangeHashes(data)
        at = np.arange(len(data) - piece + 1)
        pieces = hashes.of(at, at + piece)
        place = np.uint64((1 << PLACE_BITS) - 1)
        least = _sliding_minimum((pieces & ~place) | at.astype(np.uint64), length - piece + 1)
        anchor = (least & place).astype(np.int64)
        start = np.append(0, np.flatnonzero(np.diff(anchor)) + 1)
        windows = np.diff(np.append(start, len(anchor)))
        return pieces[anchor[start]], hashes.of(start, start + windows + length - 1), start, windows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        most = (1 << PLACE_BITS) - length  # window starts a part of a long text
        for batch in batches:
            parts = []
            for ref, text in zip(batch["ref"], batch["text"], strict=True):
                for at in range(0, len(text) - length + 1, most):
                    data = np.frombuffer(text, dtype=np.uint8)[at:at + most + length - 1]
                    anchor, content, start, windows = of(data)
                    parts.append((anchor, content, np.full(len(start), ref), start + at, windows))
            if parts:
                anchor, content, ref, start, windows = map(np.concatenate, zip(*parts, strict=True))
                yield pd.DataFrame({"anchor": anchor.view(np.int64), "content": content.view(np.int64), "ref": ref,
                                    "start": start, "windows": windows})
    return run


def _repeated_windows(length: int):
    """For segments in the order of their anchors: the runs of windows that occur in the shard more than once."""
    def solve(rows: list[tuple[int, int, bytes]]) -> pd.DataFrame:
        text = np.frombuffer(b"\x00".join(data for *_, data in rows) + b"\x00", dtype=np.uint8).astype(np.int64) + 2
        sizes = np.array([len(data) for *_, data in rows])
        starts = np.append(0, np.cumsum(sizes + 1))
        text[starts[1:] - 1] = 1
        text = np.append(text, 0)
        hashes = RangeHashes(text)
        repeated = prefix_repeats(suffix_array(text, hashes, length), hashes, length).astype(np.int8)
        out = []
        for (anchor, content, data), at in zip(rows, starts, strict=False):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated[at:at + len(data) - length + 1], [0]])))
            out += [(anchor, content, a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return pd.DataFrame(out, columns=["anchor", "content", "from", "count"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in zip(batch["anchor"], batch["content"], batch["data"], strict=True):
                if size > SHARD_BYTES and row[0] != held[-1][0]:
                    yield solve(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield solve(held)
    return run


def _single_windows(length: int):
    """Every window of the segments by itself, with a hash of its bytes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), BATCH_SEGMENTS):
                part = batch.iloc[first:first + BATCH_SEGMENTS]
                sizes = np.array([len(data) for data in part["data"]])
                windows = sizes - length + 1
                place = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
                at = np.repeat(np.cumsum(sizes) - sizes, windows) + place
                hashes = RangeHashes(np.frombuffer(b"".join(part["data"]), dtype=np.uint8))
                yield pd.DataFrame({"anchor": np.repeat(part["anchor"].to_numpy(), windows),
                                    "content": np.repeat(part["content"].to_numpy(), windows), "from": place,
                                    "window": hashes.of(at, at + length).view(np.int64)})
    return run


def _counted_windows(samples: DataFrame, length: int) -> DataFrame:
    """What ``_repeated_windows`` finds, by counting equal windows; an anchor's rows spread over all tasks."""
    windows = stored(samples.mapInPandas(_single_windows(length), "anchor long, content long, from long, window long"),
                     "single-windows")
    repeated = windows.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window")
    # A segment has fewer than ``length`` windows, so these lists are short.
    places = (windows.join(repeated, ["anchor", "window"], "left_semi")
              .groupBy("anchor", "content").agg(F.sort_array(F.collect_set("from")).alias("at")))
    runs = F.arrays_zip(F.expr("filter(at, x -> not array_contains(at, x - 1))").alias("first"),
                        F.expr("filter(at, x -> not array_contains(at, x + 1))").alias("last"))
    return (places.select("anchor", "content", F.explode(runs).alias("run"))
            .select("anchor", "content", F.col("run.first").alias("from"),
                    (F.col("run.last") - F.col("run.first") + 1).alias("count")))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch["text"], batch["found"], strict=True):
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in merged])
        yield batch[["id", "n_bytes"]].assign(kept=kept, spans=spans)


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            length: int = 200) -> DataFrame:
    """``id, n_bytes, kept, spans`` for every document.

    ``spans`` are the byte ranges covered by strings of ``length`` bytes that
    also start elsewhere in the corpus, merged; ``kept`` are the remaining
    bytes. Texts are judged as given, in UTF-8, and each on its own. Null and
    short texts have no spans. Rows that repeat each other are repeats.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("ref"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    segments = (texts.select("ref", "text").where(F.octet_length("text") >= length)
                .mapInPandas(_segments(length), "anchor long, content long, ref long, start long, windows long"))
    # Stored, so that the join below can deal a common anchor's segments to several tasks.
    anchors = stored(segments.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    shared = stored(segments.join(anchors, "anchor"), "shared-segments")
    kinds = stored(shared.groupBy("anchor", "content")
                   .agg(F.count("*").alias("n"), F.min(F.struct("ref", "start", "windows")).alias("one")), "segment-kinds")
    several = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    differing = kinds.join(several, "anchor").select("anchor", "content", "one.*")
    crowded = stored(differing.groupBy("anchor").agg(F.sum(F.col("windows") + length - 1).alias("size"))
                     .where(F.col("size") > SHARD_BYTES).select("anchor"), "crowded-anchors")

    # Both joins with the texts read this one exchange, so it has to keep the same columns in both.
    placed = texts.repartition("ref")

    def samples(chosen: DataFrame) -> DataFrame:
        return (chosen.join(placed.dropDuplicates(["ref"]), "ref")
                .select("anchor", "content", "id", F.expr(f"substring(text, int(start + 1), int(windows + {length - 1}))")
                        .alias("data")))

    partial = (samples(differing.join(crowded, "anchor", "left_anti"))
               .repartition("anchor").sortWithinPartitions("anchor", "content")
               .mapInPandas(_repeated_windows(length), "anchor long, content long, from long, count long"))
    if not crowded.isEmpty():
        partial = partial.unionByName(_counted_windows(samples(differing.join(crowded, "anchor", "left_semi")), length))
    whole = kinds.where("n > 1").select("anchor", "content", F.lit(0).cast("long").alias("from"),
                                        F.col("one.windows").alias("count"))
    single = partial.join(kinds.where("n = 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    spans = (shared.join(whole.unionByName(single), ["anchor", "content"])
             .select("ref", F.struct((F.col("start") + F.col("from")).alias("start"),
                                     (F.col("start") + F.col("from") + F.col("count") + length - 1).alias("end"))
                     .alias("span")).groupBy("ref").agg(F.collect_set("span").alias("found")))
    id_type = texts.schema["id"].dataType.simpleString()
    return (placed.join(spans, "ref", "left")
            .select("id", "text", "found", F.octet_length("text").cast("long").alias("n_bytes"))
            .mapInPandas(_cut, f"id {id_type}, n_bytes long, kept binary, spans array<struct<start:long,end:long>>"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many bytes stand in repeated 200-byte strings, and a digest of the rest."""
    found = remove_repeated_strings(load(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes",
                        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
