"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are laid end to end, in hashed order, on a tape of
words; the tape is cut into blocks of equal length. Training slots 0, 1, 2, ...
are dealt to sources by the golden-ratio sequence: slot ``n`` belongs to the
source in whose share of the unit interval ``n * 0.618...`` falls, so every
stretch of slots holds each source close to its share. The ``r``-th slot of a
source takes the ``r``-th block of its tape; a source that is due more than it
has starts its tape again.

Only ids, sizes and hashes move between executors. Running sums are taken in
hashed buckets, so a source that holds most of the corpus is many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import load, stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (5 ** 0.5 - 1) / 2
HALF_TURN = 1 << 20
ROWS_PER_BUCKET = 5000
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float,
                   most_repeats: int) -> DataFrame:
    """One row per source: number, size and target in words.

    Sources in code-point order (null last) take the weights in turn. They
    share ``share`` times all words by weight; a target stops at
    ``most_repeats`` times its source, and the excess is shared again. The
    level at which all targets add up is the largest of the levels found by
    capping the scarcest sources one after the other.
    """
    w = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    scarce = Window.orderBy("ratio", "source_no")
    before = scarce.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(
                Window.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", w.cast("double"))
            .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
            .withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everywhere) * F.lit(share)
                                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(everywhere)
                           - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("target", F.least("cap", F.max("level").over(everywhere) * F.col("weight")))
            .select("source", "source_no", "source_size", "target",
                    F.round("target").cast("long").alias("due")))


def _running(df: DataFrame, group: str, bucket: str, order: list[str], value: Column,
             name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of ``group``, bucket by bucket."""
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
              .select(group, bucket, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = (Window.partitionBy(group, bucket).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, [group, bucket])
            .withColumn(name, F.col("_start") + F.col("_inside")).drop("_start", "_inside"))


def _schedule(sources: DataFrame, slots: int) -> DataFrame:
    """Each slot's source, and its rank among that source's slots."""
    spark = sources.sparkSession
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    shares = (sources.where("due > 0")
              .withColumn("to", F.sum("due").over(upto) / F.sum("due").over(Window.partitionBy()))
              .withColumn("from", F.coalesce(F.lag("to").over(Window.orderBy("source_no")), F.lit(0.0)))
              .withColumn("cell", F.explode(F.sequence(F.floor(F.col("from") * CELLS),
                                                       F.floor(F.col("to") * CELLS)))))
    turn = HALF_TURN * GOLDEN % 1.0
    point = ((F.floor(F.col("slot") / HALF_TURN) * F.lit(turn)
              + F.col("slot") % HALF_TURN * F.lit(GOLDEN)) % 1.0)
    dealt = (spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
             .withColumn("cell", F.floor(F.col("point") * CELLS))
             .join(shares.select("source_no", "from", "to", "cell"), "cell")
             .where((F.col("point") >= F.col("from")) & (F.col("point") < F.col("to")))
             .select("slot", "source_no", F.floor(F.col("slot") / ROWS_PER_BUCKET).alias("bucket")))
    return _running(dealt, "source_no", "bucket", ["slot"], F.lit(1), "block").drop("bucket")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = (3, 1, 2),
                share: float = 1.5, most_repeats: int = 2, block_words: int = 1024) -> DataFrame:
    """The mix as pieces: which words of which document stand in which slot.

    Returns ``id, version`` (hash of the text), ``row`` (tells repeated rows
    apart), ``source, size, source_size, target, slot, words``. A document
    that the mix leaves out has one row with null ``slot`` and 0 ``words``. A
    null text has size 0; null is a source like any other; an empty table
    gives no rows. The same rows give the same mix in every run.
    """
    sizes = stored(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("version"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "mix-sizes")
    sources = stored(source_targets(sizes, weights, share, most_repeats), "mix-sources")
    due = sources.agg(F.coalesce(F.sum("due"), F.lit(0))).first()[0]
    slots = -(-due // block_words)
    buckets = -(-sizes.count() // ROWS_PER_BUCKET) or 1

    tape = sizes.join(sources.withColumnRenamed("source", "_source"),
                      F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    tape = tape.withColumn("bucket", F.pmod("version", F.lit(buckets)))
    order = Window.partitionBy("source_no", "bucket").orderBy("version", "id")
    tape = _running(tape.withColumn("row", F.row_number().over(order)),
                    "source_no", "bucket", ["version", "id"], F.col("size"), "offset")
    laps = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda lap: F.struct(
        (lap * F.col("source_size") + F.col("offset")).alias("start"),
        F.least(lap * F.col("source_size") + F.col("offset") + F.col("size"), F.col("due")).alias("end")))
    cuts = F.flatten(F.transform(F.filter(laps, lambda x: x["end"] > x["start"]), lambda x: F.transform(
        F.sequence(F.floor(x["start"] / block_words), F.floor((x["end"] - 1) / block_words)),
        lambda b: F.struct(b.alias("block"), (F.least(x["end"], (b + 1) * block_words)
                                              - F.greatest(x["start"], b * block_words)).alias("words")))))
    pieces = (tape.select("id", "version", "row", "source", "source_no", "size", "source_size",
                          "target", F.explode_outer(cuts).alias("cut"))
              .select("*", "cut.block", "cut.words").drop("cut"))
    # Blocks that the sequence has not reached when the slots end follow after them.
    return (pieces.join(_schedule(sources, slots), ["source_no", "block"], "left")
            .withColumn("slot", F.when(F.col("block").isNotNull(),
                                       F.coalesce("slot", F.lit(slots) + F.col("block"))))
            .withColumn("words", F.coalesce("words", F.lit(0)))
            .drop("source_no", "block"))


def words_taken(pieces: DataFrame) -> DataFrame:
    """Per document: the words the mix takes of it, and its first slot."""
    return (pieces.groupBy("id", "version", "row", "source", "size", "source_size", "target")
            .agg(F.sum("words").cast("long").alias("taken"), F.min("slot").alias("first_slot")))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return (words_taken(mix_sources(docs))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "first_slot"))
