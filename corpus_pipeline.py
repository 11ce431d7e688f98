"""From raw documents to a training mix, in five stages.

Documents that the quality classifier rejects go; repeated passages of lines
are cut; one document of each near-duplicate group stays; documents that hold
benchmark passages go; the rest is mixed to the sources' target weights. Each
stage reads what the stage before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, line_dedup, mixing, near_dedup, quality
from tidemark.llm.storage import load, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose chance of the top grade, good and clean text, is under a half."""
    rated = quality.rated_documents(docs, load(spark, tables_dir, "labels"))
    model = quality.train_grades(rated, "text", "grade", 3)
    return docs.where(quality.grade_chances(model)[1] >= 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; documents of which nothing is left go."""
    cut = line_dedup.remove_repeated_lines(docs)
    return (cut.where((F.col("lines_removed") == 0) | (F.trim("text") != "")).drop("lines_removed")
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one of the smallest id."""
    return near_dedup.one_of_each(docs, shingle_words=5, percent=80)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter item."""
    hits = (decontamination.benchmark_hits(docs, load(spark, tables_dir, "benchmark"))
            .where(F.size("spans") > 0).select(F.col("id").alias("_id"), F.col("version").alias("_version")))
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["_id"])
                     & (F.xxhash64(docs["text"]) == hits["_version"]), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with the words it takes of each and the slot where each first stands.

    Older columns named like the new ones are replaced.
    """
    taken = (mixing.words_taken(mixing.mix_sources(docs)).where("taken > 0")
             .groupBy(F.col("id").alias("_id"), F.col("version").alias("_version"))
             .agg(F.first("size").alias("size"), F.first("target").alias("source_target"),
                  F.max("taken").alias("taken"), F.min("first_slot").alias("first_slot")))
    new = ["size", "source_target", "taken", "first_slot"]
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["_id"])
                     & (F.xxhash64(docs["doc_id"], docs["text"]) == taken["_version"])).select(
        *[docs[f"`{c}`"] for c in docs.columns if c not in new], *[taken[c] for c in new])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
