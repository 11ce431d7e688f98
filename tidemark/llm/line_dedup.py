"""Remove passages of three or more lines that already stand earlier in the corpus.

Every run of three consecutive lines is a window. A window that occurs more
than once in the corpus keeps its first occurrence, in the order of document
id and line number; the lines that later occurrences cover are removed, and
overlapping occurrences merge into one longer cut. Each removed line is still
there in an earlier place, so no text disappears from the corpus.

Everything is a DataFrame expression: lines never leave the JVM, the only
shuffled rows besides the final join are window hashes, and a passage shared
by a large part of the corpus is reduced to its first place before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import load

WINDOW_LINES = 3


def _windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per window: its hash, and its place (id, text hash, first line)."""
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                        F.split(text_col, "\n").alias("lines"))
    starts = F.when(F.size("lines") >= WINDOW_LINES,
                    F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES))
    return (lines.select("id", "version", "lines", F.explode(starts).alias("start"))
            .select("id", "version", "start",
                    F.concat_ws("\n", F.slice("lines", F.col("start") + 1, WINDOW_LINES)).alias("w"))
            .where(F.trim(F.translate("w", "\n\r\t", "")) != "")
            .select(F.xxhash64("w").alias("h1"), F.xxhash64(F.lit(1), "w").alias("h2"),
                    F.struct("id", "version", "start").alias("place")))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``docs`` with repeated lines cut from the text, and ``lines_removed``.

    All other columns stay as they are. Defined results for odd rows: a null
    text stays null, a text of fewer than three lines or of blank lines only
    is unchanged, and rows that repeat both id and text get the same result.
    A null id sorts first. An older column ``lines_removed`` is replaced.
    """
    windows = _windows(docs, id_col, text_col)
    repeated = (windows.groupBy("h1", "h2")
                .agg(F.min("place").alias("first"), F.max("place").alias("last"))
                .where(F.col("first") != F.col("last")).drop("last"))
    cuts = (windows.join(repeated, ["h1", "h2"]).where(F.col("place") != F.col("first"))
            .groupBy(F.col("place.id").alias("_id"), F.col("place.version").alias("_version"))
            .agg(F.collect_set("place.start").alias("_starts")))
    joined = docs.join(cuts, docs[id_col].eqNullSafe(cuts["_id"])
                       & (F.xxhash64(docs[text_col]) == cuts["_version"]), "left")
    text, starts = docs[text_col], cuts["_starts"]
    kept = F.transform(F.array(F.struct(F.split(text, "\n").alias("lines"), F.sort_array(starts).alias("starts"))),
                       lambda x: _between(x["lines"], x["starts"]))[0]
    cut = joined.select(*[docs[f"`{c}`"] for c in docs.columns if c != "lines_removed"],
                        F.when(starts.isNotNull(), kept).alias("_kept_lines"))
    lines = cut["_kept_lines"]
    removed = F.size(F.split(cut[text_col], "\n")) - F.size(lines)
    return cut.select(*[(F.when(lines.isNull(), cut[text_col]).otherwise(F.array_join(lines, "\n")).alias(c)
                         if c == text_col else cut[f"`{c}`"]) for c in docs.columns if c != "lines_removed"],
                      F.when(lines.isNull(), 0).otherwise(removed).alias("lines_removed"))


def _between(lines: Column, starts: Column) -> Column:
    """The lines outside of the windows that begin at ``starts`` (sorted): one slice per gap."""
    begins = lambda i: F.when(i == 0, 0).otherwise(F.get(starts, i - 1) + WINDOW_LINES)
    ends = lambda i: F.when(i == F.size(starts), F.size(lines)).otherwise(F.get(starts, i))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(starts)), lambda i: F.slice(
        lines, begins(i) + 1, F.greatest(ends(i) - begins(i), F.lit(0)))))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its remaining text and the number of lines removed."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
