"""Text files as line records: (file_path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_file_lines(files: DataFrame, text: str = "value", path: str = "file_path") -> DataFrame:
    """Whole-file text to one row per line, numbered from 1.

    Lines end at ``\\n`` only, so a trailing carriage return stays part of its
    line. A final newline does not start an extra empty line.
    """
    body = F.col(text)
    trimmed = F.when(body.endswith("\n"), F.expr(f"substring({text}, 1, length({text}) - 1)")).otherwise(body)
    return files.select(path, F.posexplode(F.split(trimmed, "\n", -1)).alias("_pos", "line")).select(
        path, (F.col("_pos") + 1).cast("int").alias("line_no"), "line")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` read as UTF-8 text, one row per line."""
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return split_file_lines(files.withColumn("file_path", F.input_file_name()))
