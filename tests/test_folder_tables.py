"""Streams over tables that are stored as a folder of part files."""

from tidemark.plans import inputs
from tidemark.sources.tables import read_table


def test_bounded_stream_reads_every_part_file(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "text_lines").repartition(3).write.parquet(str(tmp_path / "text_lines.parquet"))
    streamed = inputs.directory_read_once(spark, str(tmp_path))
    batch = inputs.text_file_read(spark, str(tmp_path))
    assert streamed.count() > 0
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()
