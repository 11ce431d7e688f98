"""Appends to a column store that has no transactions but drops inserts it has seen."""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 100_000


def block_writer(client_factory: Callable[[], object], table: str, stream: str, id_col: str, block_rows: int = BLOCK_ROWS):
    """A ``foreachBatch`` function that writes each row once, however often a batch or a task is replayed.

    A batch is cut into blocks by the hash of ``id_col``, which must be unique.
    A replayed batch gives the same blocks, so every insert is sent again under
    the same token. The client has ``insert(table, columns, rows, token)``,
    which adds all rows or none and hands the token to the server; for
    ClickHouse that is the setting ``insert_deduplication_token``, on a table
    that remembers more inserts than a batch has blocks. ``close()`` is optional.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        columns = batch.columns
        blocks = -(-batch.count() // block_rows)
        if not blocks:
            return

        def per_partition(rows):
            client = client_factory()
            try:
                for block, same in groupby(rows, key=itemgetter(0)):
                    client.insert(table, columns, [tuple(row[1:]) for row in same], f"{stream}-{batch_id}-{block}of{blocks}")
            finally:
                if close := getattr(client, "close", None):
                    close()

        block = F.pmod(F.xxhash64(id_col), F.lit(blocks))
        # Some stores tell equal inserts apart by their order of rows, too.
        (batch.select(block.alias("_block"), "*").repartition("_block").sortWithinPartitions("_block", id_col)
         .foreachPartition(per_partition))
    return write
