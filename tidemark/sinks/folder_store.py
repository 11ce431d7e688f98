"""Stores kept as log files in a shared folder, for the writers of this package.

``FolderStore`` has the calls that the key-value, wide-column and index writers
make. Each task appends what it is given to a file of its own, with the time of
the write; the latest write of a value holds. A document is one entry with all its
fields, and is compared as one; only the result has a row for each field. The folder must be a file path that
the driver and all executors share. It serves to check what the
writers deliver, and to hand their output on where no server is at hand.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ENTRY = "store string, row_key string, field string, stored struct<text: string, document: map<string, string>>, at long"
_encode = json.JSONEncoder().encode


class FolderStore:
    """A client that writers open once per task."""

    def __init__(self, folder: str):
        self.file = open(f"{folder}/{uuid.uuid4().hex}.json", "w", encoding="utf-8")

    def _put(self, store: str, row_key: str, field: str, stored: dict) -> None:
        self.file.write(_encode({"store": store, "row_key": row_key, "field": field, "stored": stored,
                                 "at": time.time_ns()}) + "\n")

    def hset_many(self, hash_name: str, pairs: list[tuple]) -> None:
        for field, value in pairs:
            self._put("hash", hash_name, field, {"text": value})

    def put_many(self, table: str, cells: list[tuple]) -> None:
        for row_key, _family, qualifier, value in cells:
            self._put("wide_column", row_key, qualifier, {"text": value})

    def bulk(self, index: str, docs: list[tuple]) -> list[tuple]:
        for doc_id, document in docs:
            self._put("index", doc_id, "", {"document": document})
        return [(201, None)] * len(docs)

    def close(self) -> None:
        self.file.close()


def text_value(text: Column) -> Column:
    """A single value as ``read_store`` returns it."""
    return F.when(text.isNotNull(), F.struct(text.alias("text"), F.lit(None).cast("map<string,string>").alias("document")))


def document_value(fields: list[str]) -> Column:
    """A document of these columns as ``read_store`` returns it."""
    return F.struct(F.lit(None).cast("string").alias("text"),
                    F.create_map(*[x for c in fields for x in (F.lit(c), F.col(c))]).alias("document"))


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """``store, row_key, field, stored``: every value as last written.

    ``stored`` has a ``text``, or the ``document`` as a map; a document's ``field`` is empty.
    """
    return (spark.read.schema(_ENTRY).json(folder).groupBy("store", "row_key", "field")
            .agg(F.max_by("stored", "at").alias("stored")))


def compared(stored: DataFrame, given: DataFrame) -> DataFrame:
    """Each value that is stored or was given, and whether both are the same text.

    Both tables are as from ``read_store``; the result has a document's fields
    one by one. A value that isn't stored has ``stored`` null; neither it nor one
    that nobody gave is matched.
    """
    keys = ["store", "row_key", "field"]
    both = (stored.select(*keys, F.col("stored").alias("_stored"), F.lit(True).alias("_in"))
            .join(given.select(*keys, F.col("stored").alias("_given"), F.lit(True).alias("_out")), keys, "full"))
    here, there = F.col("_stored.document"), F.col("_given.document")
    is_document = here.isNotNull() | there.isNotNull()
    names = lambda document: F.coalesce(F.map_keys(document), F.array().cast("array<string>"))
    by_field = both.withColumn("_name", F.explode(F.when(is_document, F.array_union(names(here), names(there)))
                                                  .otherwise(F.array("field"))))
    text = lambda side: F.when(is_document, F.col(f"{side}.document")[F.col("_name")]).otherwise(F.col(f"{side}.text"))
    held = lambda side, single: F.when(is_document, F.map_contains_key(f"{side}.document", F.col("_name"))).otherwise(F.col(single))
    return by_field.select("store", "row_key", F.col("_name").alias("field"), text("_stored").alias("stored"), F.coalesce(
        held("_stored", "_in") & held("_given", "_out") & text("_stored").eqNullSafe(text("_given")), F.lit(False)).alias("matched"))
