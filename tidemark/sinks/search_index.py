"""Bulk indexing of documents with flush limits, retries and a dead-letter output."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tidemark.operators.delivery import MALFORMED_ERRORS, MALFORMED_STATUS, REJECTED_ERRORS, REJECTED_STATUS

MAX_ACTIONS = 100
MAX_BYTES = 10 * 1024 * 1024
FLUSH_INTERVAL_S = 0.1
MAX_RETRIES = 8
BACKOFF_S = 1.0


class IndexFailure(RuntimeError):
    """A write failed in a way that must stop the job."""


def _names(error: str | None, parts: tuple[str, ...]) -> bool:
    return any(p in (error or "").lower() for p in parts)


def bulk_index(df: DataFrame, client_factory: Callable[[], object], index: str, id_col: str,
               max_actions: int = MAX_ACTIONS, max_bytes: int = MAX_BYTES,
               flush_interval_s: float = FLUSH_INTERVAL_S, max_retries: int = MAX_RETRIES,
               backoff_s: float = BACKOFF_S, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Index every row as a JSON document; returns one outcome row per document.

    ``id_col`` is the document's id in the index and not part of its body. A
    task that runs again, or a second action on the result, writes the same
    ids, so the index still holds each document once.

    Documents are sent in bulk requests flushed at ``max_actions`` documents,
    ``max_bytes`` of payload or ``flush_interval_s`` since the first buffered
    document, and at the end of each Arrow batch. ``client.bulk(index, docs)``
    gets (id, document) pairs and returns one (status, error_type) for each.
    Rejected documents are resent, ``backoff_s`` apart, up to ``max_retries`` times; malformed ones are marked ``dead_letter``; any
    other failure raises ``IndexFailure`` and fails the task.
    The result has the document columns plus ``outcome`` (``indexed``,
    ``dead_letter`` or ``rejected``) and ``attempts``.
    """
    columns = df.columns
    id_at = columns.index(id_col)
    encode = json.JSONEncoder(ensure_ascii=False, default=str).encode

    def send(client, docs: list[tuple[str, dict]]) -> list[tuple[str, int]]:
        outcomes: list[tuple[str, int] | None] = [None] * len(docs)
        pending = list(range(len(docs)))
        attempt = 0
        while pending:
            attempt += 1
            replies = client.bulk(index, [docs[i] for i in pending])
            retry = []
            for i, (status, error) in zip(pending, replies):
                if 200 <= status < 300:
                    outcomes[i] = ("indexed", attempt)
                elif status == REJECTED_STATUS or _names(error, REJECTED_ERRORS):
                    if attempt <= max_retries:
                        retry.append(i)
                    else:
                        outcomes[i] = ("rejected", attempt)
                elif status == MALFORMED_STATUS or _names(error, MALFORMED_ERRORS):
                    outcomes[i] = ("dead_letter", attempt)
                else:
                    raise IndexFailure(f"index {index}: status {status}: {error}")
            pending = retry
            if pending:
                sleep(backoff_s)
        return outcomes

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        try:
            for batch in batches:
                outcomes: list[tuple[str, int]] = []
                buffer: list[tuple[str, dict]] = []
                size, started = 0, time.monotonic()
                for values in batch.itertuples(index=False, name=None):
                    doc = dict(zip(columns, values))
                    size += len(encode(doc).encode("utf-8"))
                    del doc[id_col]
                    started = started if buffer else time.monotonic()
                    buffer.append((str(values[id_at]), doc))
                    if (len(buffer) >= max_actions or size >= max_bytes
                            or time.monotonic() - started >= flush_interval_s):
                        outcomes += send(client, buffer)
                        buffer, size = [], 0
                if buffer:
                    outcomes += send(client, buffer)
                yield batch.assign(outcome=[o[0] for o in outcomes],
                                   attempts=pd.Series([o[1] for o in outcomes], index=batch.index, dtype="int32"))
        finally:
            close = getattr(client, "close", None)
            if close:
                close()

    from tidemark.session import ship_package
    ship_package(df.sparkSession)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInPandas(per_task, schema + ", outcome string, attempts int")
