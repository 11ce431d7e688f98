"""Fold the rows of each group one after the other with a function of the caller's.

Groups are dealt to tasks by key and sorted there; the value so far is carried
from batch to batch, so no group is held whole. A fold whose step is not
associative has to see a group's rows in one place; sums, extremes and other
associative steps are better served by ``running``, which splits busy groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import Row, StructType

from tidemark.session import ship_package

ROWS_PER_BATCH = 10_000


def ordered_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], seed, step: Callable, result: str,
                 every_row: bool = False) -> DataFrame:
    """Fold with ``value = step(value so far, row)``, starting from ``seed``.

    Returns the keys, ``row_count`` and ``result`` (of SQL type ``result``) per
    group; with ``every_row`` the same after every row, with the order columns.
    ``order`` should tell all rows of a group apart. Null keys are a group; an
    empty table gives no rows. For a struct result the step returns a tuple.
    """
    ship_package(df.sparkSession)
    kept = [*keys, *order] if every_row else [*keys]
    wanted = StructType([*(df.schema[c] for c in kept), *StructType.fromDDL(f"row_count long, result {result}").fields])
    schema = to_arrow_schema(wanted)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) if rows else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([_array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, value, count, out = None, seed, 0, []
        for batch in batches:
            make = Row(*batch.schema.names)
            for cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                row = make(*cells)
                key = cells[:len(keys)]
                if key != group:
                    if group is not None and not every_row:
                        out.append((*group, count, value))
                    group, value, count = key, seed, 0
                value, count = step(value, row), count + 1
                if every_row:
                    out.append((*cells[:len(kept)], count, value))
                if len(out) >= ROWS_PER_BATCH:
                    yield packed(out)
                    out = []
        if group is not None and not every_row:
            out.append((*group, count, value))
        yield packed(out)

    first = [*keys, *order]
    rows = df.select(*first, *[c for c in df.columns if c not in first])
    return rows.repartition(*keys).sortWithinPartitions(*[F.col(c) for c in first]).mapInArrow(run, wanted)


def _array(values, kind: pa.DataType) -> pa.Array:
    if pa.types.is_struct(kind):
        values = [None if v is None else dict(zip((f.name for f in kind), v, strict=True)) for v in values]
    return pa.array(values, type=kind)
