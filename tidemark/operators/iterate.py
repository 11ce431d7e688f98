"""Feedback loops: apply a step to rows until they leave the loop.

Each round applies ``step`` to the rows still in the loop; rows for which
``done`` holds are emitted, the rest go round again. The step always runs at
least once (a do-while). Lineage is cut with reliable checkpoints every
``checkpoint_every`` rounds, so long loops neither grow the plan without
bound nor recompute from the start after a lost executor.

``iterate_values`` is the form for one number per row: the loop runs inside
each task, over arrays, so its length costs no stages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def iterate(df: DataFrame, step: Callable[[DataFrame], DataFrame], done: Callable[[], Column],
            max_rounds: int | None = None, checkpoint_every: int = 10) -> DataFrame:
    """Run the loop until it is empty.

    A row whose test is null leaves the loop as it is. With ``max_rounds``,
    rows that are still looping after so many rounds raise an error.
    """
    from tidemark.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    looping = df
    finished: list[DataFrame] = []
    leaves = F.coalesce(done(), F.lit(True))
    for i in count(1) if max_rounds is None else range(1, max_rounds + 1):
        stepped = step(looping)
        if i % checkpoint_every == 0:
            stepped = stepped.checkpoint(eager=True)
        finished.append(stepped.filter(leaves))
        looping = stepped.filter(~leaves)
        if i % checkpoint_every == 0 and looping.isEmpty():
            break
    else:
        if not looping.isEmpty():
            raise RuntimeError(f"rows still looping after {max_rounds} rounds")
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out


def iterate_values(df: DataFrame, column: str, step: Callable[[np.ndarray], np.ndarray],
                   again: Callable[[np.ndarray], np.ndarray], result: str = "result",
                   rounds: str = "rounds") -> DataFrame:
    """Feed each whole number back through ``step`` while ``again`` holds.

    Both take an array and work on each value by itself. The step is applied at
    least once. Equal values of a batch run once, and each round covers only
    the values still in the loop. Null gives null after 0 rounds.
    """
    from tidemark.session import ship_package
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            starts, owner = np.unique(batch[column].dropna().to_numpy(dtype=np.int64), return_inverse=True)
            ends, counts = starts.copy(), np.zeros(len(starts), dtype=np.int64)
            looping = np.arange(len(starts))
            values, turn = starts, 0
            while len(looping):
                values, turn = np.asarray(step(values)), turn + 1
                stays = np.asarray(again(values), dtype=bool)
                if not stays.all():
                    ends[looping[~stays]], counts[looping[~stays]] = values[~stays], turn
                    looping, values = looping[stays], values[stays]
            known = batch[column].notna().to_numpy()
            out, taken = pd.array([None] * len(batch), dtype="Int64"), np.zeros(len(batch), dtype=np.int64)
            out[known], taken[known] = ends[owner], counts[owner]
            yield batch.assign(**{result: out, rounds: taken})
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInPandas(run, f"{columns}, `{result}` long, `{rounds}` long")
