"""Counts of value combinations across the columns of a table."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combination_counts(df: DataFrame, values: dict[str, list[str]], size: int = 3, rows: int = 1 << 17) -> DataFrame:
    """``items, n``: how many rows hold each combination of up to ``size`` values of different columns.

    ``values`` gives the values to tell apart in each string column; all others of a
    column count as one, and at most one of these is in a combination. The item for
    value ``i`` of column ``c`` (both from 0) is ``(i + 2) * len(values) + c``, that for all
    other values of the column ``len(values) + c``. Each task adds up ``rows`` rows at a
    time, so what is shuffled follows the number of combinations, not that of rows.
    """
    names = list(values)
    width = len(names)
    dims = [len(values[n]) + 2 for n in names]

    def encode(batch):
        columns = []
        for name, column in zip(names, batch.columns):
            at = pc.fill_null(pc.index_in(column, value_set=pa.array(values[name], column.type)), -1)
            codes = at.to_numpy(zero_copy_only=False).astype(np.int64) + 2
            codes[column.is_null().to_numpy(zero_copy_only=False)] = 0
            columns.append(codes)
        return np.stack(columns)

    def tally(codes):
        for k in range(1, size + 1):
            found, counts = [], []
            for at in combinations(range(width), k):
                shape = [dims[c] for c in at]
                cells = codes[at[0]]
                for c in at[1:]:
                    cells = cells * dims[c] + codes[c]
                if np.prod(shape, dtype=float) <= 4 * cells.size:
                    n = np.bincount(cells)
                    seen = np.flatnonzero(n)
                    n = n[seen]
                else:
                    seen, n = np.unique(cells, return_counts=True)
                parts = np.stack(np.unravel_index(seen, shape), axis=1)
                kept = (parts > 0).all(axis=1) & ((parts == 1).sum(axis=1) <= 1)
                found.append(parts[kept] * width + np.array(at))
                counts.append(n[kept])
            if found:
                items = np.concatenate(found)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, items.size + 1, k), pa.int32()), pa.array(items.ravel(), pa.int64()))
                yield pa.record_batch([lists, pa.array(np.concatenate(counts), pa.int64())], ["items", "n"])

    def count(batches):
        waiting, n = [], 0
        for batch in batches:
            if batch.num_rows:
                waiting.append(encode(batch))
                n += batch.num_rows
            if n >= rows:
                yield from tally(np.concatenate(waiting, axis=1))
                waiting, n = [], 0
        if waiting:
            yield from tally(np.concatenate(waiting, axis=1))

    return (df.select(*names).mapInArrow(count, "items array<bigint>, n bigint")
            .groupBy("items").agg(F.sum("n").alias("n")))
