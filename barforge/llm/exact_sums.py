"""Whole-number totals that tasks add up before anything is shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals(frame: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], shape: tuple[int, ...]) -> np.ndarray:
    """The sum, over all batches of ``frame``, of what ``add(batch, sums)`` adds to ``sums``.

    ``shape`` is that of the 64-bit ``sums`` and doesn't grow with the data: every task
    keeps one such array and passes on its cells that aren't zero.
    """
    size = int(np.prod(shape))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            add(batch, sums)
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], names=["cell", "total"])

    found = frame.mapInArrow(work, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(size, np.int64)
    result[found.column("cell").to_numpy()] = found.column("total").to_numpy()
    return result.reshape(shape)
