"""Apply Python functions to size-bounded Arrow batches without splitting individual texts."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import text_or_empty
from starmart.runtime import ship_package

SLICE_BYTES = 6 << 20

Batches = Iterator[pa.RecordBatch]


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of similar byte size. A slice exceeds ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    total_bytes = int(sizes.sum())
    split_points = np.linspace(
        0, total_bytes, total_bytes // max_bytes + 1, endpoint=False
    )
    bounds = np.unique([*np.searchsorted(offsets, split_points), len(texts)])
    return (slice(*span) for span in pairwise(bounds.tolist()))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, passing nulls as empty strings."""
    ship_package(spark)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, data_type)(text_or_empty())
