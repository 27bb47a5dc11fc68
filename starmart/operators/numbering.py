"""Consecutive row numbers without shuffling all rows to a single partition.

Rows are materialized once with a local id within their chunk: a sorted partition or an input file
split. A cumulative sum of the chunk sizes gives the offsets that convert local ids to global row
numbers. Because the rows are materialized first, a task retry cannot renumber them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.runtime import materialize


def with_position(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position", start: int = 1
) -> DataFrame:
    """Number the rows from ``start`` in the order of ``order_by``, which must not have ties."""
    materialized = _materialize_local_ids(
        df.orderBy(*order_by).withColumn("_run", F.spark_partition_id())
    )
    if len(materialized.inputFiles()) <= 1:
        return materialized.withColumn(
            output_col, F.col("_metadata.row_index") + start
        ).drop("_run", "_local")
    return _apply_offsets(materialized, ["_run"], output_col, start)


def with_file_row_number(scan_df: DataFrame, output_col: str = "position") -> DataFrame:
    """Number a file scan's rows from 1 by file name, then record order, without shuffling them."""
    path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    materialized = _materialize_local_ids(
        scan_df.select("*", path.alias("_file"), block_start.alias("_offset"))
    )
    order_by = [decode_path(F.col("_file")), "_offset"]
    return _apply_offsets(
        materialized, ["_file", "_offset"], output_col, 1, order_by
    ).select(output_col, *scan_df.columns)


def decode_path(uri: Column) -> Column:
    """Decode percent escapes in a file path so they do not affect its sort order."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _materialize_local_ids(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("_local", F.monotonically_increasing_id()))


def _apply_offsets(
    df: DataFrame,
    chunk_keys: list[str],
    output_col: str,
    start: int,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Convert local ids to global row numbers by joining to a table of per-chunk offsets."""
    chunks = df.groupBy(*chunk_keys).agg(
        F.min("_local").alias("first"), F.count("*").alias("length")
    )
    preceding_rows = F.sum("length").over(
        Window.orderBy(*(order_by or chunk_keys))
    ) - F.col("length")
    offset = (preceding_rows + start - F.col("first")).alias("_shift")
    offsets = materialize(chunks.coalesce(1).select(*chunk_keys, offset)).coalesce(1)
    # An outer join on distinct keys lets Spark eliminate the join when row numbers are unused.
    joined = df.join(
        offsets.groupBy(*chunk_keys).agg(F.max("_shift").alias("_shift")),
        chunk_keys,
        "left",
    )
    return joined.withColumn(output_col, F.col("_local") + F.col("_shift")).drop(
        *chunk_keys, "_local", "_shift"
    )
