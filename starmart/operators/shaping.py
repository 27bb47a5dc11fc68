"""DataFrame helpers shared by several reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def named(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal in the mapping with its key."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def struct_array(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array with one struct per mapping, which ``F.inline`` can explode into rows."""
    return F.array(*(F.struct(*named(row)) for row in rows))


def constant_rows(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as report entries shown even when zero."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect a small, fixed-size result to the driver so several reports can reuse it."""
    return df.sparkSession.createDataFrame(df.toArrow()).coalesce(1)


def union_and_sum(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Union the DataFrames, allowing missing columns, and sum all non-key columns per group."""
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    measure_cols = (name for name in unioned.columns if name not in keys)
    return unioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )


def aggregate_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate over several grouping sets in one pass. ``grain`` names each row's grouping set."""
    columns = list(dict.fromkeys(name for keys in grains.values() for name in keys))

    def grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    labels = (
        F.when(F.grouping_id() == grouping_id(keys), grain)
        for grain, keys in grains.items()
    )
    grouped = df.groupingSets([list(keys) for keys in grains.values()], *columns)
    return grouped.agg(F.coalesce(*labels).alias("grain"), *aggregates)


def filter_by_grain(aggregated: DataFrame, grain: str) -> DataFrame:
    return aggregated.filter(F.col("grain") == grain)


def aggregate_rows(df: DataFrame, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Compute one row per mapping of aggregates in a single pass, even if ``df`` is empty."""
    return df.agg(struct_array(rows).alias("rows")).select(F.inline("rows"))


def ranking_order(measure: str, *tiebreakers: str) -> list[Column]:
    """Return a ranking's sort order: measure descending, tiebreakers ascending, all nulls last."""
    return [F.desc_nulls_last(measure), *ascending(*tiebreakers)]


def ascending(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(name) for name in columns]


def top_k_per_group(
    df: DataFrame, order_by: Sequence[Column], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number as ``position``.

    Spark limits each partition to ``k`` rows per group before the shuffle.
    """
    if not per:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def fingerprint(df: DataFrame) -> str:
    """Return a content hash of ``df`` that is independent of row order and partitioning."""
    row_hash = F.xxhash64(*df.columns, *(F.isnull(name) for name in df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
