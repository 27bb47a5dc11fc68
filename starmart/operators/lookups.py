"""Lookup joins that salt skewed join keys.

Adaptive query execution detects skew from compressed partition sizes. Duplicate rows compress to
almost nothing, so it misses them regardless of their number. Hot keys are therefore detected by
counting all rows per hash bucket, and salted in proportion to their count. A bucket's count is an
upper bound for every key in it, so no hot key is missed.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.runtime import get_parallelism

BUCKETS_PER_TASK = 512
# Buckets larger than 1/4 of a task's share of rows are salted into splits of at most 1/32.
HOT_BUCKETS_PER_TASK = 4
SPLITS_PER_TASK = 32


class Lookups:
    """Skew-aware joins for DataFrames derived from ``source`` that retain its ``row_key`` column.

    ``row_key`` should be unique. Salts derive from it, so they are deterministic on task retry.
    """

    def __init__(self, source: DataFrame, row_key: str):
        self._source, self._row_key = source, row_key
        self._salts: dict[str, str | None] = {}

    def expecting(self, tables: Mapping[str, DataFrame]) -> "Lookups":
        """Precompute salt counts in one scan. ``tables`` maps each join key to its lookup table."""
        key_hashes = (
            key_hash_sql(lookup_df, [on])
            for on, lookup_df in tables.items()
            if not fits_broadcast(lookup_df)
        )
        self._count(key_hashes)
        return self

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        *on: str,
        how: str = "inner",
        null_safe: bool = False,
    ) -> DataFrame:
        """Run an inner, left or semi join, salting hot keys without changing the result.

        Broadcastable tables use a plain join; otherwise the keys of ``source`` are scanned eagerly.
        """
        join_fn = join_null_safe if null_safe else DataFrame.join
        if not (salt_sql := self.salts(lookup_df, *on)):
            return join_fn(df, lookup_df, list(on), how)
        n_salts = F.expr(salt_sql)
        salted = df.withColumn("_salt", F.pmod(F.hash(self._row_key), n_salts))
        replicated = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return join_fn(salted, replicated, [*on, "_salt"], how).drop("_salt")

    def salts(self, lookup_df: DataFrame, *on: str) -> str | None:
        """Return SQL for a join key's salt count, or None if a plain join should be used."""
        if self._source.isStreaming or fits_broadcast(lookup_df):
            return None
        key_hash = key_hash_sql(lookup_df, on)
        self._count([key_hash])
        return self._salts[key_hash]

    def _count(self, key_hashes: Iterable[str]) -> None:
        if uncached := [
            key_hash for key_hash in key_hashes if key_hash not in self._salts
        ]:
            self._salts.update(zip(uncached, salt_count_sql(self._source, uncached)))


def key_hash_sql(lookup_df: DataFrame, on: Sequence[str]) -> str:
    """Return SQL that hashes the join keys after casting them to their types in ``lookup_df``."""
    cast_exprs = (
        f"CAST(`{name}` AS {lookup_df.schema[name].dataType.simpleString()})"
        for name in on
    )
    return f"xxhash64({', '.join(cast_exprs)})"


def salt_count_sql(df: DataFrame, key_hashes: Sequence[str]) -> list[str | None]:
    """Return SQL for each join key's per-value salt count, or None for keys without skew."""
    n_tasks = get_parallelism(df.sparkSession)
    n_rows = df.count()
    bucket_exprs = [
        f"pmod({key_hash}, {n_tasks * BUCKETS_PER_TASK})" for key_hash in key_hashes
    ]
    counts = (
        df.select(
            F.posexplode(F.array(*map(F.expr, bucket_exprs))).alias("key", "bucket")
        )
        .groupBy("key", "bucket")
        .count()
    )
    hot_buckets = [defaultdict(list) for _ in bucket_exprs]
    hot_counts = counts.filter(
        F.col("count") > max(1, n_rows // (n_tasks * HOT_BUCKETS_PER_TASK))
    )
    for key_index, bucket, count in sorted(hot_counts.collect()):
        n_splits = count * n_tasks * SPLITS_PER_TASK // n_rows
        hot_buckets[key_index][1 << n_splits.bit_length()].append(str(bucket))
    return [
        _salt_case_sql(expr, buckets_by_salt_count)
        for expr, buckets_by_salt_count in zip(bucket_exprs, hot_buckets)
    ]


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe equi-join, keeping the left side's join columns."""
    right_keys = {name: f"_right_{name}" for name in on}
    condition = reduce(
        and_, (F.col(name).eqNullSafe(F.col(right_keys[name])) for name in on)
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _salt_case_sql(
    bucket_expr: str, buckets_by_salt_count: Mapping[int, Sequence[str]]
) -> str | None:
    cases = (
        f"WHEN {bucket_expr} IN ({', '.join(buckets)}) THEN {n}"
        for n, buckets in buckets_by_salt_count.items()
    )
    return f"CASE {' '.join(cases)} ELSE 1 END" if buckets_by_salt_count else None
