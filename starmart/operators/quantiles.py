"""Exact quantiles for columns of any size, without a global sort.

Spark's exact ``percentile`` collects every distinct value in one task. Here each pass builds a
histogram with a bounded number of buckets and subdivides only those containing a target rank,
until each has a single distinct value. Monetary amounts take two passes; any double column takes
at most five. Only bucket counts are shuffled, so skewed values add no cost.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.shaping import constant_rows

INITIAL_BUCKETS_PER_DOUBLING = 256
BUCKETS_PER_SPLIT = 65_536
# Every positive double is greater than 2 to this power.
MIN_EXPONENT = -1075


class ValueRange(NamedTuple):
    """An inclusive range from ``low`` to ``high`` containing ``size`` of a column's values.

    ``below`` counts the values less than ``low``; ``total`` is the column's non-null count.
    """

    column: str
    low: float
    high: float
    below: int
    size: int
    total: int

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.size


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles by linear interpolation at position ``p * (n - 1)``.

    Nulls are ignored. A column with no values returns None for every probability.
    """
    ranges = find_bracketing_values(df, columns, probabilities)
    return {
        name: [
            _interpolate([r for r in ranges if r.column == name], p)
            for p in probabilities
        ]
        for name in columns
    }


def find_bracketing_values(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> list[ValueRange]:
    """Return single-value ranges covering the ranks on both sides of each ``p * (n - 1)``."""
    ranges = _find_quantile_buckets(_bucket_by_magnitude(df, columns), probabilities)
    while unresolved := [r for r in ranges if r.low < r.high]:
        resolved = [r for r in ranges if r.low == r.high]
        ranges = resolved + _find_quantile_buckets(
            _bucket_equal_width(df, unresolved), probabilities
        )
    return ranges


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    doubles = df.select(*(F.col(name).cast("double") for name in columns))
    return doubles.unpivot([], list(columns), "column", "value").dropna()


def _bucket_by_magnitude(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign values to log-scale buckets, which do not require knowing the column ranges."""
    log_magnitude = F.log2(F.abs("value")) - MIN_EXPONENT
    bucket = F.signum("value") * F.rint(log_magnitude * INITIAL_BUCKETS_PER_DOUBLING)
    null_total = F.lit(None).cast("long")
    return _unpivot_values(df, columns).withColumns(
        {"bucket": bucket, "below": F.lit(0), "total": null_total}
    )


def _bucket_equal_width(df: DataFrame, ranges: Sequence[ValueRange]) -> DataFrame:
    """Assign values in ``ranges`` to equal-width buckets. The few ranges are broadcast."""
    values = _unpivot_values(df, sorted({r.column for r in ranges}))
    ranges_df = constant_rows(df.sparkSession, (r._asdict() for r in ranges))
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    values_in_range = values.join(F.broadcast(ranges_df), "column").filter(
        value.between(low, high)
    )
    return values_in_range.withColumn(
        "bucket", F.rint((value - low) / (high - low) * BUCKETS_PER_SPLIT)
    )


def _find_quantile_buckets(
    bucketed: DataFrame, probabilities: Sequence[float]
) -> list[ValueRange]:
    """Find the buckets around the target ranks in one pass: up to three per column and quantile."""
    histogram = bucketed.groupBy(
        "column", F.col("below").alias("before"), "total", "bucket"
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    cumulative_window = Window.partitionBy("column", "before").orderBy("low")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "below": F.col("before")
            + F.sum("size").over(cumulative_window)
            - F.col("size"),
            "total": F.coalesce("total", F.sum("size").over(full_window)),
        }
    )
    lower_rank = F.col("below") - 1
    upper_rank = F.col("below") + F.col("size")
    is_candidate = reduce(
        or_,
        (
            ((F.col("total") - 1) * p).between(lower_rank, upper_rank)
            for p in probabilities
        ),
    )
    return sorted(
        ValueRange(*row)
        for row in ranked.filter(is_candidate).select(*ValueRange._fields).collect()
    )


def _interpolate(ranges: list[ValueRange], probability: float) -> float | None:
    if not ranges:
        return None
    position = probability * (ranges[0].total - 1)
    lower, upper = (
        next(r.low for r in ranges if r.holds(rank))
        for rank in (math.floor(position), math.ceil(position))
    )
    return lower if lower == upper else lower + (upper - lower) * (position % 1)
