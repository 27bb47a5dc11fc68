"""Deterministic train/test split with exact row counts."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.quantiles import find_bracketing_values

SEED = 42
TEST_FRACTION = Fraction(1, 5)


def with_test_flag(
    df: DataFrame, fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for ``fraction`` of the rows, rounded up.

    Each ``row_id`` is hashed with the seed, and the rows with the lowest hashes are held out.
    Only the cutoff hash is computed, so the rows are neither sorted nor shuffled, and the split
    is independent of row order and partitioning.
    """
    # Keep 53 bits of the hash, which a double represents exactly.
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_id"), 11).cast(
        "double"
    )
    return flag_lowest(
        df.withColumn("_draw", row_hash), "_draw", fraction, "is_test"
    ).drop("_draw")


def flag_lowest(
    df: DataFrame, column: str, fraction: Fraction, flag_column: str
) -> DataFrame:
    """Flag the lowest ``fraction`` of rows by ``column``, rounded up; break ties by ``row_id``."""
    spans = find_bracketing_values(df, [column], [float(fraction)])
    target_count = math.ceil(fraction * spans[0].total) if spans else 0
    if not target_count:
        return df.withColumn(flag_column, F.lit(False))
    cutoff = next(span for span in spans if span.holds(target_count - 1))
    at_cutoff = F.col(column) == cutoff.low
    if target_count < cutoff.below + cutoff.size:
        selected_ties = (
            df.filter(at_cutoff).orderBy("row_id").limit(target_count - cutoff.below)
        )
        at_cutoff &= F.col("row_id") <= selected_ties.agg(F.max("row_id")).first()[0]
    return df.withColumn(flag_column, (F.col(column) < cutoff.low) | at_cutoff)
