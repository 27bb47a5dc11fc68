"""Business metrics derived from order line measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_margin() -> Column:
    """Return profit as a percentage of the line's sales if sales are positive, otherwise 0."""
    return F.when(F.col("sales") > 0, F.try_divide("profit", "sales") * 100).otherwise(
        0.0
    )


def is_loss() -> Column:
    """Check whether profit is negative. Zero or null profit does not count as a loss."""
    return F.col("profit") < 0


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return F.try_divide(numerator, denominator) * 100


def rounded_percentage(numerator: Column, denominator: Column) -> Column:
    """Return one count as a percentage of another, rounded half-even to two decimal places.

    Use decimal division because floating-point error can round a tie in the wrong direction.
    """
    ratio = F.try_divide(
        numerator.cast("decimal(16,0)"), denominator.cast("decimal(21,0)")
    )
    return (F.bround(ratio, 4) * 100).cast("double")
