"""Additive aggregates (sums and counts) of order lines.

Averages are kept as a sum and a count until the final step. That lets a report aggregate the lines
once, at a fine grain, and then roll up, filter or extend the totals without rescanning the lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import is_loss, line_margin
from starmart.operators.shaping import named

TOTALS = (
    "n_lines",
    "loss_lines",
    "total_sales",
    "total_quantity",
    "total_profit",
    "total_loss",
    "n_profits",
    "margin_sum",
    "n_margins",
)


def total_exprs() -> list[Column]:
    """Return the aggregate expressions that compute ``TOTALS`` from lines."""
    margin, has_loss = line_margin(), is_loss()
    return named(
        {
            "n_lines": F.count("*"),
            "loss_lines": F.count_if(has_loss),
            "total_sales": F.sum("sales"),
            "total_quantity": F.sum("quantity"),
            "total_profit": F.sum("profit"),
            "total_loss": F.sum(F.when(has_loss, F.col("profit"))),
            "n_profits": F.count("profit"),
            "margin_sum": F.sum(margin),
            "n_margins": F.count(margin),
        }
    )


def summarize(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the lines into totals per group. Spark prunes any that are unused downstream."""
    return lines.groupBy(*keys).agg(*total_exprs())


def combine(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll totals up to a coarser grain."""
    return totals.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in TOTALS))


def avg_profit() -> Column:
    return F.try_divide("total_profit", "n_profits").alias("avg_profit")


def avg_profit_margin() -> Column:
    """Return the average line-level margin, which differs from the sales-weighted margin."""
    return F.try_divide("margin_sum", "n_margins").alias("avg_profit_margin")
