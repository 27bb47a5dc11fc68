"""Totals and subtotals along the warehouse's drill-down hierarchies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import totals

HIERARCHIES = {
    "time": ("year", "quarter", "month"),
    "product": ("category", "sub_category"),
    "place": ("region", "state"),
    "ship": ("ship_mode",),
}


def sales_cube(
    lines: DataFrame, hierarchies: Mapping[str, Sequence[str]] = HIERARCHIES
) -> DataFrame:
    """Aggregate order lines at every combination of hierarchy levels.

    ``<hierarchy>_depth`` is the number of leading columns a row is grouped by. The rest are null,
    so the depth distinguishes a subtotal from a group whose key is null.

    Lines are aggregated once at the finest grain. Each hierarchy then rolls up the previous
    result, which processes far fewer rows than replicating each group for every combination.
    """
    depth_cols = {f"{name}_depth": levels for name, levels in hierarchies.items()}
    attributes = [level for levels in depth_cols.values() for level in levels]
    cube = totals.summarize(lines, attributes)
    for depth_col, levels in depth_cols.items():
        cube = _roll_up(cube, depth_col, levels)
    measures = (
        "n_lines",
        "loss_lines",
        "total_sales",
        "total_quantity",
        "total_profit",
    )
    return cube.select(*depth_cols, *attributes, *measures, totals.avg_profit_margin())


def _roll_up(cube: DataFrame, depth_col: str, levels: Sequence[str]) -> DataFrame:
    masked_levels = {
        level: F.when(F.col(depth_col) > i, F.col(level))
        for i, level in enumerate(levels)
    }
    exploded = cube.withColumn(
        depth_col, F.explode(F.sequence(F.lit(0), F.lit(len(levels))))
    )
    keys = [name for name in exploded.columns if name not in totals.TOTALS]
    return totals.combine(exploded.withColumns(masked_levels), keys)
