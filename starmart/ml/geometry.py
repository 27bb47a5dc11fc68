"""Distances between model rows, and distance bounds between a row and a bounding box.

Each row is represented as a point with its three standardized numeric features and, per categorical
column, a ``code`` (the level's index) and a ``cost`` (the squared norm of its standardized one-hot
indicator). The squared distance between two different levels is the sum of their costs, so
Euclidean distance can be computed without expanding the feature vector.

Query point columns are prefixed with ``q_``, and bounding box columns with ``lo_`` and ``hi_``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.ml.features import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, FeatureSpace
from starmart.operators.shaping import named

CODE_COLUMNS = tuple(f"{name}_code" for name in CATEGORICAL_COLUMNS)
COST_COLUMNS = tuple(f"{name}_cost" for name in CATEGORICAL_COLUMNS)
COORDINATE_COLUMNS = NUMERIC_COLUMNS + CODE_COLUMNS + COST_COLUMNS
SORT_KEY = ("product", "delivery", "curve")

# The Z-order curve quantizes each numeric feature into 2**20 steps over +/-32 standard deviations.
_Z_ORDER_STEPS = 2**20
_Z_ORDER_STDDEVS = 32


def coordinates(space: FeatureSpace) -> dict[str, Column]:
    """Return coordinate expressions for rows produced by ``FeatureSpace.with_levels``.

    Unseen levels get code 0, which no one-hot indicator uses, and zero cost.
    """
    point = {name: F.col(name).cast("double") for name in NUMERIC_COLUMNS}
    for name, (mean, scale) in space.numbers.items():
        point[name] = (point[name] - mean) / scale
    for name, code, cost in zip(CATEGORICAL_COLUMNS, CODE_COLUMNS, COST_COLUMNS):
        point[code] = F.coalesce(f"{name}_position", F.lit(0))
        point[cost] = F.coalesce(F.pow(f"{name}_scale", -2), F.lit(0.0))
    return {name: point[name] for name in COORDINATE_COLUMNS}


def as_points(df: DataFrame, space: FeatureSpace, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, the first of which must be a key, and the point coordinates."""
    input_df = df.select(*passthrough_cols, *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
    return space.with_levels(input_df).select(
        *passthrough_cols, *named(coordinates(space))
    )


def sort_key() -> dict[str, Column]:
    """Return a locality-preserving sort key: categorical codes first, then the Z-order value."""
    z_value = F.lit(0).cast("long")
    for name in NUMERIC_COLUMNS:
        step = (F.col(name) / _Z_ORDER_STDDEVS + 1) * (_Z_ORDER_STEPS / 2)
        clipped = F.least(F.greatest(step, F.lit(0)), F.lit(_Z_ORDER_STEPS - 1)).cast(
            "long"
        )
        # Interleave bits: parsing binary as octal leaves two bits per digit for the other features.
        z_value = z_value * 2 + F.conv(F.bin(clipped), 8, 10).cast("long")
    pairs = zip(CODE_COLUMNS[::2], CODE_COLUMNS[1::2])
    packed_codes = (
        F.shiftleft(F.col(high).cast("long"), 32) + F.col(low) for high, low in pairs
    )
    return dict(zip(SORT_KEY, [*packed_codes, z_value]))


def bounding_box_aggregates(*columns: str) -> list[Column]:
    """Return aggregate expressions that compute the bounding box of a group of points.

    A box that straddles two categories spans most codes of the other categorical columns but
    contains few of them, so each box also stores a bitset of its codes modulo 64.
    """
    lower_bounds = [F.min(name).alias(f"lo_{name}") for name in columns]
    bitsets = [
        F.bit_or(F.expr(f"shiftleft(1L, {code} % 64)")).alias(f"set_{code}")
        for code in CODE_COLUMNS
    ]
    return (
        lower_bounds + [F.max(name).alias(f"hi_{name}") for name in columns] + bitsets
    )


def distance() -> Column:
    deltas = (_query_col(name) - F.col(name) for name in NUMERIC_COLUMNS)
    level_terms = (
        (_query_col(code) == F.col(code), _query_col(cost) + F.col(cost))
        for code, cost in zip(CODE_COLUMNS, COST_COLUMNS)
    )
    return _euclidean_norm(deltas, level_terms)


def min_box_distance() -> Column:
    """Return a lower bound on the distance from the query to any point in the bounding box."""
    deltas = (
        F.greatest(
            _lower_bound(name) - _query_col(name),
            _query_col(name) - _upper_bound(name),
            F.lit(0.0),
        )
        for name in NUMERIC_COLUMNS
    )
    level_terms = (
        (_may_contain(code), _query_col(cost) + _lower_bound(cost))
        for code, cost in zip(CODE_COLUMNS, COST_COLUMNS)
    )
    return _euclidean_norm(deltas, level_terms)


def max_box_distance() -> Column:
    """Return an upper bound on the distance from the query to any point in the bounding box."""
    deltas = (
        F.greatest(
            _query_col(name) - _lower_bound(name), _upper_bound(name) - _query_col(name)
        )
        for name in NUMERIC_COLUMNS
    )
    level_terms = (
        (
            (_query_col(code) == _lower_bound(code))
            & (_query_col(code) == _upper_bound(code)),
            _query_col(cost) + _upper_bound(cost),
        )
        for code, cost in zip(CODE_COLUMNS, COST_COLUMNS)
    )
    return _euclidean_norm(deltas, level_terms)


def _may_contain(code: str) -> Column:
    in_bitset = F.bit_get(f"set_{code}", _query_col(code) % 64) == 1
    return in_bitset & _query_col(code).between(_lower_bound(code), _upper_bound(code))


def _euclidean_norm(
    deltas: Iterable[Column], level_terms: Iterable[tuple[Column, Column]]
) -> Column:
    squares = [delta * delta for delta in deltas]
    squares += [F.when(is_match, 0.0).otherwise(cost) for is_match, cost in level_terms]
    return F.sqrt(sum(squares[1:], squares[0]))


def _query_col(name: str) -> Column:
    return F.col(f"q_{name}")


def _lower_bound(name: str) -> Column:
    return F.col(f"lo_{name}")


def _upper_bound(name: str) -> Column:
    return F.col(f"hi_{name}")
