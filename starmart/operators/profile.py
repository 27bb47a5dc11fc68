"""Raw data profiling: shape, missing values, duplicates, summary statistics and outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from starmart.operators.quantiles import exact_quantiles
from starmart.operators.shaping import aggregate_rows, collect_to_local_df, struct_array
from starmart.schema import MEASURES, TEXT

PREVIEW_LINES = 5
QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5
# 2**14 registers give distinct counts with a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14
# Approximate quartiles have a relative rank error of at most 1 / 2000.
QUANTILE_SKETCH_ACCURACY = 2000


def preview(lines: DataFrame, n: int = PREVIEW_LINES) -> DataFrame:
    """Return the first ``n`` lines in file order."""
    return lines.orderBy("line_id").limit(n)


def compute_profile_counts(df: DataFrame) -> DataFrame:
    """Compute one row of counts for both ``shape`` and ``completeness`` in a single pass."""
    row_counts = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return row_counts.agg(
        F.count("*").alias("n_distinct"),
        *_non_null_count_exprs(df.columns, F.col("_copies")),
    )


def shape(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Count rows, columns and exact duplicate rows, excluding first occurrences from the latter.

    Pass the result of ``compute_profile_counts`` as ``counts`` to avoid recomputing it.
    """
    if counts is None:
        counts = compute_profile_counts(df)
    return counts.select(
        "n_rows",
        F.lit(len(df.columns)).alias("n_columns"),
        (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicates"),
    )


def duplicate_groups(lines: DataFrame) -> DataFrame:
    """Return one row per group of lines that are identical except for ``line_id``."""
    groups = lines.groupBy(*lines.drop("line_id").columns).agg(
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count("*").alias("n_copies"),
    )
    return groups.filter(F.col("n_copies") > 1).select(
        "first_line_id", "last_line_id", "n_copies", "order_id", "product_id"
    )


def completeness(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Return each column's data type, non-null count and null count.

    Pass the result of ``compute_profile_counts`` as ``counts`` to avoid recomputing it.
    """
    if counts is None:
        counts = df.agg(*_non_null_count_exprs(df.columns, F.lit(1)))
    rows = (
        {
            "column_name": name,
            "dtype": dtype,
            "non_null": F.col(f"filled_{i}"),
            "n_missing": F.col("n_rows") - F.col(f"filled_{i}"),
        }
        for i, (name, dtype) in enumerate(df.dtypes)
    )
    return counts.select(F.inline(struct_array(rows)))


def cardinalities(df: DataFrame) -> DataFrame:
    """Compute the exact distinct count of each string column."""
    columns = _text_columns(df)
    values = df.unpivot([], columns, "name", "value").dropna().distinct()
    rows = (
        {"column_name": c, "n_distinct": F.count_if(F.col("name") == c)}
        for c in columns
    )
    return aggregate_rows(values, rows)


def estimated_cardinalities(df: DataFrame) -> DataFrame:
    """Estimate each string column's distinct count with HyperLogLog, without shuffling values."""

    def estimate_distinct(name: str) -> Column:
        # Hash first because the sketch skips empty strings, which count as values here.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_REGISTER_BITS))

    rows = (
        {
            "column_name": name,
            "non_null": F.count(name),
            "approx_distinct": estimate_distinct(name),
        }
        for name in _text_columns(df)
    )
    return aggregate_rows(df, rows)


def describe(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    return aggregate_rows(df, _summary_exprs(_quantile_columns(df, columns, QUARTILES)))


def outlier_counts(
    df: DataFrame,
    columns: Sequence[str] = MEASURES,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Count values more than ``iqr_multiplier`` interquartile ranges beyond the exact quartiles."""
    return aggregate_rows(
        df,
        _outlier_count_exprs(
            _quantile_columns(df, columns, (0.25, 0.75)), iqr_multiplier
        ),
    )


def spread_and_outliers(
    df: DataFrame, columns: Sequence[str] = MEASURES
) -> dict[str, DataFrame]:
    """Return ``describe`` and ``outlier_counts`` by name, from one quartile search and one pass."""
    quartiles = _quantile_columns(df, columns, QUARTILES)
    summaries = _summary_exprs(quartiles)
    counts = _outlier_count_exprs(quartiles, IQR_MULTIPLIER)
    rows = (summary | count for summary, count in zip(summaries, counts))
    stats = collect_to_local_df(aggregate_rows(df, rows))
    return {
        "numeric_summary": stats.select(*summaries[0].keys()),
        "outlier_counts": stats.select(*counts[0].keys()),
    }


def estimated_outlier_counts(
    df: DataFrame,
    columns: Sequence[str] = MEASURES,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Like ``outlier_counts``, but with single-pass approximate quartiles. Counting is exact."""
    quartile_exprs = (
        F.percentile_approx(name, QUARTILES, QUANTILE_SKETCH_ACCURACY)
        for name in columns
    )
    rows = []
    for name, estimates in zip(columns, df.agg(*quartile_exprs).first()):
        q1, median, q3 = _double_literals(estimates or [None] * len(QUARTILES))
        summary = {
            "column_name": name,
            "n": F.count(name),
            "q1": q1,
            "median": median,
            "q3": q3,
        }
        rows.append(summary | _count_outliers(name, q1, q3, iqr_multiplier))
    return aggregate_rows(df, rows)


def find_outliers(
    lines: DataFrame,
    columns: Sequence[str] = MEASURES,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per line and measure outside the IQR bounds used by ``outlier_counts``."""
    entries = []
    for name, (q1, q3) in _quantile_columns(lines, columns, (0.25, 0.75)).items():
        value = F.col(name).cast("double")
        lower, upper = _iqr_bounds(q1, q3, iqr_multiplier)
        side = F.when(value < lower, "low").when(value > upper, "high")
        entries.append({"column_name": name, "value": value, "side": side})
    flagged = lines.select(
        "line_id", F.inline(struct_array(entries)), "order_id", "product_id"
    )
    return flagged.filter(F.col("side").isNotNull())


def profile_table(df: DataFrame) -> dict[str, DataFrame]:
    """Return all profiles that apply to an arbitrary table's column types, keyed by name."""
    profiles = {"shape": shape(df), "completeness": completeness(df)}
    if _text_columns(df):
        profiles["cardinalities"] = cardinalities(df)
    if numeric_cols := [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]:
        profiles |= spread_and_outliers(df, numeric_cols)
    return profiles


def _non_null_count_exprs(columns: Sequence[str], weight: Column) -> list[Column]:
    """Build row count and per-column non-null count expressions, weighting rows by ``weight``."""
    non_null_weights = {
        f"filled_{i}": F.when(F.isnotnull(name), weight)
        for i, name in enumerate(columns)
    }
    return [
        F.zeroifnull(F.sum(n)).alias(name)
        for name, n in {"n_rows": weight, **non_null_weights}.items()
    ]


def _summary_exprs(quartiles: dict[str, list[Column]]) -> list[dict[str, object]]:
    def summarize_column(name: str) -> dict[str, object]:
        value = F.col(name).cast("double")
        return {
            "column_name": name,
            "n": F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min": F.min(value),
            **dict(zip(("q1", "median", "q3"), quartiles[name])),
            "max": F.max(value),
        }

    return [summarize_column(name) for name in quartiles]


def _outlier_count_exprs(
    quartiles: dict[str, list[Column]], iqr_multiplier: float
) -> list[dict[str, object]]:
    return [
        {
            "column_name": name,
            "q1": q1,
            "q3": q3,
            **_count_outliers(name, q1, q3, iqr_multiplier),
        }
        for name, (q1, *_, q3) in quartiles.items()
    ]


def _text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if field.dataType == TEXT]


def _double_literals(values: Sequence[float | None]) -> list[Column]:
    return [F.lit(value).cast("double") for value in values]


def _quantile_columns(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[Column]]:
    quantiles = exact_quantiles(df, columns, probabilities)
    return {name: _double_literals(values) for name, values in quantiles.items()}


def _iqr_bounds(q1: Column, q3: Column, iqr_multiplier: float) -> tuple[Column, Column]:
    scaled_iqr = (q3 - q1) * iqr_multiplier
    return q1 - scaled_iqr, q3 + scaled_iqr


def _count_outliers(
    name: str, q1: Column, q3: Column, iqr_multiplier: float
) -> dict[str, Column]:
    lower, upper = _iqr_bounds(q1, q3, iqr_multiplier)
    is_outlier = (F.col(name) < lower) | (F.col(name) > upper)
    return {"lower": lower, "upper": upper, "n_outliers": F.count_if(is_outlier)}
