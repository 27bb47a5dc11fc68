import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators import profile
from starmart.operators.quantiles import exact_quantiles
from starmart.schema import DOUBLE, Table
from tests.building import NAN, make_df, make_lines_df
from tests.comparing import assert_rows_equal

VALUES = Table.of("values", x=DOUBLE)
FRACTIONS = (0, 0.25, 0.5, 0.75, 1)


def make_values_df(spark, values):
    return make_df(spark, VALUES, ((value,) for value in values))


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(3)
    columns = {
        "wide": rng.standard_cauchy(6000),
        "one_third_equal": np.concatenate([np.full(2000, 0.1), rng.normal(size=4000)]),
        "last_bits": 1 + rng.integers(0, 2**24, 6000) ** 2 * 2.0**-62,
        "signed_zeros": rng.choice([-5e-324, -0.0, 0.0, 5e-324], 6000),
    }
    table = Table.of("samples", **dict.fromkeys(columns, DOUBLE))
    actual = exact_quantiles(
        make_df(spark, table, zip(*columns.values())), list(columns), FRACTIONS
    )
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, FRACTIONS), rel=1e-15, abs=0
        )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(values=st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_quantiles_match_numpy(spark, values):
    actual = exact_quantiles(make_values_df(spark, values), ["x"], FRACTIONS)
    assert actual["x"] == pytest.approx(np.quantile(values, FRACTIONS), rel=1e-12)


def test_infinite_values_rank_first_and_last(spark):
    df = make_values_df(spark, [math.inf, 1.0, -math.inf, 3.0, 2.0])
    assert exact_quantiles(df, ["x"], FRACTIONS) == {
        "x": [-math.inf, 1, 2, 3, math.inf]
    }


def test_summary_interpolates_and_skips_missing_values(spark):
    amounts = [1.0, 2.0, 3.0, 10.0, None, NAN]
    lines = make_lines_df(
        spark, *({"sales": amount, "profit": None} for amount in amounts)
    )
    assert_rows_equal(
        profile.describe(lines, ["sales", "profit"]),
        [
            ("sales", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0),
            ("profit", 0, *[None] * 7),
        ],
    )


def test_value_on_iqr_bound_is_not_an_outlier(spark):
    amounts = [-2.5, -2.0, 1.0, 2.0, 2.0, 2.0, 3.0, 6.0, 6.5]
    lines = make_lines_df(
        spark, *({"sales": amount, "profit": None} for amount in amounts)
    )
    assert_rows_equal(
        profile.outlier_counts(lines, ["sales", "profit"]),
        [("sales", 1.0, 3.0, -2.0, 6.0, 2), ("profit", None, None, None, None, 0)],
    )
    assert_rows_equal(
        profile.find_outliers(lines),
        [
            (10, "sales", -2.5, "low", "O1", "P1"),
            (90, "sales", 6.5, "high", "O1", "P1"),
        ],
    )


def test_estimated_quartiles_are_within_rank_error_tolerance(spark):
    values = np.random.default_rng(4).lognormal(size=60_000)
    actual = profile.estimated_outlier_counts(
        make_values_df(spark, values), ["x"]
    ).first()
    for estimate, fraction in zip(
        (actual.q1, actual.median, actual.q3), profile.QUARTILES
    ):
        assert np.mean(values <= estimate) == pytest.approx(fraction, abs=0.001)
    assert actual.n_outliers == np.sum(
        (values < actual.lower) | (values > actual.upper)
    )
    all_null_result = profile.estimated_outlier_counts(
        make_values_df(spark, [None]), ["x"]
    )
    assert_rows_equal(all_null_result, [("x", 0, *[None] * 5, 0)])


def test_estimated_cardinalities_count_blank_strings_and_are_within_tolerance(spark):
    df = spark.range(300_000).select(
        (F.col("id") % 200_000).cast("string").alias("many"),
        F.repeat(F.lit(" "), (F.col("id") % 3).cast("int")).alias("blank"),
        F.lit(None).cast("string").alias("none"),
    )
    high_cardinality, *others = profile.estimated_cardinalities(df).collect()
    assert high_cardinality.approx_distinct == pytest.approx(200_000, rel=0.05)
    assert others == [("blank", 300_000, 3), ("none", 0, 0)]


def test_duplicate_detection_normalizes_nan_and_signed_zero_but_not_date_formats(spark):
    lines = make_lines_df(
        spark,
        {"profit": None},
        {"profit": NAN},
        {"profit": None, "discount": -0.0},
        {"profit": None, "order_date": "03/04/2024"},
    )
    assert_rows_equal(profile.shape(lines.drop("line_id")), [(4, 15, 2)])
    assert_rows_equal(profile.duplicate_groups(lines), [(10, 30, 3, "O1", "P1")])


def test_profile_of_empty_input_has_one_row_per_column(spark):
    empty_df = make_lines_df(spark).select("city", "sales")
    assert_rows_equal(profile.shape(empty_df), [(0, 2, 0)])
    counts = [("city", "string", 0, 0), ("sales", "double", 0, 0)]
    assert_rows_equal(profile.completeness(empty_df), counts)
    assert_rows_equal(profile.cardinalities(empty_df), [("city", 0)])
