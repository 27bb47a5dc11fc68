import math
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.errors import InputError
from starmart.ml import features, metrics
from starmart.ml.calibration import Calibration
from starmart.ml.dataset import Holdout
from starmart.ml.features import LABEL_COLUMN, FEATURES_COLUMN, FeatureSpace
from starmart.ml.split import flag_lowest, with_test_flag
from starmart.schema import DOUBLE, INT, TEXT, Table
from tests.building import NAN, column, make_df, make_lines_df
from tests.comparing import assert_rows_equal

SCORED = Table.of("scored", margin=DOUBLE, is_profit=INT)


def make_keyed_lines_df(spark, *overrides):
    return make_lines_df(spark, *overrides).withColumn(
        "row_id", F.col("line_id").cast("string")
    )


def make_numbered_df(spark, n_rows):
    return spark.range(n_rows).select(
        "id", F.concat(F.lit("ROW_"), "id").alias("row_id")
    )


def test_zero_profit_is_labelled_positive_and_nan_profit_negative(spark):
    lines_df = make_keyed_lines_df(
        spark,
        {"profit": 0.0, "region": ""},
        {"profit": NAN},
        {"sales": NAN},
        {"region": None},
    )
    assert column(features.model_rows(lines_df), LABEL_COLUMN, "row_id") == [1, 0]


def test_feature_space_fits_categories_on_all_rows_and_scaling_on_training_rows(
    spark, folder
):
    lines_df = make_keyed_lines_df(
        spark,
        {"sales": 1.0, "region": "b"},
        {"sales": 5.0, "region": ""},
        {"region": "Z"},
    )
    feature_space = FeatureSpace.fit(lines_df, is_training=F.col("line_id") < 30)
    assert [
        (f.name, f.mean, f.scale)
        for f in feature_space.table.orderBy("position").collect()
    ] == [
        ("discount", 0, 1),
        ("quantity", 1, 1),
        ("sales", 3, 2),
        ("category_Hats", 1, 1),
        ("sub_category_Caps", 1, 1),
        ("ship_mode_Post", 1, 1),
        ("region_", 0.5, 0.5),
        ("region_Z", 0, 1),
        ("region_b", 0.5, 0.5),
    ]
    feature_space.save(folder)
    loaded = FeatureSpace.load(spark, folder)
    assert_rows_equal(loaded.table, feature_space.table.collect())
    assert replace(loaded, table=None) == replace(feature_space, table=None)

    unseen_categories = {"region": "B", "category": "Hats "}
    encoded_df = feature_space.with_vector(
        make_keyed_lines_df(spark, {"region": ""}, unseen_categories)
    )
    vectors = column(encoded_df, FEATURES_COLUMN, "line_id")
    assert [
        np.bincount(indices, values, size).tolist() for size, indices, values in vectors
    ] == [
        [0, 1, 100, 1, 1, 1, 1, 0, 0],
        [0, 1, 100, 0, 1, 1, 0, 0, 0],
    ]


def test_holdout_raises_on_too_few_rows(spark):
    with pytest.raises(InputError, match="at least two lines"):
        Holdout.of(make_keyed_lines_df(spark, {}))


def test_vocabulary_includes_numeric_features_for_empty_input(spark):
    vocabulary_df = features.build_vocabulary(make_keyed_lines_df(spark))
    assert_rows_equal(
        vocabulary_df, [(0, "discount", 0), (1, "quantity", 0), (2, "sales", 0)]
    )


@pytest.mark.parametrize(
    ("labels", "weights"), [([0, 1, 1], [1.5, 0.75, 0.75]), ([1, 1], [1, 1])]
)
def test_class_weights_balance_observed_labels(spark, labels, weights):
    df = make_df(spark, SCORED, ((0.0, label) for label in labels))
    assert column(features.with_balanced_weight(df), "weight", LABEL_COLUMN) == weights


@pytest.mark.parametrize("n", [0, 1, 5, 6, 15])
def test_holdout_size_is_one_fifth_rounded_up(spark, n):
    assert sum(
        column(with_test_flag(make_numbered_df(spark, n)), "is_test")
    ) == math.ceil(n / 5)


def test_split_is_uniform_and_depends_only_on_seed_and_row_ids(spark):
    df = make_numbered_df(spark, 20_001)
    flags = column(with_test_flag(df), "is_test", "id")
    assert sum(flags) == 4001
    assert all(0.16 < np.mean(chunk) < 0.24 for chunk in np.array_split(flags, 10))
    assert column(with_test_flag(df.repartition(3)), "is_test", "id") == flags
    assert column(with_test_flag(df, seed=7), "is_test", "id") != flags


def test_ties_at_split_boundary_are_broken_by_row_id(spark):
    df = make_numbered_df(spark, 10).withColumn(
        "draw", (F.col("id") < 9).cast("double")
    )
    assert column(
        flag_lowest(df, "draw", Fraction(3, 10), "low").filter("low"), "id"
    ) == [0, 1, 9]


def test_metrics_are_zero_for_class_or_model_without_predictions(spark):
    table = Table.of("predictions", model=TEXT, is_profit=INT, prediction=INT)
    predictions_df = make_df(spark, table, [("eager", 1, 1)] * 3 + [("eager", 0, 1)])
    counts_df = metrics.compute_confusion_matrix(predictions_df, ["eager", "idle"])
    assert column(metrics.confusion_matrix(counts_df), "n") == [0] * 6 + [1, 3]
    assert_rows_equal(
        metrics.classification_report(counts_df),
        [
            ("eager", "0", 0.0, 0.0, 0.0, 1, 0.75),
            ("eager", "1", 0.75, 1.0, 6 / 7, 3, 0.75),
            ("eager", "macro avg", 0.375, 0.5, 3 / 7, 4, 0.75),
            ("eager", "weighted avg", 0.5625, 0.75, 9 / 14, 4, 0.75),
            *(
                ("idle", e, 0.0, 0.0, 0.0, 0, 0.0)
                for e in ("0", "1", "macro avg", "weighted avg")
            ),
        ],
    )


@pytest.mark.parametrize("noise", [0.0, 2.0])
def test_calibration_converges_even_for_separable_classes(spark, noise):
    rng = np.random.default_rng(5)
    margins = np.append(rng.normal(size=300).round(1), 5000.0)
    labels = (margins + noise * rng.normal(size=301) > -0.5).astype(int)
    fit = Calibration(make_df(spark, SCORED, zip(margins, labels))).summary().first()
    assert (fit.n_profit, fit.n_loss) == (labels.sum(), 301 - labels.sum())
    targets = np.where(
        labels, (fit.n_profit + 1) / (fit.n_profit + 2), 1 / (fit.n_loss + 2)
    )
    log_odds = fit.slope * margins + fit.intercept
    residuals = 1 / (1 + np.exp(-log_odds)) - targets
    assert [residuals.mean(), (residuals * margins).mean()] == pytest.approx(
        [0, 0], abs=1e-8
    )
    assert fit.log_loss == pytest.approx(
        np.mean(np.logaddexp(0, log_odds) - targets * log_odds)
    )


def test_calibration_requires_two_distinct_margins_and_clamps_negative_slope(spark):
    single_margin_calibration = Calibration(
        make_df(spark, SCORED, [(1.0, 1), (1.0, 0)])
    )
    assert_rows_equal(single_margin_calibration.summary(), [(1, 1, None, None, None)])
    assert (
        Calibration(make_df(spark, SCORED, [(-1.0, 1), (1.0, 0)])).rising().slope == 0
    )
