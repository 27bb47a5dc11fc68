"""Tests for the four classifiers, trained once on the sample warehouse with a holdout set."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.ml import scoring
from starmart.ml.dataset import Holdout
from starmart.ml.features import INPUT_COLUMNS, LABEL_COLUMN, FeatureSpace, model_rows
from starmart.ml.models import CLASSIFIERS, FOREST, load_model
from starmart.ml.svm import KernelSvm
from starmart.ml.trees import RandomForest
from starmart.operators.views import line_view
from starmart.plans import modelling
from starmart.runtime import SHUFFLE_PARTITIONS, session_settings
from starmart.schema import ORDER_LINES, REQUESTS
from starmart.sources.parquet import read_star, read_table
from starmart.sources.store import TableStore
from starmart.streaming import jobs
from starmart.streaming.feed import FileStreamSource
from tests.building import NAN, column, make_df, make_lines_df, write_rows
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def lines(spark, larger_data_dir):
    return line_view(read_star(spark, larger_data_dir))


@pytest.fixture(scope="module")
def model_dir(lines, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("models"))
    modelling.train_and_evaluate(lines, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def evaluation(spark, model_dir):
    return (
        TableStore(spark, model_dir)
        .read(modelling.EVALUATION)
        .toPandas()
        .set_index("model")
    )


@pytest.fixture(scope="module")
def holdout(lines):
    return Holdout.of(lines)


@pytest.fixture(scope="module")
def loaded(spark, model_dir):
    return {name: load_model(spark, model_dir, name) for name in CLASSIFIERS}


@pytest.fixture(scope="module")
def rule_of_thumb(holdout):
    """Baseline predictions for the test set: profitable if the discount is at most 30%."""
    test_pdf = holdout.test.toPandas()
    return test_pdf.assign(prediction=(test_pdf.discount <= 0.3).astype(int))


def accuracy(predictions):
    return (predictions.prediction == predictions[LABEL_COLUMN]).mean()


def mean_recall(predictions):
    return np.mean(
        [accuracy(class_rows) for _, class_rows in predictions.groupby(LABEL_COLUMN)]
    )


def make_request(request_id, **overrides):
    categorical = {
        "category": "Knitwear",
        "sub_category": "Mittens",
        "ship_mode": "Ground",
    }
    numeric = {"discount": 0.0, "quantity": 2, "sales": 80.0}
    return (
        {"request_id": request_id, "region": "Uplands"}
        | categorical
        | numeric
        | overrides
    )


def test_models_share_split_and_are_competitive_with_baseline(
    evaluation, rule_of_thumb
):
    (n_train,), (n_test,) = set(evaluation.n_train), set(evaluation.n_test)
    assert n_test == len(rule_of_thumb) == math.ceil((n_train + n_test) / 5)
    assert evaluation.accuracy[FOREST] >= accuracy(rule_of_thumb) + 0.02
    assert evaluation.accuracy.min() >= accuracy(rule_of_thumb) - 0.02


def test_training_publishes_reports(spark, model_dir):
    store = TableStore(spark, model_dir)
    assert [store.read(name).count() for name in modelling.REPORTS] == [16, 16]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_loaded_model_reproduces_confusion_matrix(name, loaded, holdout, evaluation):
    predictions = loaded[name].predict(holdout.test).toPandas()
    counts = predictions.groupby([LABEL_COLUMN, "prediction"]).size().tolist()
    assert counts == evaluation.loc[name, ["tn", "fp", "fn", "tp"]].tolist()
    assert predictions.probability.between(0, 1).all()


def test_leaf_probability_equals_training_positive_rate(loaded, holdout):
    leaves = loaded["decision_tree"].predict(holdout.train).toPandas().groupby("leaf")
    assert 1 < len(leaves) <= 8
    for _, leaf_rows in leaves:
        assert leaf_rows.probability.to_numpy() == pytest.approx(
            leaf_rows[LABEL_COLUMN].mean()
        )


def test_svm_beats_baseline_recall_and_probability_is_monotonic_in_margin(
    loaded, holdout, rule_of_thumb
):
    scored = loaded["svm"].predict(holdout.test).toPandas().sort_values("margin")
    assert mean_recall(scored) >= mean_recall(rule_of_thumb) + 0.03
    assert ((scored.margin > 0) == (scored.prediction == 1)).all()
    assert scored.probability.is_monotonic_increasing
    assert scored.probability.mean() == pytest.approx(
        scored[LABEL_COLUMN].mean(), abs=0.02
    )


def test_svm_separates_concentric_circles(spark):
    angles = np.random.default_rng(6).uniform(0, 2 * np.pi, 400)
    points = (
        {"sales": r * math.cos(a), "discount": r * math.sin(a), "profit": 2.0 - r}
        for a, r in zip(angles, [1, 3] * 200)
    )
    df = model_rows(
        make_lines_df(spark, *points).withColumnRenamed("line_id", "row_id")
    )
    train_df = df.where("row_id <= 3000")
    test_df = df.where("row_id > 3000")
    model = KernelSvm.fit(train_df, FeatureSpace.fit(train_df), n_landmarks=40)
    assert accuracy(model.predict(test_df).toPandas()) == 1


def test_scoring_deduplicates_requests_and_stream_matches_batch(
    spark, model_dir, tmp_path
):
    early = [
        make_request(1),
        make_request(1),
        make_request(2, discount=0.8),
        make_request(3, sales=NAN),
    ]
    late = [
        make_request(1),
        make_request(4, region="Nowhere"),
        make_request(5),
        make_request(6, category=None),
    ]
    scored_df = modelling.score_requests(
        make_df(spark, REQUESTS, early + late), model_dir
    )
    results = {row.request_id: row[1:] for row in scored_df.collect()}
    assert [results[n][:3] for n in (1, 2, 4)] == [
        (True, 1, "PROFITABLE"),
        (True, 0, "LOSS"),
        (True, 1, "PROFITABLE"),
    ]
    assert all(50 <= results[n][3] <= 100 for n in (1, 2, 4))
    assert results[5] == results[1]
    assert results[3] == results[6] == (False, None, None, None)

    source = FileStreamSource(str(tmp_path / "feed"))
    output_dir = str(tmp_path / "out")
    for name, batch in (("early", early), ("late", late)):
        write_rows(tmp_path / "feed" / f"{name}.parquet", REQUESTS, batch)
        jobs.answer_requests(spark, source, model_dir, output_dir).awaitTermination()
    assert_rows_equal(
        read_table(spark, output_dir, scoring.PREDICTIONS), scored_df.collect()
    )


def test_high_discount_lowers_profit_probability(spark, loaded, larger_data_dir):
    requests = read_table(spark, larger_data_dir, REQUESTS)
    sweep_df = scoring.sweep_discounts(loaded[FOREST], requests)
    steps = (
        sweep_df.groupBy("discount_pct")
        .agg(F.avg("probability"), F.count("*"))
        .collect()
    )
    percents, means, counts = zip(*sorted(steps))
    assert percents == tuple(range(0, 95, 5))
    assert set(counts) == {scoring.filter_complete_requests(requests).count()}
    assert means[0] >= means[-1] + 0.3


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_low_discounts_are_predicted_profitable_more_often_than_high_discounts(
    spark, name, loaded, larger_data_dir
):
    requests = scoring.filter_complete_requests(
        read_table(spark, larger_data_dir, REQUESTS)
    )
    scored = loaded[name].predict(requests).toPandas()
    low, high = (
        scored.query(f"discount {bound}").prediction.mean()
        for bound in ("<=.1", ">=.65")
    )
    assert low >= high + 0.3
    assert name != FOREST or (low >= 0.85 and high <= 0.15)


def test_seeded_forest_is_independent_of_shuffle_partition_count(
    spark, lines, loaded, holdout
):
    with session_settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        other_holdout = Holdout.of(lines)
        forest = RandomForest.fit(other_holdout.train, other_holdout.space)
    assert_rows_equal(
        forest.predict(holdout.test), loaded[FOREST].predict(holdout.test).collect()
    )


def test_every_tree_is_trained_on_skewed_feature_group(lines):
    # These rows lose money although they have no discount.
    hot_row = lines.dropna().first().asDict() | {"discount": 0.0, "profit": -1.0}
    is_hot = F.pmod(F.hash("row_id"), F.lit(3)) == 0
    exprs = {
        c: F.when(is_hot, hot_row[c]).otherwise(F.col(c))
        for c in (*INPUT_COLUMNS, "profit")
    }
    skewed = Holdout.of(lines.withColumns(exprs))
    scored_df = RandomForest.fit(skewed.train, skewed.space).predict(skewed.test)
    scored = scored_df.withColumn("chosen", is_hot).toPandas()
    assert scored[scored.chosen].probability.max() < 0.05
    assert (
        accuracy(scored)
        >= accuracy(scored.assign(prediction=scored.discount <= 0.3)) + 0.02
    )


def test_high_cardinality_feature_is_encoded_saved_and_scored(spark, folder):
    id_col = F.col("id")
    exprs = make_request(0) | {
        "row_id": id_col.cast("string"),
        "sub_category": F.concat(F.lit("kind "), id_col % 20_000),
        "discount": id_col % 2 * 0.8,
        "profit": 0.5 - id_col % 2,
    }
    dataset = Holdout.of(
        spark.range(24_000).withColumns({c: F.lit(v) for c, v in exprs.items()})
    )
    rows = [
        make_request(1, sub_category="kind 2"),
        make_request(2, sub_category="kind 3", discount=0.8),
    ]
    requests = make_df(spark, REQUESTS, rows)
    assert dataset.space.standardized(requests, "request_id").count() == 2 * 20_006
    modelling.publish_models(dataset, folder)
    for name in CLASSIFIERS:
        scored_df = modelling.score_requests(requests, folder, name)
        assert column(scored_df, "scored") == [True, True]
        assert name == "svm" or column(scored_df, "prediction", "request_id") == [1, 0]


def test_saved_forest_beats_baseline_on_new_lines(spark, model_dir, larger_data_dir):
    new_lines = read_table(spark, larger_data_dir, ORDER_LINES)
    totals = modelling.monitor_model(new_lines, model_dir).toPandas().sum()
    rows = new_lines.toPandas().dropna(subset=list(INPUT_COLUMNS))
    assert totals.n_lines == totals.tn + totals.fp + totals.fn + totals.tp == len(rows)
    assert (
        totals.n_loss == totals.tn + totals.fp == len(rows) - (rows.profit >= 0).sum()
    )
    baseline_accuracy = ((rows.discount <= 0.3) == (rows.profit >= 0)).mean()
    assert (totals.tn + totals.tp) / totals.n_lines >= baseline_accuracy + 0.02


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_monitoring_counts_outcomes_and_unseen_levels_by_month(
    spark, model_dir, holdout, name
):
    known = (
        holdout.rows.where("discount = 0 AND is_profit = 1")
        .select(*INPUT_COLUMNS)
        .first()
        .asDict()
    )
    new_lines = make_lines_df(
        spark,
        known,
        known | {"profit": None},
        known | {"order_date": "someday", "region": "Nowhere", "ship_mode": "Mule"},
        known | {"order_date": "1/1/2020", "sales": NAN},
    )
    monthly_metrics = modelling.monitor_model(new_lines, model_dir, name).collect()
    assert {row[:5] for row in monthly_metrics} == {
        (2024, 3, 2, 1, 0),
        (None, None, 1, 0, 1),
    }
    assert [row.accuracy for row in monthly_metrics if row.year] == [0.5]
