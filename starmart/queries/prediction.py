"""Queries that train the profit models and generate predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.ml import scoring
from starmart.ml.dataset import Holdout, materialize_model_rows
from starmart.ml.features import LABEL_COLUMN, FeatureSpace
from starmart.ml.models import FOREST, Classifier, load_model
from starmart.ml.neighbours import EXACT_FRACTION, NeighbourIndex
from starmart.ml.trees import RandomForest
from starmart.operators.shaping import union_all
from starmart.operators.views import line_view
from starmart.plans import modelling
from starmart.queries.sql_fragments import HAS_INPUTS, MODEL_ROWS
from starmart.runtime import concurrently, materialize, scratch_folder
from starmart.schema import ORDER_LINES, REQUESTS
from starmart.sources.parquet import read_star, read_table


def train_profit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the four classifiers and evaluate them on the same test set."""
    return modelling.train_and_evaluate(
        _read_sales_lines(spark, data_dir), scratch_folder(spark, "models")
    )


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's prediction for each model row, with test rows flagged."""
    return _predict_all_rows(spark, data_dir, FOREST)


def decision_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the depth-3 decision tree's leaf and prediction for each model row."""
    return _predict_all_rows(spark, data_dir, "decision_tree", "leaf")


def rbf_svm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RBF SVM's margin, prediction and calibrated probability for each model row."""
    return _predict_all_rows(spark, data_dir, "svm", "margin")


def knn_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test row by majority vote of its five nearest training rows."""
    holdout = Holdout.of(_read_sales_lines(spark, data_dir))
    predictions = NeighbourIndex.fit(holdout.train, holdout.space).predict(holdout.test)
    return predictions.select("row_id", LABEL_COLUMN, "prediction", "probability")


def knn_classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each complete request by majority vote of its five nearest warehouse lines."""
    return _fit_neighbour_index(spark, data_dir).vote(
        _read_complete_requests(spark, data_dir)
    )


KNN_CLASSIFY_REQUESTS_SQL = f"""
WITH model_rows AS {MODEL_ROWS},
spread AS (
    SELECT coalesce(nullif(var_pop(discount), 0), 1) AS v_discount,
           coalesce(nullif(var_pop(quantity), 0), 1) AS v_quantity,
           coalesce(nullif(var_pop(sales), 0), 1) AS v_sales, count(*) AS n
    FROM model_rows),
both_sides AS (
    FROM model_rows
    UNION ALL BY NAME SELECT DISTINCT * FROM prediction_requests WHERE {HAS_INPUTS}),
counted AS (
    SELECT *, [count(row_id) OVER (PARTITION BY category),
               count(row_id) OVER (PARTITION BY sub_category),
               count(row_id) OVER (PARTITION BY ship_mode),
               count(row_id) OVER (PARTITION BY region)] AS sizes
    FROM both_sides),
points AS (
    SELECT *, [CASE m WHEN 0 THEN 0 WHEN n THEN 1 ELSE n / m * n / (n - m) END FOR m IN sizes] AS w
    FROM counted, spread),
pairs AS (
    SELECT q.request_id, p.row_id, p.is_profit,
           sqrt((q.discount - p.discount) ** 2 / p.v_discount
                + (q.quantity::DOUBLE - p.quantity) ** 2 / p.v_quantity
                + (q.sales - p.sales) ** 2 / p.v_sales
                + if(q.category = p.category, 0, q.w[1] + p.w[1])
                + if(q.sub_category = p.sub_category, 0, q.w[2] + p.w[2])
                + if(q.ship_mode = p.ship_mode, 0, q.w[3] + p.w[3])
                + if(q.region = p.region, 0, q.w[4] + p.w[4])) AS distance
    FROM points q, points p WHERE q.request_id IS NOT NULL AND p.row_id IS NOT NULL),
nearest AS (
    SELECT request_id,
           min(struct_pack(rank := round(distance, 9), row_id, is_profit, distance), 5) AS five
    FROM pairs GROUP BY request_id),
votes AS (SELECT *, list_sum([x.is_profit FOR x IN five])::INT AS profit_votes FROM nearest)
SELECT request_id, (2 * profit_votes > len(five))::INT AS prediction, profit_votes,
       five[1].row_id AS nearest_row_id, five[-1].distance AS last_distance
FROM votes"""


def approx_nearest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per complete request, exact for at least 92%."""
    requests = _read_complete_requests(spark, data_dir)
    neighbours = _fit_neighbour_index(spark, data_dir).nearest(requests, EXACT_FRACTION)
    return neighbours.withColumnRenamed("query", "request_id")


def score_prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved random forest's prediction and confidence for each request."""
    requests = read_table(spark, data_dir, REQUESTS)
    return modelling.score_requests(requests, publish_forest(spark, data_dir))


def monitor_profit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved random forest by month on an unseen order file."""
    lines = read_table(spark, data_dir, ORDER_LINES)
    return modelling.monitor_model(lines, publish_forest(spark, data_dir))


def discount_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each complete request with the random forest at every allowed discount."""
    holdout = Holdout.of(_read_sales_lines(spark, data_dir))
    forest = RandomForest.fit(holdout.train, holdout.space)
    return scoring.sweep_discounts(forest, read_table(spark, data_dir, REQUESTS))


def saved_models_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predictions on complete requests before and after a save and reload."""
    model_dir = scratch_folder(spark, "models")
    models = modelling.publish_models(
        Holdout.of(_read_sales_lines(spark, data_dir)), model_dir
    )
    requests = materialize(_read_complete_requests(spark, data_dir))

    def compare(name: str, trained_model: Classifier) -> DataFrame:
        before, after = (
            model.predict(requests).select(
                "request_id", F.col("prediction").alias(column)
            )
            for column, model in (
                ("prediction_before", trained_model),
                ("prediction_after", load_model(spark, model_dir, name)),
            )
        )
        predictions_match = F.col("prediction_before") == F.col("prediction_after")
        return before.join(after, "request_id").select(
            F.lit(name).alias("model"), "*", predictions_match.alias("same")
        )

    return union_all(
        concurrently(spark, (partial(compare, *item) for item in models.items()))
    )


def publish_forest(spark: SparkSession, data_dir: str) -> str:
    """Train the random forest on the warehouse, save it to scratch space and return the path."""
    model_dir = scratch_folder(spark, "models")
    modelling.publish_models(
        Holdout.of(_read_sales_lines(spark, data_dir)), model_dir, [FOREST]
    )
    return model_dir


def _read_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_view(read_star(spark, data_dir))


def _read_complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.filter_complete_requests(read_table(spark, data_dir, REQUESTS))


def _fit_neighbour_index(spark: SparkSession, data_dir: str) -> NeighbourIndex:
    rows = materialize_model_rows(_read_sales_lines(spark, data_dir))
    return NeighbourIndex.fit(rows, FeatureSpace.fit(rows))


def _predict_all_rows(
    spark: SparkSession, data_dir: str, name: str, *extra_cols: str
) -> DataFrame:
    holdout = Holdout.of(_read_sales_lines(spark, data_dir))
    model = modelling.publish_models(holdout, scratch_folder(spark, "models"), [name])[
        name
    ]
    predictions = model.predict(holdout.rows)
    return predictions.select(
        "row_id", LABEL_COLUMN, "is_test", *extra_cols, "prediction", "probability"
    )
