"""Feature engineering queries: model rows, encoding, scaling, class weights and data splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.ml import features
from starmart.ml.dataset import materialize_model_rows
from starmart.ml.features import (
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    POSITION_COLUMNS,
    FEATURES_COLUMN,
    FeatureSpace,
)
from starmart.ml.scoring import filter_complete_requests
from starmart.ml.split import with_test_flag
from starmart.operators.views import sales_lines
from starmart.queries.sql_fragments import HAS_INPUTS, MODEL_ROWS
from starmart.runtime import materialize, scratch_folder
from starmart.schema import REQUESTS
from starmart.sources.parquet import read_star, read_table


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that have all seven model inputs, labelled as profitable or not."""
    return features.model_rows(sales_lines(read_star(spark, data_dir)))


TRAINING_ROWS_SQL = f"SELECT * FROM {MODEL_ROWS}"


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's features in vector order, with a row count for each."""
    return features.build_vocabulary(training_rows(spark, data_dir))


FEATURE_VOCABULARY_SQL = f"""
WITH model_rows AS {MODEL_ROWS},
features(input_no, feature_name, n_rows) AS (
    SELECT 0, 'discount', count(*) FROM model_rows
    UNION ALL SELECT 1, 'quantity', count(*) FROM model_rows
    UNION ALL SELECT 2, 'sales', count(*) FROM model_rows
    UNION ALL SELECT 3, 'category_' || category, count(*) FROM model_rows GROUP BY 2
    UNION ALL SELECT 4, 'sub_category_' || sub_category, count(*) FROM model_rows GROUP BY 2
    UNION ALL SELECT 5, 'ship_mode_' || ship_mode, count(*) FROM model_rows GROUP BY 2
    UNION ALL SELECT 6, 'region_' || region, count(*) FROM model_rows GROUP BY 2)
SELECT (row_number() OVER (ORDER BY input_no, feature_name) - 1)::INT AS position,
       feature_name, n_rows
FROM features"""


def encode_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, numeric values and one-hot indices of each model row's feature vector."""
    rows = materialize_model_rows(sales_lines(read_star(spark, data_dir)))
    encoded = FeatureSpace.fit(rows).with_vector(rows)
    vector = F.col(FEATURES_COLUMN)
    return encoded.select(
        "row_id",
        LABEL_COLUMN,
        vector["size"].alias("n_features"),
        *(vector["values"][i].alias(name) for i, name in enumerate(NUMERIC_COLUMNS)),
        *(
            vector["indices"][i].alias(name)
            for i, name in enumerate(POSITION_COLUMNS, len(NUMERIC_COLUMNS))
        ),
    )


ENCODE_TRAINING_ROWS_SQL = f"""
WITH vocabulary AS ({FEATURE_VOCABULARY_SQL})
SELECT row_id, is_profit, (SELECT count(*)::INT FROM vocabulary) AS n_features,
       discount, quantity::DOUBLE AS quantity, sales,
       c.position AS category_position, s.position AS sub_category_position,
       m.position AS ship_mode_position, r.position AS region_position
FROM {MODEL_ROWS}
JOIN vocabulary c ON c.feature_name = 'category_' || category
JOIN vocabulary s ON s.feature_name = 'sub_category_' || sub_category
JOIN vocabulary m ON m.feature_name = 'ship_mode_' || ship_mode
JOIN vocabulary r ON r.feature_name = 'region_' || region"""


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler on all model rows, save it and return each feature's mean and scale."""
    feature_space = FeatureSpace.fit(training_rows(spark, data_dir))
    feature_space.save(scratch_folder(spark, "scaler"))
    return feature_space.table.select(
        F.col("name").alias("feature_name"), "mean", "scale"
    )


_FEATURE_VALUE = """CASE feature_name
    WHEN 'discount' THEN discount WHEN 'quantity' THEN quantity WHEN 'sales' THEN sales
    ELSE (feature_name IN ('category_' || category, 'sub_category_' || sub_category,
                           'ship_mode_' || ship_mode, 'region_' || region))::DOUBLE END"""

FIT_FEATURE_SCALER_SQL = f"""
SELECT feature_name, avg(value) AS mean,
       if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM (SELECT feature_name, {_FEATURE_VALUE} AS value FROM {MODEL_ROWS}, ({FEATURE_VOCABULARY_SQL}))
GROUP BY feature_name"""


def encode_and_scale_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete request's features, raw and standardized with the training scaler."""
    feature_space = FeatureSpace.fit(training_rows(spark, data_dir))
    requests = filter_complete_requests(read_table(spark, data_dir, REQUESTS))
    return feature_space.standardized(requests, "request_id")


ENCODE_AND_SCALE_REQUESTS_SQL = f"""
SELECT request_id, feature_name, {_FEATURE_VALUE} AS value, (value - mean) / scale AS scaled
FROM (SELECT DISTINCT * FROM prediction_requests WHERE {HAS_INPUTS}), ({FIT_FEATURE_SCALER_SQL})"""


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-row sample weights that balance the profit and loss classes."""
    labels = materialize(training_rows(spark, data_dir).select("row_id", LABEL_COLUMN))
    return features.with_balanced_weight(labels)


BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT row_id, is_profit,
       count(*) OVER () / count(DISTINCT is_profit) OVER () / count(*) OVER (PARTITION BY is_profit)
           AS weight
FROM {MODEL_ROWS}"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model rows with the 20% holdout set flagged as ``is_test``."""
    return with_test_flag(
        materialize(training_rows(spark, data_dir).select("row_id", LABEL_COLUMN))
    )
