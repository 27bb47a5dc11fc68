"""Tests for nearest-neighbour search, using brute-force k-NN as the reference."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.ml.features import (
    CATEGORICAL_COLUMNS,
    INPUT_COLUMNS,
    LABEL_COLUMN,
    FeatureSpace,
)
from starmart.ml.neighbours import (
    EXACT_FRACTION,
    REDUCED_RADIUS_FACTOR,
    NeighbourIndex,
    distinct_queries,
)
from starmart.ml.scoring import filter_complete_requests
from starmart.queries.features import training_rows
from starmart.queries.prediction import approx_nearest_lines
from starmart.runtime import session_settings
from starmart.schema import REQUESTS
from starmart.sources.parquet import read_table
from tests.comparing import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_no_cross_join,
    assert_rows_equal,
)


def make_random_rows(seed: int, n: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    return pd.DataFrame(
        {
            "row_id": [f"R{number}" for number in rng.permutation(n)],
            "discount": rng.choice([0, 0.1, 0.2, 0.5], n),
            "quantity": rng.geometric(0.4, n),
            "sales": rng.lognormal(4, 1.2, n).round(),
            "category": rng.choice(["Hats", "Shoes", "hats"], n, p=[0.6, 0.398, 0.002]),
            "sub_category": rng.choice(["Caps", "Boots", ""], n),
            "ship_mode": "Post",
            "region": rng.choice(["North", "South"], n),
            LABEL_COLUMN: rng.integers(0, 2, n),
        }
    )


def brute_force_knn(
    train: pd.DataFrame, requests: pd.DataFrame, k: int = 5
) -> pd.DataFrame:
    x_train = pd.get_dummies(
        train[list(INPUT_COLUMNS)], columns=list(CATEGORICAL_COLUMNS), dtype=float
    )
    x_query = pd.get_dummies(requests, columns=list(CATEGORICAL_COLUMNS), dtype=float)
    x_query = x_query.reindex(columns=x_train.columns, fill_value=0.0).to_numpy()
    scale = x_train.std(ddof=0).replace(0, 1).to_numpy()
    x_train = x_train.to_numpy()
    ids = train.row_id.to_numpy(str)
    labels = train[LABEL_COLUMN].to_numpy()
    neighbours = []
    for query_id, vector in zip(requests.row_id, x_query):
        distances = np.linalg.norm((x_train - vector) / scale, axis=1)
        for position, i in enumerate(
            np.lexsort((ids, distances.round(9)))[:k], start=1
        ):
            neighbours.append(
                (query_id, position, str(ids[i]), labels[i], distances[i])
            )
    return pd.DataFrame(
        neighbours, columns=["query", "position", "row_id", LABEL_COLUMN, "distance"]
    )


def fit(spark, train: pd.DataFrame, **shape) -> NeighbourIndex:
    train_df = spark.createDataFrame(train)
    return NeighbourIndex.fit(train_df, FeatureSpace.fit(train_df), **shape)


@pytest.fixture(scope="module")
def train():
    """Training data in which a third of the rows have identical features."""
    rows = make_random_rows(1, 3000)
    rows.loc[2000:, list(INPUT_COLUMNS)] = rows.loc[0, list(INPUT_COLUMNS)].tolist()
    return rows


@pytest.fixture(scope="module")
def requests(train):
    """Requests covering the duplicated row, outliers, intermediate discounts and unseen levels."""
    rows = make_random_rows(2, 300)
    rows.loc[:9, list(INPUT_COLUMNS)] = train.loc[0, list(INPUT_COLUMNS)].tolist()
    rows.loc[10:19, "sales"] = 1e6
    rows.loc[20:59, "discount"] = 0.15
    rows.loc[50:69, "region"] = "West"
    rows.loc[60:79, "ship_mode"] = "Van"
    rows.loc[80:89, "category"] = "hats"
    rows.loc[90:99, "discount"] = -0.0
    return rows


@pytest.fixture(scope="module")
def index(spark, train):
    return fit(spark, train, leaf_size=8, fan_out=8)


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def test_multilevel_search_matches_brute_force(
    spark, index, train, requests, either_join
):
    assert len(index.levels) == 3
    actual = index.nearest(spark.createDataFrame(requests))
    assert_rows_equal(actual, brute_force_knn(train, requests).itertuples(index=False))
    assert_no_cross_join(actual)


def test_index_stores_at_most_five_rows_per_feature_vector(index, train):
    assert (
        index.points.count()
        == train.groupby(list(INPUT_COLUMNS)).size().clip(upper=5).sum()
    )


def test_approximate_search_stays_within_error_bounds(
    spark, index, train, requests, either_join
):
    actual = index.nearest(spark.createDataFrame(requests), EXACT_FRACTION).toPandas()
    expected = brute_force_knn(train, requests)
    joined = actual.merge(expected, on=["query", "position"], suffixes=("", "_true"))
    assert (
        len(joined)
        == len(actual.drop_duplicates(["query", "row_id"]))
        == 5 * len(requests)
    )
    assert (
        joined.distance <= joined.distance_true / REDUCED_RADIUS_FACTOR + 1e-6
    ).all()
    assert np.isclose(joined.distance, joined.distance_true).mean() >= EXACT_FRACTION


def test_approximate_search_prunes_more_and_is_independent_of_join_strategy(
    spark, index, requests
):
    duplicates = requests[:40].assign(row_id="again " + requests.row_id)
    requests_df = spark.createDataFrame(pd.concat([requests, duplicates]))
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        shuffle_join_rows = index.nearest(requests_df, EXACT_FRACTION).collect()
    assert_rows_equal(index.nearest(requests_df, EXACT_FRACTION), shuffle_join_rows)
    queries = distinct_queries(requests_df)
    assert (
        index.candidates(queries, EXACT_FRACTION).count()
        < index.candidates(queries).count()
    )


def test_hot_leaf_is_spread_across_partitions(spark, index, train):
    similar_requests = train.loc[[0] * 1000].assign(
        sales=train.sales[0] + np.arange(1000) / 1e4
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        candidates = index.candidates(
            distinct_queries(spark.createDataFrame(similar_requests))
        )
        shares = (
            candidates.select(F.spark_partition_id())
            .toPandas()
            .value_counts(normalize=True)
        )
    assert shares.max() < 0.2


def test_approximate_search_reaches_90_percent_recall_on_sample_requests(
    spark, data_dir
):
    requests_pdf = filter_complete_requests(
        read_table(spark, data_dir, REQUESTS)
    ).toPandas()
    train_pdf = training_rows(spark, data_dir).toPandas()
    expected = brute_force_knn(
        train_pdf, requests_pdf.rename(columns={"request_id": "row_id"})
    )
    actual = approx_nearest_lines(spark, data_dir).toPandas()
    kth_distance = actual.request_id.map(expected.groupby("query").distance.max())
    assert (actual.distance <= kth_distance + 1e-6).mean() >= 0.9


def test_vote_uses_all_rows_when_fewer_than_k_and_tie_predicts_loss(spark, requests):
    train_pdf = make_random_rows(3, 4).assign(**{LABEL_COLUMN: [1, 1, 0, 0]})
    expected = brute_force_knn(train_pdf, requests[:3]).groupby("query")
    assert_rows_equal(
        fit(spark, train_pdf).vote(spark.createDataFrame(requests[:3])),
        [
            (key, 0, 2, rows.row_id.iloc[0], float(rows.distance.iloc[-1]))
            for key, rows in expected
        ],
    )


def test_empty_index_returns_no_votes(spark, requests):
    requests_df = spark.createDataFrame(requests[:1])
    empty_df = requests_df.limit(0)
    votes = NeighbourIndex.fit(empty_df, FeatureSpace.fit(empty_df)).vote(requests_df)
    assert_rows_equal(votes, [(requests.row_id[0], 0, 0, None, None)])
