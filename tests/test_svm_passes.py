"""Test kernel SVM training passes against sums computed over the full dataset."""

import numpy as np
import pyarrow as pa
import pytest

from starmart.ml import svm
from starmart.ml.features import LABEL_COLUMN, FeatureSpace

N_ROWS = 700
N_LANDMARKS = 12


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(0)
    numeric_features = rng.normal(size=(N_ROWS, 3))
    category_codes = rng.integers(0, 2, (N_ROWS, 4)) + [3, 5, 7, 9]
    return pa.record_batch(
        {
            "point": np.hstack(
                [numeric_features, category_codes, np.full((N_ROWS, 4), 4.0)]
            ).tolist(),
            LABEL_COLUMN: rng.integers(0, 2, N_ROWS),
            "weight": rng.uniform(0.5, 2, N_ROWS),
        }
    )


@pytest.fixture(scope="module")
def kernel(examples):
    feature_space = FeatureSpace(
        table=None, size=11, n_varying=11, n_rows=N_ROWS, numbers={}
    )
    return svm._build_kernel(feature_space, examples["point"][:N_LANDMARKS].to_pylist())


def test_kernel_yields_similarities_in_bounded_blocks(examples, kernel):
    block_sizes = [len(block) for _, block in kernel(examples["point"])]
    assert (sum(block_sizes), max(block_sizes)) == (N_ROWS, svm.BLOCK_ROWS)


def test_incremental_hessian_matches_full_recomputation(spark, examples, kernel):
    similarities = np.vstack([block for _, block in kernel(examples["point"])])
    design_matrix = np.column_stack([similarities, np.ones(N_ROWS)])
    signed_labels = examples[LABEL_COLUMN].to_numpy() * 2 - 1
    sample_weights = examples["weight"].to_numpy()
    train_df = spark.createDataFrame(pa.table(examples)).repartition(3, "weight")
    last_pass = None
    for scale in (0, 1, 3):
        weights = scale * np.random.default_rng(scale).normal(size=N_LANDMARKS + 1)
        last_pass = svm._compute_total_loss(train_df, kernel, weights, last_pass)
        in_quadratic_region = np.abs(1 - signed_labels * (design_matrix @ weights)) <= 1
        assert last_pass.n_rows == N_ROWS
        assert last_pass.summed.hessian == pytest.approx(
            design_matrix.T * (in_quadratic_region * sample_weights / 2) @ design_matrix
        )
