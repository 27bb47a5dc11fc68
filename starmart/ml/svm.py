"""A class-balanced support vector machine with an RBF kernel.

An exact kernel SVM compares all pairs of rows. This one approximates the margin using kernel
similarities to a fixed number of landmark rows (the Nyström method; Williams and Seeger, 2001)
and fits their weights on all training rows.

The hinge loss is smoothed so that Newton's method applies (Chapelle, 2007). Training takes about
five passes over the data without caching kernel features, whereas MLlib's LinearSVC would take a
hundred over a cached copy with one column per landmark.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.ml.calibration import Calibration, Sigmoid
from starmart.ml.features import (
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    FeatureSpace,
    with_balanced_weight,
)
from starmart.ml.geometry import CODE_COLUMNS, COORDINATE_COLUMNS, coordinates
from starmart.ml.newton import Derivatives, minimize
from starmart.ml.split import SEED
from starmart.runtime import materialize, ship_package, get_parallelism
from starmart.sources.files import Folder

NUM_LANDMARKS = 256
PENALTY = 1.0
# Training stops once the predicted decrease in mean loss falls below this.
TOLERANCE = 1e-3
# Drop components with eigenvalues below this, such as those caused by duplicate landmarks.
MIN_EIGENVALUE = 1e-8
# Clip similarities to at least e**-100, because arithmetic on far smaller doubles is very slow.
MIN_EXPONENT = -100.0
# The similarities of this many rows fit in the CPU cache.
BLOCK_ROWS = 256
MODEL_FILE = "machine.json"

Kernel = Callable[[pa.ListArray], Iterator[tuple[slice, np.ndarray]]]


@dataclass(frozen=True)
class KernelSvm:
    """An SVM whose margin is ``intercept`` plus the weighted similarities to ``landmarks``."""

    space: FeatureSpace
    landmarks: list[list[float]]
    weights: list[float]
    intercept: float
    sigmoid: Sigmoid = Sigmoid(1.0, 0.0)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        space: FeatureSpace,
        penalty: float = PENALTY,
        n_landmarks: int = NUM_LANDMARKS,
        seed: int = SEED,
    ) -> Self:
        """Fit and calibrate on ``train_df``, with ``penalty`` as the SVM's C parameter."""
        weighted = space.with_levels(with_balanced_weight(train_df))
        examples = materialize(
            weighted.select("row_id", _point_array(space), LABEL_COLUMN, "weight")
        )
        sampled = examples.orderBy(F.xxhash64("row_id", F.lit(seed)), "row_id").limit(
            n_landmarks
        )
        landmarks = [row.point for row in sampled.collect()]
        kernel = _build_kernel(space, landmarks)
        basis = _orthonormal_basis(
            np.vstack([block for _, block in kernel(pa.array(landmarks))])
        )
        # The last parameter is the intercept, regularized only enough to keep steps finite.
        ridge = np.append(np.ones(basis.shape[1] - 1), 1e-6) / penalty
        last_pass = None

        def objective(params: np.ndarray) -> Derivatives:
            nonlocal last_pass
            last_pass = _compute_total_loss(
                examples.drop("row_id"), kernel, basis @ params, last_pass
            )
            _, n_rows, totals = last_pass
            return Derivatives(
                (totals.loss + ridge @ params**2 / 2) / n_rows,
                (basis.T @ totals.gradient + ridge * params) / n_rows,
                (basis.T @ totals.hessian @ basis + np.diag(ridge)) / n_rows,
            )

        best_params = minimize(objective, np.zeros_like(ridge), TOLERANCE)
        *weights, intercept = (basis @ best_params).tolist()
        model = cls(space, landmarks, weights, intercept)
        # Rounding to two decimals leaves few distinct margins, making calibration passes cheap.
        margins = model.predict(train_df).withColumn(
            "margin", F.rint(F.col("margin") * 100) / 100
        )
        return replace(model, sigmoid=Calibration(margins).rising())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the signed ``margin``, a ``prediction`` based on its sign and a ``probability``."""
        kernel = _build_kernel(self.space, self.landmarks)
        weights = np.array(self.weights)

        @F.arrow_udf("double")
        def weighted_similarity(points: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([block @ weights for _, block in kernel(points)])
            )

        margin = weighted_similarity(_point_array(self.space)) + self.intercept
        return (
            self.space.with_levels(df)
            .select(*df.columns, margin.alias("margin"))
            .withColumn("prediction", (F.col("margin") > 0).cast("int"))
            .withColumn("probability", self.sigmoid.probability())
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.space.save(folder)
        state = {name: value for name, value in vars(self).items() if name != "space"}
        Folder(spark, folder).create_text(MODEL_FILE, json.dumps(state, default=asdict))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        state = json.loads(Folder(spark, folder).read_text(MODEL_FILE))
        sigmoid = Sigmoid(**state.pop("sigmoid"))
        return cls(FeatureSpace.load(spark, folder), sigmoid=sigmoid, **state)


def _point_array(space: FeatureSpace) -> Column:
    return F.array(*coordinates(space).values()).alias("point")


def _build_kernel(space: FeatureSpace, landmarks: list[list[float]]) -> Kernel:
    """Build an RBF kernel that yields (row slice, landmark similarities) per block of points."""
    gamma = 1 / max(1, space.n_varying)
    n_coordinates = len(COORDINATE_COLUMNS)
    split_indices = [len(NUMERIC_COLUMNS), len(NUMERIC_COLUMNS) + len(CODE_COLUMNS)]

    def unpack_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        numeric, codes, costs = np.hsplit(points, split_indices)
        return numeric, codes, np.square(numeric).sum(axis=1) + costs.sum(axis=1)

    # Only categories present in a landmark contribute to the one-hot part of the dot product.
    centres, centre_codes, centre_sq_norms = unpack_points(np.array(landmarks))
    levels = np.append(np.unique(centre_codes), np.inf)
    level_terms = np.zeros((len(levels), len(landmarks)))
    products = 2 * gamma * np.array(landmarks)[:, split_indices[1] :]
    np.put_along_axis(
        level_terms, levels.searchsorted(centre_codes.T), products.T, axis=0
    )
    factors = gamma * np.vstack(
        [2 * centres.T, -np.ones(len(landmarks)), -centre_sq_norms]
    )

    def compute_similarities(
        points: pa.ListArray,
    ) -> Iterator[tuple[slice, np.ndarray]]:
        numeric, codes, sq_norms = unpack_points(
            points.flatten().to_numpy().reshape(-1, n_coordinates)
        )
        terms = np.column_stack([numeric, sq_norms, np.ones(len(points))])
        level_indices = levels.searchsorted(codes)
        level_indices[levels[level_indices] != codes] = -1
        for start in range(0, len(points), BLOCK_ROWS):
            row_slice = slice(start, start + BLOCK_ROWS)
            exponents = terms[row_slice] @ factors
            for indices in level_indices[row_slice].T:
                exponents += level_terms[indices]
            yield row_slice, np.exp(
                exponents.clip(MIN_EXPONENT, 0, out=exponents), out=exponents
            )

    return compute_similarities


def _orthonormal_basis(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the matrix that maps whitened parameters to landmark weights and intercept.

    In this basis, the kernel regularization term is the squared L2 norm of the parameters.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    mask = eigenvalues > MIN_EIGENVALUE
    basis = np.pad(eigenvectors[:, mask] / np.sqrt(eigenvalues[mask]), (0, 1))
    basis[-1, -1] = 1.0
    return basis


class _PassResult(NamedTuple):
    weights: np.ndarray
    n_rows: int
    summed: Derivatives


def _batch_sums(
    batch: pa.RecordBatch,
    kernel: Kernel,
    weights: np.ndarray,
    prev_weights: np.ndarray | None,
) -> np.ndarray:
    """Return the row count, loss, gradient and Hessian delta since ``prev_weights``, flattened.

    A row contributes a constant matrix to the Hessian while in the quadratic region of the loss.
    That term is expensive, so it is only recomputed for rows that entered or left the region.
    """
    signs = batch[LABEL_COLUMN].to_numpy() * 2.0 - 1
    sample_weights = batch["weight"].to_numpy()
    loss = 0.0
    gradient = np.zeros_like(weights)
    added_blocks = []
    removed_blocks = []
    for row_slice, block in kernel(batch["point"]):
        sign = signs[row_slice]
        sample_weight = sample_weights[row_slice]
        violation = _margin_violation(block, sign, weights)
        # Hinge loss max(0, violation), smoothed with a quadratic between -1 and 1.
        slope = np.clip((violation + 1) / 2, 0, 1)
        loss += sample_weight @ np.where(violation > 1, violation, slope**2)
        gradient_coefs = sample_weight * slope * sign
        gradient -= np.append(gradient_coefs @ block, gradient_coefs.sum())
        is_quadratic = np.abs(violation) <= 1
        was_quadratic = (
            prev_weights is not None
            and np.abs(_margin_violation(block, sign, prev_weights)) <= 1
        )
        for blocks, mask in (
            (added_blocks, is_quadratic > was_quadratic),
            (removed_blocks, is_quadratic < was_quadratic),
        ):
            scale = np.sqrt(sample_weight[mask] / 2)[:, np.newaxis]
            blocks.append(np.hstack([block[mask] * scale, scale]))
    added = np.vstack(added_blocks)
    removed = np.vstack(removed_blocks)
    return np.concatenate(
        [[len(batch), loss], gradient, (added.T @ added - removed.T @ removed).flat]
    )


def _margin_violation(
    similarities: np.ndarray, sign: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return 1 - sign * (similarities @ weights[:-1] + weights[-1])


def _compute_total_loss(
    examples: DataFrame,
    kernel: Kernel,
    weights: np.ndarray,
    last_pass: _PassResult | None,
) -> _PassResult:
    """Compute the row count, total loss and its derivatives w.r.t. ``weights`` in one pass."""
    n_weights = len(weights)
    prev_weights = last_pass.weights if last_pass else None
    n_sums = 2 + n_weights + n_weights * n_weights

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            _batch_sums(batch, kernel, weights, prev_weights) for batch in batches
        )
        yield pa.record_batch({"sums": [sum(arrays, np.zeros(n_sums)).tobytes()]})

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            np.frombuffer(value.as_buffer())
            for batch in batches
            for value in batch["sums"]
        )
        yield pa.record_batch({"sums": [sum(arrays, np.zeros(n_sums)).tobytes()]})

    ship_package(examples.sparkSession)
    # Tree aggregation: a few reducers merge the per-task arrays, and the driver sums their results.
    n_reducers = math.isqrt(get_parallelism(examples.sparkSession))
    partials = examples.mapInArrow(sum_partition, "sums binary").repartition(n_reducers)
    subtotals = partials.mapInArrow(merge_partials, "sums binary").collect()
    sums = sum(np.frombuffer(row.sums) for row in subtotals)
    (n_rows, loss), gradient, hessian = np.split(sums, [2, 2 + n_weights])
    hessian = hessian.reshape(n_weights, n_weights) + (
        last_pass.summed.hessian if last_pass else 0
    )
    return _PassResult(weights, int(n_rows), Derivatives(loss, gradient, hessian))
