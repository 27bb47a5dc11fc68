"""Calibrate classifier margins into profit probabilities with Platt scaling (Platt, 1999)."""

import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.ml.features import LABEL_COLUMN
from starmart.ml.newton import Derivatives, minimize
from starmart.runtime import materialize

TOLERANCE = 1e-12


@dataclass(frozen=True)
class Sigmoid:
    slope: float
    intercept: float

    def log_odds(self) -> Column:
        return F.col("margin") * self.slope + self.intercept

    def probability(self) -> Column:
        """Return the probability of label 1 given the row's ``margin``."""
        return 1 / (1 + F.exp(-self.log_odds()))


class Calibration:
    """Label counts per margin and the maximum-likelihood sigmoid fitted to them.

    Labels are smoothed towards 0.5 with one pseudo-observation per class, so the optimal slope is
    finite even if the margins perfectly separate the classes.
    """

    def __init__(self, scored: DataFrame):
        self._margins = materialize(
            scored.groupBy("margin").agg(
                F.count_if(F.col(LABEL_COLUMN) == 1).alias("n_profit"),
                F.count_if(F.col(LABEL_COLUMN) == 0).alias("n_loss"),
            )
        )
        n_margins, n_profit, n_loss = self._margins.agg(
            F.count("*"), *_label_counts()
        ).first()
        profit_target = (n_profit + 1) / (n_profit + 2)
        loss_target = 1 / (n_loss + 2)
        n_rows = F.col("n_profit") + F.col("n_loss")
        self._target = (
            F.col("n_profit") * profit_target + F.col("n_loss") * loss_target
        ) / n_rows
        self._share = n_rows / (n_profit + n_loss)

        self.flat = Sigmoid(0.0, math.log((n_profit + 1) / (n_loss + 1)))
        self.fitted: Sigmoid | None = None
        if n_margins > 1:
            initial_params = np.array([self.flat.slope, self.flat.intercept])
            self.fitted = Sigmoid(
                *minimize(self._derivatives, initial_params, TOLERANCE).tolist()
            )

    def rising(self) -> Sigmoid:
        """Return the best-fitting sigmoid that is monotonically non-decreasing in the margin."""
        return self.fitted if self.fitted and self.fitted.slope > 0 else self.flat

    def summary(self) -> DataFrame:
        """Return one row with the label counts and the fit (null below two distinct margins)."""
        stats = dict.fromkeys(("slope", "intercept", "log_loss"))
        if self.fitted:
            stats = asdict(self.fitted) | {
                "log_loss": F.sum(self._share * self._loss(self.fitted))
            }
        columns = (
            F.lit(value).cast("double").alias(name) for name, value in stats.items()
        )
        return self._margins.agg(*_label_counts(), *columns)

    def _derivatives(self, params: np.ndarray) -> Derivatives:
        sigmoid = Sigmoid(*params.tolist())
        margin = F.col("margin")
        probability = sigmoid.probability()
        grad = probability - self._target
        hess = probability * (1 - probability)
        terms = (
            self._loss(sigmoid),
            grad * margin,
            grad,
            hess * margin**2,
            hess * margin,
            hess,
        )
        means_df = self._margins.agg(*(F.sum(self._share * term) for term in terms))
        loss, grad_slope, grad_intercept, hess_slope, hess_mixed, hess_intercept = (
            means_df.first()
        )
        hessian = [[hess_slope, hess_mixed], [hess_mixed, hess_intercept]]
        return Derivatives(
            loss, np.array([grad_slope, grad_intercept]), np.array(hessian)
        )

    def _loss(self, sigmoid: Sigmoid) -> Column:
        z = sigmoid.log_odds()
        return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - self._target * z


def _label_counts() -> list[Column]:
    return [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n_profit", "n_loss")
    ]
