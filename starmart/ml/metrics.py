"""Classification metrics derived from a single aggregation of confusion matrix counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.ml.features import LABEL_COLUMN
from starmart.operators.shaping import aggregate_rows, struct_array

# Maps each confusion matrix cell to its (label, prediction). Profit is the positive class.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def compute_confusion_matrix(
    predictions_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Aggregate (model, is_profit, prediction) rows into per-model counts and ``accuracy``."""
    rows = (
        {"model": name} | confusion_aggregates(F.col("model") == name)
        for name in models
    )
    return with_accuracy(aggregate_rows(predictions_df, rows))


def confusion_aggregates(condition: Column | bool = True) -> dict[str, Column]:
    """Return aggregates that count each of the ``OUTCOMES`` in rows matching ``condition``."""
    return {
        outcome: F.count_if(
            (F.col(LABEL_COLUMN) == label)
            & (F.col("prediction") == prediction)
            & condition
        )
        for outcome, (label, prediction) in OUTCOMES.items()
    }


def with_accuracy(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "accuracy", _safe_divide(F.col("tn") + F.col("tp"), n_predictions())
    )


def n_predictions() -> Column:
    return F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot the counts to one row per model, label and prediction, including zero counts."""
    cells = struct_array(
        {"label": label, "prediction": prediction, "n": F.col(outcome)}
        for outcome, (label, prediction) in OUTCOMES.items()
    )
    return counts.select("model", F.inline(cells))


def classification_report(counts: DataFrame) -> DataFrame:
    """Return per-class precision, recall and F1, with macro and support-weighted averages."""
    tn, fp, fn, tp = map(F.col, OUTCOMES)
    loss = _class_scores(tn, fn, fp)
    profit = _class_scores(tp, fp, fn)

    def average_scores(loss_weight: Column, profit_weight: Column) -> dict[str, Column]:
        total_weight = loss_weight + profit_weight
        return {
            metric: _safe_divide(
                loss[metric] * loss_weight + profit[metric] * profit_weight,
                total_weight,
            )
            for metric in loss
        }

    entries = [
        {"entry": "0", **loss, "support": tn + fp},
        {"entry": "1", **profit, "support": tp + fn},
        {
            "entry": "macro avg",
            **average_scores(F.lit(1), F.lit(1)),
            "support": n_predictions(),
        },
        {
            "entry": "weighted avg",
            **average_scores(tn + fp, tp + fn),
            "support": n_predictions(),
        },
    ]
    return counts.select("model", F.inline(struct_array(entries)), "accuracy")


def _class_scores(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": _safe_divide(tp, tp + fp),
        "recall": _safe_divide(tp, tp + fn),
        "f1": _safe_divide(tp * 2, tp * 2 + fp + fn),
    }


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
