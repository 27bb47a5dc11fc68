"""Train, evaluate and publish the profit models, and use them to score prediction requests."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.ml import metrics, monitoring, scoring
from starmart.ml.dataset import Holdout
from starmart.ml.models import CLASSIFIERS, FOREST, Classifier, fit_and_save, load_model
from starmart.operators.shaping import union_all
from starmart.runtime import concurrently, materialize, releasing_scratch
from starmart.sources.store import TableStore

log = logging.getLogger(__name__)

EVALUATION = "evaluation"
REPORTS = {
    "confusion_matrix": metrics.confusion_matrix,
    "classification_report": metrics.classification_report,
}


def publish_models(
    holdout: Holdout, model_dir: str, names: Sequence[str] = tuple(CLASSIFIERS)
) -> dict[str, Classifier]:
    """Train the named models concurrently and publish them without evaluating them."""
    store = TableStore(holdout.rows.sparkSession, model_dir)
    models = concurrently(
        store.spark, (partial(fit_and_save, n, holdout, store) for n in names)
    )
    store.publish()
    return dict(zip(names, models))


@releasing_scratch()
def train_and_evaluate(
    lines: DataFrame, model_dir: str, names: Sequence[str] = tuple(CLASSIFIERS)
) -> DataFrame:
    """Train and evaluate the named models on a shared train/test split of the line view.

    The models are published together with their confusion matrices, their per-class metrics and
    the returned evaluation table.
    """
    store = TableStore(lines.sparkSession, model_dir)
    holdout = Holdout.of(lines)

    def train_and_test(name: str) -> DataFrame:
        model = fit_and_save(name, holdout, store)
        predictions = model.predict(holdout.test).withColumn("model", F.lit(name))
        return materialize(metrics.compute_confusion_matrix(predictions, [name]))

    counts = union_all(
        concurrently(store.spark, (partial(train_and_test, n) for n in names))
    )
    evaluation = counts.select(
        "model",
        (holdout.space.n_rows - metrics.n_predictions()).alias("n_train"),
        metrics.n_predictions().alias("n_test"),
        *metrics.OUTCOMES,
        "accuracy",
    )
    tables = {EVALUATION: evaluation} | {
        name: report(counts) for name, report in REPORTS.items()
    }
    concurrently(
        store.spark, (partial(store.replace, *item) for item in tables.items())
    )
    store.publish()
    log.info("published %s in %s", ", ".join(names), store.root)
    return store.read(EVALUATION)


def score_requests(
    requests: DataFrame, model_dir: str, name: str = FOREST
) -> DataFrame:
    """Score prediction requests with a published model."""
    return scoring.answer(load_model(requests.sparkSession, model_dir, name), requests)


def monitor_model(lines: DataFrame, model_dir: str, name: str = FOREST) -> DataFrame:
    """Compare a published model's predictions with an order file's actual outcomes, by month."""
    return monitoring.monthly_outcomes(
        load_model(lines.sparkSession, model_dir, name), lines
    )
