"""A registry of the four classifiers, with helpers to train, save and load them."""

from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from starmart.ml.dataset import Holdout
from starmart.ml.features import FeatureSpace
from starmart.ml.neighbours import NeighbourIndex
from starmart.ml.svm import KernelSvm
from starmart.ml.trees import DecisionTree, RandomForest
from starmart.sources.store import TableStore


class Classifier(Protocol):
    """A trained model bundled with its feature space, so inference uses the training encoding."""

    space: FeatureSpace

    @classmethod
    def fit(cls, train_df: DataFrame, space: FeatureSpace) -> Self: ...

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self: ...

    def save(self, spark: SparkSession, folder: str) -> None: ...

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability`` columns.

        Rows must have no missing inputs, and the first column must be a key.
        """


FOREST = "random_forest"
CLASSIFIERS: dict[str, type[Classifier]] = {
    FOREST: RandomForest,
    "decision_tree": DecisionTree,
    "knn": NeighbourIndex,
    "svm": KernelSvm,
}


def fit_and_save(name: str, holdout: Holdout, store: TableStore) -> Classifier:
    """Train a model and save it with its feature order and scaler. The caller must publish it."""
    model = CLASSIFIERS[name].fit(holdout.train, holdout.space)
    folder = store.new_folder(name)
    model.save(store.spark, folder)
    store.link(name, folder)
    return model


def load_model(spark: SparkSession, model_dir: str, name: str = FOREST) -> Classifier:
    """Load the latest published version of a model using only its saved files."""
    (folder,) = TableStore(spark, model_dir).paths(name)
    return CLASSIFIERS[name].load(spark, folder)
