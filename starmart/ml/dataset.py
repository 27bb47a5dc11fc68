"""The model dataset, materialized once and reused across training passes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.errors import InputError
from starmart.ml.features import FeatureSpace, model_rows
from starmart.ml.split import SEED, with_test_flag
from starmart.runtime import materialize, get_parallelism


def materialize_model_rows(lines: DataFrame) -> DataFrame:
    """Materialize the model rows to scratch storage so the star schema is joined only once.

    Rows are repartitioned and sorted by ``row_id``, which keeps seeded sampling reproducible
    regardless of the warehouse's physical layout.
    """
    partitioned_df = model_rows(lines).repartition(
        get_parallelism(lines.sparkSession), "row_id"
    )
    return materialize(partitioned_df.sortWithinPartitions("row_id"))


@dataclass(frozen=True)
class Holdout:
    """A train/test split flagged by ``is_test``, with scaling fitted on the training rows only."""

    rows: DataFrame
    space: FeatureSpace

    @classmethod
    def of(cls, lines: DataFrame, seed: int = SEED) -> "Holdout":
        rows = with_test_flag(materialize_model_rows(lines), seed=seed)
        space = FeatureSpace.fit(rows, ~F.col("is_test"))
        if all(mean is None for mean, _ in space.numbers.values()):
            raise InputError(
                "training needs at least two lines that have all model inputs"
            )
        return cls(rows, space)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("is_test"))
