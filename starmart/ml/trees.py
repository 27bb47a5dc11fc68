"""Random forest and shallow decision tree classifiers.

A tree splits numeric features only at a few quantiles, so it cannot distinguish rows with the same
categories and quantile bins. Such rows are pre-aggregated, and MLlib trains on one weighted
example per group. The number of groups plateaus as the table grows, and so does the cost of the
many passes that trees need. Large groups are split into low-weight examples so that no bootstrap
sample misses them. Partitioning and order depend only on the data, so seeded fits are reproducible.
"""

import json
import math
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.ml.features import (
    CATEGORICAL_COLUMNS,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    FEATURES_COLUMN,
    FeatureSpace,
)
from starmart.ml.split import SEED
from starmart.operators.quantiles import exact_quantiles
from starmart.runtime import materialize
from starmart.sources.files import Folder

FOREST_TREES = 100
# Every level of depth is another pass over the examples. Sampling a third of the features at each
# split, instead of the square root, lets seven levels learn as much as ten otherwise would.
FOREST_DEPTH = 7
FOREST_FEATURES_PER_SPLIT = "onethird"
TREE_DEPTH = 3
MAX_BINS = 32
# Minimum fraction of the rows per leaf, so no split can use a category rarer than this.
MIN_LEAF_FRACTION = 0.0005
MAX_EXAMPLE_FRACTION = 0.001
EXAMPLES_PER_TASK = 16_384
MIN_TASKS = 8
ENCODING_FILE = "encoding.json"

_BIN_COLUMNS = [f"_{name}_bin" for name in NUMERIC_COLUMNS]
_CODE_COLUMNS = [f"_{name}_code" for name in CATEGORICAL_COLUMNS]


@dataclass(frozen=True)
class TreeEncoding:
    """Feature encoding for trees: numeric bin ``edges`` and frequent categorical ``levels``."""

    edges: list[list[float]]
    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, train_df: DataFrame, space: FeatureSpace) -> Self:
        quantiles = exact_quantiles(
            train_df, NUMERIC_COLUMNS, [n / MAX_BINS for n in range(1, MAX_BINS)]
        )
        frequent_levels = space.table.filter(
            F.col("mean") >= MIN_LEAF_FRACTION
        ).collect()
        levels = {
            c: sorted(row.level for row in frequent_levels if row.column == c)
            for c in CATEGORICAL_COLUMNS
        }
        return cls([sorted(set(quantiles[name])) for name in NUMERIC_COLUMNS], levels)

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add bin and category indices. Rare and unseen categories share the last index."""
        splits = [[-math.inf, *inner_edges, math.inf] for inner_edges in self.edges]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=NUMERIC_COLUMNS, outputCols=_BIN_COLUMNS
        )
        # The cast drops metadata that would make a tree treat the bins as unordered categories.
        codes = [F.col(name).cast("int").alias(name) for name in _BIN_COLUMNS]
        for (column, levels), name in zip(self.levels.items(), _CODE_COLUMNS):
            mapping_json = F.lit(
                json.dumps({level: index for index, level in enumerate(levels)})
            )
            code = F.try_element_at(
                F.from_json(mapping_json, "map<string,int>"), column
            )
            other_code = max(len(levels), 1)
            codes.append(
                F.coalesce(code, F.lit(other_code)).alias(
                    name, metadata=_nominal_metadata(other_code + 1)
                )
            )
        return bucketizer.transform(df).select(*df.columns, *codes)

    @staticmethod
    def with_vector(encoded_df: DataFrame) -> DataFrame:
        one_hot_columns = [f"_{name}_indicators" for name in CATEGORICAL_COLUMNS]
        encoder = OneHotEncoder(
            inputCols=_CODE_COLUMNS, outputCols=one_hot_columns, dropLast=True
        )
        assembler = VectorAssembler(
            inputCols=[*_BIN_COLUMNS, *one_hot_columns], outputCol=FEATURES_COLUMN
        )
        return assembler.transform(encoder.fit(encoded_df).transform(encoded_df))


@dataclass(frozen=True)
class _TreeClassifier:
    """Wrapper for an MLlib ``model`` over unscaled, binned numeric and one-hot encoded features."""

    MODEL_TYPE: ClassVar[type]

    space: FeatureSpace
    encoding: TreeEncoding
    model: Model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of a profit and the ``prediction``, 1 if that exceeds 0.5.

        A single decision tree also adds each row's ``leaf`` index.
        """
        vectors = self.encoding.with_vector(self.encoding.with_codes(df))
        leaf_columns = [F.col("leaf").cast("int")] if self.model.getLeafCol() else []
        return (
            self.model.transform(vectors)
            .select(
                *df.columns,
                *leaf_columns,
                vector_to_array("_probabilities")[1].alias("probability"),
            )
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.space.save(folder)
        Folder(spark, folder).create_text(
            ENCODING_FILE, json.dumps(asdict(self.encoding))
        )
        self.model.save(f"{folder}/trees")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        encoding = TreeEncoding(
            **json.loads(Folder(spark, folder).read_text(ENCODING_FILE))
        )
        model = cls.MODEL_TYPE.load(f"{folder}/trees")
        return cls(FeatureSpace.load(spark, folder), encoding, model)

    @classmethod
    def _fit(
        cls, estimator: Estimator, train_df: DataFrame, space: FeatureSpace
    ) -> Self:
        encoding = TreeEncoding.fit(train_df, space)
        examples = encoding.with_vector(
            _build_weighted_examples(encoding.with_codes(train_df))
        )
        estimator.setParams(
            featuresCol=FEATURES_COLUMN,
            labelCol=LABEL_COLUMN,
            weightCol="weight",
            minWeightFractionPerNode=MIN_LEAF_FRACTION,
            probabilityCol="_probabilities",
            rawPredictionCol="",
            predictionCol="",
            maxBins=2 * MAX_BINS,
        )
        return cls(
            space,
            encoding,
            estimator.fit(examples.withMetadata(LABEL_COLUMN, _nominal_metadata(2))),
        )


class RandomForest(_TreeClassifier):
    MODEL_TYPE = RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        space: FeatureSpace,
        n_trees: int = FOREST_TREES,
        max_depth: int = FOREST_DEPTH,
        seed: int = SEED,
    ) -> Self:
        estimator = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy=FOREST_FEATURES_PER_SPLIT,
            seed=seed,
        )
        return cls._fit(estimator, train_df, space)


class DecisionTree(_TreeClassifier):
    MODEL_TYPE = DecisionTreeClassificationModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        space: FeatureSpace,
        max_depth: int = TREE_DEPTH,
        seed: int = SEED,
    ) -> Self:
        estimator = DecisionTreeClassifier(
            maxDepth=max_depth, seed=seed, leafCol="leaf"
        )
        return cls._fit(estimator, train_df, space)


def _build_weighted_examples(encoded_df: DataFrame) -> DataFrame:
    """Aggregate identically encoded rows into examples with capped integer weights.

    The examples are partitioned and sorted by value, so their layout is deterministic.
    """
    keys = [*_BIN_COLUMNS, *_CODE_COLUMNS, LABEL_COLUMN]
    count = F.col("count")
    groups = materialize(encoded_df.groupBy(*keys).count())
    n_groups, n_rows = groups.agg(F.count("*"), F.sum(count)).first()
    max_weight = math.ceil(n_rows * MAX_EXAMPLE_FRACTION)
    return (
        groups.withColumn(
            "taken", F.explode(F.sequence(F.lit(0), count - 1, F.lit(max_weight)))
        )
        .withColumn("weight", F.least(count - F.col("taken"), F.lit(max_weight)))
        .repartition(max(MIN_TASKS, n_groups // EXAMPLES_PER_TASK), *keys, "taken")
        .sortWithinPartitions(*keys, "taken")
    )


def _nominal_metadata(n_values: int) -> dict:
    """Return metadata declaring a column's cardinality, which saves MLlib a pass over the data."""
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}
