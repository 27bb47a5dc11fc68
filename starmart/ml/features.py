"""Training data preparation, feature encoding and standardization."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.lookups import Lookups
from starmart.operators.numbering import with_position
from starmart.operators.shaping import constant_rows, named, struct_array, union_and_sum
from starmart.runtime import materialize

NUMERIC_COLUMNS = ("discount", "quantity", "sales")
CATEGORICAL_COLUMNS = ("category", "sub_category", "ship_mode", "region")
INPUT_COLUMNS = NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
LABEL_COLUMN = "is_profit"
FEATURES_COLUMN = "features"

FEATURE_ORDER = ("input_no", "level")
FEATURES_TABLE = "features"
POSITION_COLUMNS = tuple(f"{name}_position" for name in CATEGORICAL_COLUMNS)


def has_all_inputs() -> Column:
    return reduce(and_, map(F.isnotnull, INPUT_COLUMNS))


def profit_label() -> Column:
    """Return the label column: 1 if profit is non-negative, otherwise 0."""
    return F.when(F.col("profit") >= 0, 1).otherwise(0).alias(LABEL_COLUMN)


def model_rows(lines: DataFrame) -> DataFrame:
    """Drop order lines with missing inputs and select ``row_id``, the inputs and the label."""
    return lines.dropna(subset=INPUT_COLUMNS).select(
        "row_id", *INPUT_COLUMNS, profit_label()
    )


def with_balanced_weight(rows: DataFrame) -> DataFrame:
    """Add a ``weight`` column that balances the classes present and has a mean of 1."""
    counts = rows.agg(
        *(F.count_if(F.col(LABEL_COLUMN) == label) for label in (0, 1))
    ).first()
    n_classes = sum(count > 0 for count in counts)
    weights = [sum(counts) / (n_classes * count) if count else 0.0 for count in counts]
    return rows.withColumn("weight", F.get(F.lit(weights), LABEL_COLUMN))


def compute_feature_statistics(
    rows: DataFrame, is_training: Column | None = None
) -> DataFrame:
    """Return one row of statistics per numeric column and per one-hot encoded categorical level.

    ``n_rows`` counts the rows that have the feature. ``mean`` and ``scale`` (the population
    standard deviation, or 1 if the feature is ``constant``) use the training rows only.
    Sorting by ``FEATURE_ORDER`` gives the order of the feature vector.
    """
    null_level = F.lit(None).cast("string")
    entries = struct_array(
        (
            {
                "input_no": index,
                "level": null_level,
                "value": F.col(name).cast("double"),
            }
            if name in NUMERIC_COLUMNS
            else {"input_no": index, "level": F.col(name), "value": 1.0}
        )
        for index, name in enumerate(INPUT_COLUMNS)
    )
    is_training = F.lit(True) if is_training is None else is_training
    train_value = F.when(F.col("is_training"), F.col("value"))
    stats_df = materialize(
        rows.select(is_training.alias("is_training"), F.inline(entries))
        .groupBy(*FEATURE_ORDER)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(train_value).alias("n_trained"),
            F.avg(train_value).alias("mean"),
            F.when(
                F.min(train_value) < F.max(train_value), F.stddev_pop(train_value)
            ).alias("deviation"),
        )
    )
    is_numeric = F.isnull("level")
    frequency = F.try_divide(
        "n_trained", stats_df.filter("input_no = 0").select("n_trained").scalar()
    )
    stddev = F.when(is_numeric, F.col("deviation")).otherwise(
        F.sqrt(frequency * (1 - frequency))
    )
    is_constant = F.coalesce(stddev == 0, F.lit(True))
    column_name = F.get(F.lit(list(INPUT_COLUMNS)), "input_no")
    return stats_df.select(
        "input_no",
        F.concat_ws("_", column_name, "level").alias("name"),
        column_name.alias("column"),
        "level",
        "n_rows",
        F.when(is_numeric, F.col("mean")).otherwise(frequency).alias("mean"),
        F.when(is_constant, 1.0).otherwise(stddev).alias("scale"),
        is_constant.alias("constant"),
    )


def build_vocabulary(rows: DataFrame) -> DataFrame:
    """Return each feature with its ``position`` in the vector, with no limit on cardinality.

    The three numeric features are included even if the input is empty.
    """
    observed_df = compute_feature_statistics(rows).select(
        *FEATURE_ORDER, "name", "n_rows"
    )
    defaults = (
        {"input_no": i, "name": name, "n_rows": 0}
        for i, name in enumerate(NUMERIC_COLUMNS)
    )
    vocab_df = union_and_sum(
        [observed_df, constant_rows(rows.sparkSession, defaults)],
        *FEATURE_ORDER,
        "name",
    )
    return with_position(vocab_df, FEATURE_ORDER, start=0).select(
        F.col("position").cast("int"), F.col("name").alias("feature_name"), "n_rows"
    )


@dataclass(frozen=True)
class FeatureSpace:
    """A model's features and the statistics used to standardize them.

    ``table`` has one row per feature, with its ``position`` in the vector. Input rows are encoded
    by joining to it, so categorical cardinality is not limited. ``numbers`` maps each of the three
    numeric features to its mean and scale.
    """

    table: DataFrame
    size: int
    n_varying: int
    n_rows: int
    numbers: dict[str, tuple[float | None, float]]

    @classmethod
    def fit(cls, rows: DataFrame, is_training: Column | None = None) -> "FeatureSpace":
        """Fit categorical levels on all rows and scaling statistics on the training rows."""
        indexed_df = with_position(
            compute_feature_statistics(rows, is_training), FEATURE_ORDER, start=0
        )
        return cls._of(indexed_df.withColumn("position", F.col("position").cast("int")))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FeatureSpace":
        return cls._of(spark.read.parquet(f"{folder}/{FEATURES_TABLE}"))

    def save(self, folder: str) -> None:
        self.table.write.parquet(f"{folder}/{FEATURES_TABLE}")

    def with_levels(self, rows: DataFrame) -> DataFrame:
        """Add ``<name>_position`` and ``<name>_scale`` for each categorical column.

        Both are null for unseen levels. The first column of ``rows`` should be a key.
        """
        tables = {
            name: self.table.filter(F.col("column") == name).select(
                F.col("level").alias(name),
                *(
                    F.col(field).alias(f"{name}_{field}")
                    for field in ("position", "scale")
                ),
            )
            for name in CATEGORICAL_COLUMNS
        }
        joined_df = rows
        lookups = Lookups(rows, rows.columns[0]).expecting(tables)
        for name, lookup_df in tables.items():
            joined_df = lookups.join(joined_df, lookup_df, name, how="left")
        return joined_df.select(*dict.fromkeys(rows.columns + joined_df.columns))

    def with_vector(self, rows: DataFrame) -> DataFrame:
        """Add the unscaled sparse vector as a struct of ``size``, ``indices`` and ``values``."""
        indicators = F.array_compact(F.array(*POSITION_COLUMNS))
        vector = {
            "size": self.size,
            "indices": F.concat(F.lit(list(range(len(NUMERIC_COLUMNS)))), indicators),
            "values": F.concat(
                F.array(*NUMERIC_COLUMNS),
                F.array_repeat(F.lit(1.0), F.size(indicators)),
            ),
        }
        return self.with_levels(rows).select(
            *rows.columns, F.struct(*named(vector)).alias(FEATURES_COLUMN)
        )

    def standardized(self, rows: DataFrame, key: str) -> DataFrame:
        """Return one row per input row and feature, with the raw ``value`` and ``scaled`` value."""
        entries = F.map_from_arrays(
            f"{FEATURES_COLUMN}.indices", f"{FEATURES_COLUMN}.values"
        ).alias("entries")
        positions = F.explode(F.sequence(F.lit(0), F.lit(self.size - 1))).alias(
            "position"
        )
        value = F.coalesce(F.try_element_at("entries", "position"), F.lit(0.0)).alias(
            "value"
        )
        scaled = (F.col("value") - F.col("mean")) / F.col("scale")
        return (
            self.with_vector(rows)
            .select(key, entries)
            .select("*", positions)
            .select(key, "position", value)
            .join(self.table, "position")
            .select(
                key,
                F.col("name").alias("feature_name"),
                "value",
                scaled.alias("scaled"),
            )
        )

    @classmethod
    def _of(cls, table: DataFrame) -> "FeatureSpace":
        numeric_struct = F.when(F.isnull("level"), F.struct("name", "mean", "scale"))
        count_exprs = (
            F.count("*"),
            F.count_if(~F.col("constant")),
            F.zeroifnull(F.max("n_rows")),
        )
        *counts, numeric_stats = table.agg(
            *count_exprs, F.collect_list(numeric_struct)
        ).first()
        return cls(
            table, *counts, {name: (mean, scale) for name, mean, scale in numeric_stats}
        )
