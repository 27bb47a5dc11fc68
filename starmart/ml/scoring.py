"""Profitability scoring for planned order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.ml.features import (
    CATEGORICAL_COLUMNS,
    INPUT_COLUMNS,
    NUMERIC_COLUMNS,
    has_all_inputs,
)
from starmart.ml.models import Classifier
from starmart.runtime import get_parallelism
from starmart.schema import BOOLEAN, DOUBLE, INT, LONG, TEXT, Table

PREDICTIONS = Table.of(
    "answers",
    request_id=LONG,
    scored=BOOLEAN,
    prediction=INT,
    verdict=TEXT,
    confidence_pct=DOUBLE,
)
# Allowed discounts for a planned order line, in percent.
DISCOUNT_STEPS = range(0, 91, 5)


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one row of model inputs per ``request_id``, dropping duplicate deliveries."""
    return requests.select("request_id", *INPUT_COLUMNS).dropDuplicates(["request_id"])


def filter_complete_requests(requests: DataFrame) -> DataFrame:
    """Drop requests with missing model inputs and deduplicate the rest."""
    return deduplicate_requests(requests.dropna(subset=INPUT_COLUMNS))


def answer(model: Classifier, requests: DataFrame) -> DataFrame:
    """Return each request's predicted class and the probability of that class in percent.

    A request with a missing input is returned with ``scored`` set to false and null outputs.
    """
    flagged = deduplicate_requests(requests).withColumn("scored", has_all_inputs())
    # Fill missing inputs with placeholders so that the model handles all rows in one pass.
    predictions = model.predict(
        flagged.fillna(0, NUMERIC_COLUMNS).fillna("", CATEGORICAL_COLUMNS)
    )
    is_profitable = F.col("prediction") == 1
    probability = F.col("probability")
    outputs = {
        "prediction": F.col("prediction"),
        "verdict": F.when(is_profitable, "PROFITABLE").otherwise("LOSS"),
        "confidence_pct": F.when(is_profitable, probability).otherwise(1 - probability)
        * 100,
    }
    masked_outputs = {
        name: F.when(F.col("scored"), value) for name, value in outputs.items()
    }
    return predictions.withColumns(masked_outputs).select(*PREDICTIONS.columns)


def sweep_discounts(
    model: Classifier,
    requests: DataFrame,
    discount_pcts: Sequence[int] = DISCOUNT_STEPS,
) -> DataFrame:
    """Score each complete request at every discount, holding its other inputs constant."""
    repartitioned = filter_complete_requests(requests).repartition(
        get_parallelism(requests.sparkSession)
    )
    variants = repartitioned.withColumn(
        "discount_pct", F.explode(F.lit(list(discount_pcts)))
    ).select(
        F.struct("request_id", "discount_pct").alias("variant"),
        (F.col("discount_pct") / 100).alias("discount"),
        *(name for name in INPUT_COLUMNS if name != "discount"),
    )
    return model.predict(variants).select("variant.*", "prediction", "probability")
