"""Monitor a model by comparing its predictions with the actual outcomes of later order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_date
from starmart.ml import metrics
from starmart.ml.features import (
    INPUT_COLUMNS,
    LABEL_COLUMN,
    POSITION_COLUMNS,
    profit_label,
)
from starmart.ml.models import Classifier
from starmart.operators.shaping import named


def monthly_outcomes(model: Classifier, lines: DataFrame) -> DataFrame:
    """Return monthly confusion matrix counts and accuracy for order lines with no missing inputs.

    Lines with a missing or unparseable date form one group. ``n_unseen`` counts the lines with a
    categorical level that is not in the model's feature space. An increase in that count or a drop
    in accuracy indicates that the model needs retraining.
    """
    date = parse_date(F.col("order_date")).alias("date")
    labeled_df = lines.dropna(subset=INPUT_COLUMNS).select(
        "line_id", *INPUT_COLUMNS, date, profit_label()
    )
    scored_df = model.space.with_levels(model.predict(labeled_df))
    aggregates = {
        "n_lines": F.count("*"),
        "n_loss": F.count_if(F.col(LABEL_COLUMN) == 0),
        "n_unseen": F.count_if(F.greatest(*map(F.isnull, POSITION_COLUMNS))),
        **metrics.confusion_aggregates(),
    }
    by_month = scored_df.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month")
    )
    return metrics.with_accuracy(by_month.agg(*named(aggregates)))
