"""Validation of prediction requests against the constraints of the dashboard's form."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.ml.features import CATEGORICAL_COLUMNS, has_all_inputs
from starmart.ml.scoring import DISCOUNT_STEPS, deduplicate_requests
from starmart.operators.lookups import Lookups
from starmart.operators.numbering import with_position

ACCEPTED = "accepted"
# The form's limits on the numeric fields of a request.
DISCOUNT_TOLERANCE = 1e-9
QUANTITY_RANGE = (1, 20)
MIN_SALES = 1


def verdicts(
    requests: DataFrame, form_options: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Return the first invalid field, or 'accepted', for each request and each filter with a form.

    Allowed values come from ``panels.form_options`` and ``panels.subcategories``. A request with
    a missing input is 'incomplete'. Numeric fields are validated first, once for all filters.
    """
    validated = deduplicate_requests(requests).select(
        "request_id", *CATEGORICAL_COLUMNS, _numeric_rejection_reason()
    )
    df = _replicate_per_filter(validated, form_options.select("filter_id").distinct())

    def get_allowed_values(field: str) -> DataFrame:
        if field == "sub_category":
            return subcategories
        options = form_options.filter(F.col("field") == field)
        return options.select("filter_id", F.col("value").alias(field))

    lookups = Lookups(df, "request_id")
    for field in CATEGORICAL_COLUMNS:
        allowed_values = get_allowed_values(field)
        flagged = allowed_values.withColumn(f"offers_{field}", F.lit(True))
        df = lookups.join(df, flagged, *allowed_values.columns, how="left")
    categorical_reasons = (
        F.when(F.isnull(f"offers_{field}"), field) for field in CATEGORICAL_COLUMNS
    )
    verdict = F.coalesce("refused_number", *categorical_reasons, F.lit(ACCEPTED))
    return df.select("filter_id", "request_id", verdict.alias("verdict"))


def _numeric_rejection_reason() -> Column:
    step_distance = F.least(
        *(F.abs(F.col("discount") - percent / 100) for percent in DISCOUNT_STEPS)
    )
    return (
        F.when(~has_all_inputs(), "incomplete")
        .when(step_distance > DISCOUNT_TOLERANCE, "discount")
        .when(~F.col("quantity").between(*QUANTITY_RANGE), "quantity")
        .when(F.col("sales") < MIN_SALES, "sales")
        .alias("refused_number")
    )


def _replicate_per_filter(requests: DataFrame, filters: DataFrame) -> DataFrame:
    """Replicate each request once per filter, exploding it within its own partition."""
    indexed_filters = with_position(filters, ["filter_id"])
    positions = F.explode(F.sequence(F.lit(1), F.lit(indexed_filters.count())))
    exploded = requests.withColumn("position", positions)
    return (
        Lookups(exploded, "request_id")
        .join(exploded, indexed_filters, "position")
        .drop("position")
    )
