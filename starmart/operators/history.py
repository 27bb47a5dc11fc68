"""Product attribute history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.schema import PRODUCTS


def build_product_history(lines: DataFrame) -> DataFrame:
    """Return one row per product and ``version``, valid until the next version starts.

    Expects parsed dates and drops lines with a null product or date. Each day takes the attributes
    of its last line in file order. Any change from the previous day (compared null-safely) starts
    a new version, even a revert. ``n_lines`` counts all lines dated in the validity period.

    Lines are first aggregated to one row per product and day, so the size of a window partition
    depends on the number of days rather than on sales volume.
    """
    latest_attributes = F.max_by(F.struct(*PRODUCTS.attributes), "line_id").alias(
        "description"
    )
    daily_snapshots = (
        lines.dropna(subset=[PRODUCTS.key, "order_date"])
        .groupBy(PRODUCTS.key, "order_date")
        .agg(latest_attributes, F.count("*").alias("n_lines"))
    )
    product_window = Window.partitionBy(PRODUCTS.key).orderBy("order_date")
    has_changed = ~F.col("description").eqNullSafe(
        F.lag("description").over(product_window)
    )
    versions = (
        daily_snapshots.withColumn("changed", has_changed)
        .withColumn("version", F.count_if("changed").over(product_window).cast("int"))
        .select("*", "description.*")
        .groupBy(PRODUCTS.key, "version", *PRODUCTS.attributes)
        .agg(F.min("order_date").alias("valid_from"), F.sum("n_lines").alias("n_lines"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(PRODUCTS.key).orderBy("version")
    )
    return versions.withColumn("valid_to", valid_to).select(
        PRODUCTS.key,
        "version",
        *PRODUCTS.attributes,
        "valid_from",
        "valid_to",
        "n_lines"
    )
