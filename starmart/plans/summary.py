"""Maintain a stored monthly summary incrementally, without re-aggregating existing facts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import InputError
from starmart.operators import views
from starmart.operators.shaping import union_and_sum
from starmart.runtime import concurrently, materialize
from starmart.schema import StarSchema
from starmart.sources.store import TableStore

MONTHLY_TOTALS = "monthly_totals"
MERGED_ROW_IDS = "merged_row_ids"


def publish_summary(star: StarSchema, summary_dir: str) -> None:
    """Publish the monthly summary of all facts in ``star`` and reset late-fact tracking."""
    store = TableStore(star.facts.sparkSession, summary_dir)
    zero = F.lit(0).cast("long")
    store.replace(
        MONTHLY_TOTALS, views.monthly_totals(star).withColumn("new_lines", zero)
    )
    store.entries.pop(MERGED_ROW_IDS, None)
    store.publish()


def add_facts(facts: DataFrame, star: StarSchema, store: TableStore) -> None:
    """Add facts to the stored totals, using the dimensions of ``star``. Does not publish."""
    monthly = views.monthly_totals(star._replace(facts=facts))
    monthly = monthly.withColumn("new_lines", F.col("n_lines"))
    if MONTHLY_TOTALS in store:
        monthly = union_and_sum(
            [store.read(MONTHLY_TOTALS), monthly], *views.MONTHLY_KEYS
        )
    store.replace(MONTHLY_TOTALS, monthly)


def merge_late_facts(staged: DataFrame, star: StarSchema, summary_dir: str) -> None:
    """Deduplicate the staged facts and merge those whose ``row_id`` is new to the summary.

    ``star`` is the snapshot the summary was built from. The merged row IDs are published together
    with the totals, so merging the same file is idempotent.
    """
    store = TableStore(staged.sparkSession, summary_dir)
    if MONTHLY_TOTALS not in store:
        raise InputError(f"{summary_dir} holds no summary to merge into")
    existing_ids = star.facts.select("row_id")
    if MERGED_ROW_IDS in store:
        existing_ids = existing_ids.unionByName(store.read(MERGED_ROW_IDS))
    late_facts = materialize(
        staged.dropna(subset="row_id")
        .distinct()
        .join(existing_ids, "row_id", "left_anti")
    )
    writes = [
        partial(add_facts, late_facts, star, store),
        partial(store.append, MERGED_ROW_IDS, late_facts.select("row_id")),
    ]
    concurrently(store.spark, writes)
    store.publish()


def read_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Return the monthly view plus ``new_lines``, the number of lines added incrementally."""
    return views.to_monthly_view(
        TableStore(spark, summary_dir).read(MONTHLY_TOTALS), "new_lines"
    )
