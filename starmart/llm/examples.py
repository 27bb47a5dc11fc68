"""Bounded, deterministic sampling of labelled texts for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import text_or_empty
from starmart.operators.shaping import union_all
from starmart.runtime import materialize


def aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return the mean ``label`` per ``doc_id``, ignoring rows where either is null."""
    non_null_df = labels.select("doc_id", "label").dropna()
    return non_null_df.groupBy("doc_id").agg(F.avg("label").alias("label"))


def sample_examples(
    docs: DataFrame, labels: DataFrame, join_key: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct, untruncated texts with a ``label`` and ``weight``.

    ``labels`` has one label in [0, 1] per ``join_key``. Sampling is hash-based and stratified at a
    threshold of 0.5, with an equal quota per class so that the minority class is well represented.
    The weights restore the original class proportions.
    """
    class_filters = (F.col("label") < 0.5, F.col("label") >= 0.5)
    max_per_class = max_examples // 2
    class_counts = labels.agg(*map(F.count_if, class_filters)).first()
    sampled_labels_df = union_all(
        labels.filter(class_filter)
        .orderBy(F.xxhash64(join_key), join_key)
        .limit(max_per_class)
        .withColumn("weight", F.lit(max(1.0, class_count / max_per_class)))
        for class_filter, class_count in zip(class_filters, class_counts)
    )
    return materialize(
        docs.select(join_key, text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels_df), join_key)
        .groupBy(join_key, "label", "weight")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.avg("label").alias("label"), F.avg("weight").alias("weight"))
    )


def collect_examples(examples_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect examples to the driver in hash order, up to ``max_bytes`` of text.

    Texts larger than one eighth of ``max_bytes`` are skipped.
    """
    sized_df = examples_df.withColumns(
        {"hash": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    eligible_df = sized_df.filter(F.col("size") <= max_bytes // 8)
    size_table = eligible_df.select("hash", "size").toArrow().sort_by("hash")
    n_selected = np.searchsorted(
        np.cumsum(size_table["size"].to_numpy()), max_bytes, side="right"
    )
    if n_selected < len(size_table):
        eligible_df = eligible_df.filter(
            F.col("hash") < size_table["hash"][n_selected].as_py()
        )
    return eligible_df.toArrow().sort_by("hash")
