"""Table schemas for a training corpus."""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.lookups import estimated_bytes
from starmart.schema import INT, LONG, TEXT, Table
from starmart.sources.parquet import read_table

DOCUMENTS = Table.of(
    "documents", doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
LABELS = Table.of("labels", doc_id=LONG, quality=INT, toxic=INT)
BENCHMARK = Table.of("benchmark", item_id=LONG, text=TEXT)
PAGES = Table.of("pages", page_id=LONG, url=TEXT, html=TEXT)
CONVERSATIONS = Table.of("conversations", conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the input is too small to give each core a split."""
    documents = read_table(spark, data_dir, DOCUMENTS)
    parallelism = spark.sparkContext.defaultParallelism
    if estimated_bytes(documents) < parallelism * spark._jconf.filesOpenCostInBytes():
        return documents.repartition(parallelism)
    return documents
