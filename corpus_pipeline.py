"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first four preserve the input columns. Null text is treated as empty, so the first stage filters it
out. The second stage removes duplicate rows. All stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.decontamination import Benchmark
from starmart.llm.packing import split_documents, pack_pieces
from starmart.llm.quality_rules import keep_quality
from starmart.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from starmart.llm.secret_scan import redact_secrets
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.tables import BENCHMARK, read_documents
from starmart.llm.tokenizing import Vocabulary
from starmart.runtime import Scratch, materialize
from starmart.sources.parquet import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents."""
    return keep_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram or an entire item from the benchmark."""
    return Benchmark(read_table(spark, sf_dir, BENCHMARK)).drop_documents(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, without dropping any documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, checksum and packed sequence position of each document chunk."""
    chunks = split_documents(docs, Vocabulary.load(TOKENIZER_FILE, EOS_TOKEN_ID))
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, retaining each stage's Parquet output until the next stage completes."""
    docs = read_documents(spark, sf_dir)
    previous_scratch = Scratch()
    for _, stage in STAGES:
        with Scratch() as scratch:
            docs = materialize(stage(spark, docs, sf_dir))
        previous_scratch.release()
        previous_scratch = scratch
    return docs
