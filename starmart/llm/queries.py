"""Predefined queries that take ``(spark, data_dir)`` and run each operator on a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.compression_classifier import CompressionClassifier
from starmart.llm.decontamination import Benchmark
from starmart.llm.packing import split_documents, pack_pieces
from starmart.llm.quality_rules import judge_quality
from starmart.llm.simhash import near_duplicates
from starmart.llm.tables import BENCHMARK, DOCUMENTS, LABELS, read_documents
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizing import Vocabulary
from starmart.llm.toxicity import ToxicityClassifier
from starmart.runtime import scratch_folder
from starmart.sources.parquet import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the token files and return each document's offset, token count and checksum."""
    folder = scratch_folder(spark, "tokens")
    vocabulary = Vocabulary.load(TOKENIZER_FILE, EOS_TOKEN_ID)
    write_token_files(read_table(spark, data_dir, DOCUMENTS), vocabulary, folder)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token id checksum and position in a training sequence."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, EOS_TOKEN_ID)
    pieces = split_documents(read_documents(spark, data_dir), vocabulary)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, holding out a third of the labels from training."""
    return _scores(spark, data_dir, CompressionClassifier, "quality", _in_fold(1, of=3))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training."""
    return _scores(spark, data_dir, ToxicityClassifier, "toxic", _in_fold(0, of=5))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, verdict and boilerplate counts."""
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize benchmark contamination per document: overlapping words and matched items."""
    benchmark = Benchmark(read_table(spark, data_dir, BENCHMARK))
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return benchmark.find_in(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _scores(
    spark: SparkSession,
    data_dir: str,
    classifier_cls: type[CompressionClassifier | ToxicityClassifier],
    label_col: str,
    is_held_out: Column,
) -> DataFrame:
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, LABELS)
    model = classifier_cls.fit(
        docs, labels.filter(~is_held_out).withColumnRenamed(label_col, "label")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )
