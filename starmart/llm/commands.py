"""Prepare text for training from the command line. All tables are Parquet, and outputs must be new.

Exit status: 0 on success, 1 on failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart import cli
from starmart.llm.chat import format_conversations, filter_valid_conversations
from starmart.llm.compression_classifier import CompressionClassifier
from starmart.llm.decontamination import Benchmark
from starmart.llm.packing import (
    MAX_SEQUENCE_LENGTH,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from starmart.llm.quality_rules import keep_quality
from starmart.llm.secret_scan import redact_secrets
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.token_files import write_token_files
from starmart.llm.tokenizing import Vocabulary
from starmart.llm.toxicity import ToxicityClassifier
from starmart.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter

ARGUMENTS = {
    "docs": {"help": "rows of doc_id and text"},
    "labels": {"help": "rows of doc_id and a label of 0 or 1"},
    "label": {"help": "the column that holds the label"},
    "benchmark": {"help": "rows of item_id and text"},
    "labelled_urls": {"help": "rows of url and blocked"},
    "pages": {"help": "rows of page_id and url"},
    "turns": {"help": "rows of conv_id, turn, role and text"},
    "tokenizer": {"help": "the JSON file of a tokenizer, on this machine"},
    "model": {"help": "the model's folder"},
    "output": {"help": "the folder to write"},
    "host": {"help": "the column that names a document's host"},
    "shingle_words": {"type": int, "help": "words per shingle"},
    "max_distance": {"type": int, "help": "the most bits in which near copies differ"},
    "window": {"type": int, "help": "words in a row that count as a leak"},
    "cut_spans": {
        "action": "store_true",
        "help": "cut the passages and keep the documents",
    },
    "valid_only": {"action": "store_true", "help": "drop conversations with a fault"},
    "allow": {"nargs": "+", "help": "rules such as example.org/docs/"},
    "block": {"nargs": "+", "help": "rules such as example.org/"},
    "end_id": {"type": int, "help": "the id that follows every document"},
    "capacity": {"type": int, "help": "ids per sequence"},
}


def main(argv: Sequence[str] | None = None) -> int:
    return cli.run(cli.build_parser("starmart.llm", __doc__, COMMANDS, ARGUMENTS), argv)


def filter_quality(
    spark: SparkSession, docs: str, output: str, host: str = "source"
) -> None:
    """Remove boilerplate lines, and drop short, repetitive or boilerplate-heavy documents."""
    keep_quality(spark.read.parquet(docs), host=host).write.parquet(output)


def deduplicate(
    spark: SparkSession,
    docs: str,
    output: str,
    shingle_words: int = 4,
    max_distance: int = 4,
) -> None:
    """Keep one document from each cluster of exact and near duplicates."""
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(docs), shingle_words, max_distance
    )
    deduplicated_df.write.parquet(output)


def decontaminate(
    spark: SparkSession,
    docs: str,
    benchmark: str,
    output: str,
    window: int = 10,
    cut_spans: bool = False,
) -> None:
    """Drop documents that share n-grams with a benchmark, or remove only the matching spans."""
    ngram_index = Benchmark(spark.read.parquet(benchmark), window)
    decontaminate_fn = (
        ngram_index.cut_spans if cut_spans else ngram_index.drop_documents
    )
    decontaminate_fn(spark.read.parquet(docs)).write.parquet(output)


def redact(spark: SparkSession, docs: str, output: str) -> None:
    """Replace passwords, keys and signed tokens with a redaction marker."""
    redact_secrets(spark.read.parquet(docs)).write.parquet(output)


def train_quality(
    spark: SparkSession, docs: str, labels: str, model: str, label: str = "quality"
) -> None:
    """Train the compression classifier, where label 1 means high quality."""
    classifier = CompressionClassifier.fit(
        spark.read.parquet(docs), _read_labels(spark, labels, label)
    )
    classifier.save(spark, model)


def score_quality(spark: SparkSession, model: str, docs: str, output: str) -> None:
    """Write each document's probability of being high quality."""
    CompressionClassifier.load(spark, model).score(
        spark.read.parquet(docs)
    ).write.parquet(output)


def train_toxicity(
    spark: SparkSession, docs: str, labels: str, model: str, label: str = "toxic"
) -> None:
    """Train the toxicity classifier and print each voter's estimated precision and recall."""
    classifier = ToxicityClassifier.fit(
        spark.read.parquet(docs), _read_labels(spark, labels, label)
    )
    classifier.save(spark, model)
    estimates = zip(
        classifier.voters.names,
        classifier.label_model.precision,
        classifier.label_model.recall,
    )
    for name, precision, recall in estimates:
        print(f"{name}: precision {precision:.2f}, recall {recall:.2f}")


def score_toxicity(spark: SparkSession, model: str, docs: str, output: str) -> None:
    """Write each document's probability of being toxic."""
    ToxicityClassifier.load(spark, model).score(spark.read.parquet(docs)).write.parquet(
        output
    )


def train_urls(spark: SparkSession, labelled_urls: str, model: str) -> None:
    """Train the URL filter."""
    UrlFilter.fit(spark.read.parquet(labelled_urls)).save(model)


def judge_urls(
    spark: SparkSession,
    model: str,
    pages: str,
    output: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
) -> None:
    """Classify each page with the allow and block rules, falling back to the model."""
    rules = [Rule.named(ALLOW, name) for name in allow] + [
        Rule.named(BLOCK, name) for name in block
    ]
    UrlFilter.load(model).judge(spark.read.parquet(pages), rules).write.parquet(output)


def format_chat(
    spark: SparkSession, turns: str, output: str, valid_only: bool = False
) -> None:
    """Write conversations as text segments with a loss mask."""
    formatted_df = format_conversations(spark.read.parquet(turns))
    (
        filter_valid_conversations(formatted_df) if valid_only else formatted_df
    ).write.parquet(output)


def tokenize(
    spark: SparkSession, docs: str, tokenizer: str, end_id: int, output: str
) -> None:
    """Write the corpus as range-coded token files."""
    vocabulary = Vocabulary.load(tokenizer, end_id, folder=".")
    write_token_files(spark.read.parquet(docs), vocabulary, output)


def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    output: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> None:
    """Write the corpus as packed training sequences."""
    vocabulary = Vocabulary.load(tokenizer, end_id, folder=".")
    pieces_df = split_documents(spark.read.parquet(docs), vocabulary, capacity)
    assemble_sequences(pack_pieces(pieces_df, capacity)).write.parquet(output)


COMMANDS = (
    filter_quality,
    deduplicate,
    decontaminate,
    redact,
    train_quality,
    score_quality,
    train_toxicity,
    score_toxicity,
    train_urls,
    judge_urls,
    format_chat,
    tokenize,
    pack,
)


def _read_labels(spark: SparkSession, path: str, label: str) -> DataFrame:
    return spark.read.parquet(path).select("doc_id", label).toDF("doc_id", "label")
