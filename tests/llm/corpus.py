"""Builders for small test corpora. All words and IDs are synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starmart.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from starmart.llm.tokenizing import Vocabulary

# Column names that the operators use internally.
CLASHING_NAMES = (
    """row key words lines clean hash text_hash host_hash new_text label weight score
    length start spans fingerprint kept shard ids serial position features host path
    _salt""".split()
)
SYLLABLES = "ba ko ri mun tel sha vo ni dre lu pé gast".split()


def generate_text(seed: object, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


# Null, empty, blank, unusual and very long texts; null, duplicate and extreme IDs; a duplicate row.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f\n"),
    (
        903,
        "İSTANBUL ΟΔΟΣ e\u0301 😀\u00a0x\u2028y\x85z \x00\x01 \x1c it's <|endoftext|>, a.b,c...",
    ),
    (904, generate_text("long", 30_000)),
    (905, "x" * 20_000),
    (None, generate_text("nameless")),
    (None, None),
    (906, generate_text("one")),
    (906, generate_text("another")),
    (907, generate_text("twice")),
    (907, generate_text("twice")),
    (-(2**63), "lowest"),
    (2**63 - 1, ". highest id of all"),
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (doc_id, text[, source]) rows, adding the ``CLASHING_NAMES`` columns."""
    docs = table(spark, "doc_id long, text string, source string", rows)
    return with_clashing_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


@cache
def vocabulary(file: str = TOKENIZER_FILE) -> Vocabulary:
    return Vocabulary.load(file, EOS_TOKEN_ID)


def reference_token_ids(text: str | None, file: str = TOKENIZER_FILE) -> list[int]:
    """Encode the whole text in a single tokenizer call and return its token IDs, ending in EOS."""
    return [
        *_tokenizer(file).encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary(file).definition)
