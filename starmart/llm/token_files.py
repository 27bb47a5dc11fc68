"""Store a corpus as a single stream of token ids, range coded in independently decodable blocks.

Token files are stored as two Parquet tables, so Spark's commit protocol handles task retries and
any storage backend works. ``blocks`` has one row per group of consecutive whole documents, with
their ids and lengths, the encoded payload and two checksums. ``shards`` is written last and holds
the start offset of each task's blocks.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.errors import InputError
from starmart.llm.batches import SLICE_BYTES, Batches, iter_text_slices
from starmart.llm.columns import text_or_empty
from starmart.llm.range_coding import decode_ids, encode_ids
from starmart.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, ids_to_binary
from starmart.runtime import ship_package

BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "start_in_shard": pa.int64(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "content_crc32": pa.int64(),
        "payload_crc32": pa.int64(),
        "payload": pa.binary(),
    }
)
# Parquet's defaults are tuned for small rows. These options buffer only a few blocks at a time.
WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, block_bytes: int = SLICE_BYTES
) -> None:
    """Write all token ids in ``doc_id`` order, one block per roughly ``block_bytes`` of text.

    Null or empty text is encoded as just the EOS token. Null ids sort last, ties are broken by text
    hash, and duplicate rows are preserved. Other columns are ignored, and empty input produces
    files with no documents. Existing token files are never overwritten.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(
            partial(_encode_shard, vocabulary, block_bytes),
            from_arrow_schema(BLOCK_SCHEMA),
        )
    )
    blocks.write.options(**WRITE_OPTIONS).parquet(f"{folder}/blocks")
    shards = _blocks(spark, folder).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shards.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A corrupt block fails the job.
    """
    ship_package(spark)
    shards = spark.read.schema("shard int, shard_start long").parquet(
        f"{folder}/shards"
    )
    blocks_with_offsets = _blocks(spark, folder).join(shards, "shard")
    return blocks_with_offsets.mapInArrow(
        _decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(
        f"{folder}/blocks"
    )


def _encode_shard(
    vocabulary: Vocabulary, block_bytes: int, batches: Batches
) -> Batches:
    offset = 0
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], block_bytes):
            ids, lengths = vocabulary.encode(batch["text"][row_slice])
            payload = encode_ids(ids)
            block = {
                "shard": batch["shard"][0].as_py(),
                "start_in_shard": offset,
                "n_ids": len(ids),
                "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                "lengths": lengths,
                "content_crc32": _content_crc32(ids, lengths),
                "payload_crc32": zlib.crc32(payload),
                "payload": payload,
            }
            yield pa.RecordBatch.from_pylist([block], BLOCK_SCHEMA)
            offset += len(ids)


def _decode_blocks(batches: Batches) -> Batches:
    for batch in batches:
        yield from map(_decode_block, batch.to_struct_array())


def _decode_block(block: pa.StructScalar) -> pa.RecordBatch:
    start = block["shard_start"].as_py() + block["start_in_shard"].as_py()
    payload = block["payload"].as_py()
    lengths = block["lengths"].values.to_numpy()
    if zlib.crc32(payload) != block["payload_crc32"].as_py():
        raise InputError(f"the block at token {start} is damaged")
    ids = decode_ids(payload)
    if _content_crc32(ids, lengths) != block["content_crc32"].as_py():
        raise InputError(
            f"the block at token {start} does not decode to what was written"
        )
    return pa.record_batch(
        {
            "doc_id": block["doc_ids"].values,
            "start": start + np.cumsum(lengths) - lengths,
            "n_tokens": lengths,
            "ids": ids_to_binary(ids, lengths),
        }
    )


def _content_crc32(ids: np.ndarray, lengths: np.ndarray) -> int:
    return zlib.crc32(
        np.ascontiguousarray(ids, TOKEN_ID_DTYPE), zlib.crc32(lengths.astype("<i8"))
    )
