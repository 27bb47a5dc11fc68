import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.range_coding import MAX_ALPHABET, decode_ids, encode_ids
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.runtime import session_settings
from tests.comparing import NO_BROADCAST_OR_COALESCE_CONF, assert_rows_equal
from tests.llm.corpus import documents, reference_token_ids, generate_text, vocabulary

FRAGMENTS = [
    *" \n\t\v\x1c\x01\u00a0\u0301.,'sdAΣ1é😀",
    "word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.mark.parametrize("file", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=200, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_cached_word_encoding_matches_full_text_tokenization(file, texts):
    ids, lengths = vocabulary(file).encode(pa.array(["sliced off", *texts])[1:])
    actual = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
    assert actual == [reference_token_ids(text, file) for text in texts]


@pytest.mark.parametrize("n_ids", [1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("alphabet", [1, 3, MAX_ALPHABET])
def test_range_coder_round_trip(n_ids, alphabet):
    ids = np.random.default_rng(n_ids).integers(0, alphabet, n_ids, np.uint32)
    assert np.array_equal(decode_ids(encode_ids(ids)), ids)


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_ids(np.array(ids, np.uint32))) / len(ids)

    rng, n = np.random.default_rng(0), 200_000
    # Four equally likely IDs need two bits each; coder lanes and model adaptation add about half a bit.
    assert 2 < bits_per_id(rng.choice([5, 900, 40_000, 7], n)) < 2.5
    assert bits_per_id(np.resize(rng.permutation(1000), n)) < 0.6
    # In this cycle an order-1 context predicts the next ID poorly, while order 2 mostly determines it.
    assert bits_per_id(np.resize(rng.integers(0, 128, 2000), n)) < 2


def test_token_file_index_lists_every_document_in_id_order(
    spark, corpus_dir, sample_rows
):
    index_df = queries.token_file_index(spark, corpus_dir).cache()
    encoded = [
        (doc_id, np.array(reference_token_ids(text), "<u4"))
        for doc_id, text in sample_rows
    ]
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded]
    assert_rows_equal(index_df.select("doc_id", "n_tokens", "ids_crc32"), expected)
    doc_ids, offsets, counts, _ = zip(*index_df.orderBy("start").collect())
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(offsets) == [0, *np.cumsum(counts)[:-1]]


@pytest.fixture(scope="module")
def many_blocks(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    docs_df = documents(spark, ((n, generate_text(n)) for n in reversed(range(90))))
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        write_token_files(docs_df, vocabulary(), output_dir, block_bytes=2000)
    return output_dir


def test_offsets_are_contiguous_across_blocks_and_shards(spark, many_blocks):
    blocks_df = spark.read.parquet(f"{many_blocks}/blocks")
    assert blocks_df.count() > len(list(Path(many_blocks, "blocks").glob("part-*"))) > 1
    ids = [np.array(reference_token_ids(generate_text(n)), "<u4") for n in range(90)]
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    expected = [(n, offsets[n], len(ids[n]), ids[n].tobytes()) for n in range(90)]
    assert_rows_equal(read_token_files(spark, many_blocks), expected)


@pytest.mark.parametrize(
    ("name", "damaged", "complaint"),
    # Synthetic corruption for this test.
    [
        ("payload", "overlay(payload PLACING x'00ff00' FROM 20)", "is damaged"),
        ("lengths", "reverse(lengths)", "does not decode to what was written"),
    ],
)
def test_reading_corrupt_block_raises(
    spark, many_blocks, folder, name, damaged, complaint
):
    blocks_df, shards_df = (
        spark.read.parquet(f"{many_blocks}/{subdir}") for subdir in ("blocks", "shards")
    )
    blocks_df.withColumn(name, F.expr(damaged)).coalesce(1).write.parquet(
        f"{folder}/blocks"
    )
    shards_df.write.parquet(f"{folder}/shards")
    with pytest.raises(PySparkException, match=complaint):
        read_token_files(spark, folder).collect()


def test_empty_input_writes_empty_files(spark, folder):
    write_token_files(documents(spark, []), vocabulary(), folder)
    assert read_token_files(spark, folder).collect() == []
