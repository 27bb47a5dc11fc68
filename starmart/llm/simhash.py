"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints are within Hamming distance k, one of their k // 2 + 1 segments differs in at
most one bit. Fingerprints that share a segment form a bucket. Each bucket is indexed under every
variant of its segment with one bit replaced by a wildcard, so an equi-join finds buckets that are
one bit apart. Candidates are verified per bucket pair, and each task emits only a spanning forest
of the resulting edges. Fingerprints are deduplicated before the search, and skewed buckets are
split across multiple tasks.
"""

from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starmart.llm.batches import Batches, apply_text_udf
from starmart.llm.columns import document_key, row_struct
from starmart.llm.components import find_connected_components
from starmart.operators.lookups import Lookups
from starmart.operators.shaping import struct_array
from starmart.runtime import materialize, ship_package

FINGERPRINT_BITS = 64
SEED = 42
CHUNK_SIZE = 512
# Chunk pairs with at most this many comparisons are prefiltered in the join, which avoids sending
# non-matches to Python.
SCREENED_PAIRS = 64
PAIRS_PER_BATCH = 1 << 18


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. Rows with a null id are
    included, but ``component_id`` is null only if the component has no non-null id.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle
    forms a single shingle. Null or blank text has fingerprint 0 and is matched like any other.
    Duplicate rows are preserved, other columns are ignored and empty input returns no rows.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    components = _with_canonical_key(fingerprints, max_distance)
    component_ids = materialize(
        components.select("fingerprint", F.col("key.doc_id").alias("component_id"))
    )
    doc_fingerprints = fingerprints.select("key.doc_id", "fingerprint")
    joined = Lookups(doc_fingerprints, "doc_id").join(
        doc_fingerprints, component_ids, "fingerprint"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the row with the smallest id from each ``near_duplicates`` component, unchanged."""
    components = _with_canonical_key(
        _fingerprint_documents(docs, shingle_words), max_distance
    )
    # The rows are sorted by key anyway, so broadcasting one key per document would save nothing.
    canonical_keys = materialize(
        components.filter("fingerprint = root").select("key")
    ).hint("merge")
    # Match the stored key type so the join needs no cast and reuses the aggregation's shuffle.
    key = document_key().cast(canonical_keys.schema["key"].dataType)
    keyed_docs = docs.select(row_struct(), key.alias("key"))
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    ship_package(fingerprints.sparkSession)
    chunks = _chunk_buckets(fingerprints, max_distance // 2 + 1, chunk_size)
    wildcards = F.explode(F.sequence("first_bit", "last_bit")).alias("wildcard")
    wildcard_mask = F.expr("shiftleft(1L, wildcard)")
    variants = chunks.select("segment", "members", wildcards).select(
        "wildcard",
        F.col("segment").bitwiseOR(wildcard_mask).alias("signature"),
        (F.col("segment").bitwiseAND(wildcard_mask) != 0).alias("bit_set"),
        "members",
    )
    # Spark estimates the variants' size from the compressed chunks, but each chunk explodes to one
    # row per segment bit. Without the merge hints, it would collect millions of rows to broadcast.
    adjacent_bucket_pairs = (
        variants.filter("bit_set")
        .withColumnRenamed("members", "others")
        .join(variants.filter("NOT bit_set").hint("merge"), ["wildcard", "signature"])
    )
    pairable_chunks = chunks.filter("n_chunks > 1 OR size(members) > 1")
    same_bucket_pairs = (
        pairable_chunks.withColumnsRenamed(
            {"members": "others", "chunk": "other_chunk"}
        )
        .join(pairable_chunks.hint("merge"), ["first_bit", "segment"])
        .filter("chunk <= other_chunk")
    )
    chunk_pairs = adjacent_bucket_pairs.select("members", "others").union(
        same_bucket_pairs.select("members", "others")
    )
    candidates = chunk_pairs.filter(
        f"size(members) * size(others) > {SCREENED_PAIRS} "
        f"OR exists(members, a -> exists(others, b -> bit_count(a ^ b) <= {max_distance}))"
    )
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "node long, other long"
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = apply_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, shingle_words), "long"
    )
    return materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row_bits, text in zip(bits, texts.cast(pa.binary()).to_pylist()):
        if words := text.lower().split():
            shifted_words = (
                words[offset:] for offset in range(min(shingle_words, len(words)))
            )
            shingles = map(b" ".join, zip(*shifted_words))
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
            hash_bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, FINGERPRINT_BITS
            )
            row_bits[:] = hash_bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _with_canonical_key(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's ``root`` and canonical ``key``."""
    sort_key = F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_connected_components(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    components = distinct_fingerprints.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    canonical_keys = components.groupBy("root").agg(F.min("first")["key"].alias("key"))
    return components.drop("first").join(canonical_keys, "root")


def _chunk_buckets(
    fingerprints: DataFrame, n_segments: int, chunk_size: int
) -> DataFrame:
    """Return each bucket's ``members``, split into chunks of up to roughly ``chunk_size``."""
    fingerprint = F.col("fingerprint")
    bucket_key = ["first_bit", "last_bit", "segment"]
    segments = (
        {
            "first_bit": start,
            "last_bit": end - 1,
            "segment": fingerprint.bitwiseAND(
                int(np.uint64(2**end - 2**start).view(np.int64))
            ),
        }
        for start, end in pairwise(
            FINGERPRINT_BITS * n // n_segments for n in range(n_segments + 1)
        )
    )
    entries = fingerprints.select(fingerprint, F.inline(struct_array(segments)))
    chunk_counts = entries.groupBy(*bucket_key).agg(
        F.ceil(F.count("*") / chunk_size).alias("n_chunks")
    )
    skewed_buckets = materialize(chunk_counts.filter("n_chunks > 1"))
    entries_with_counts = Lookups(entries, "fingerprint").join(
        entries, skewed_buckets, *bucket_key, how="left"
    )
    return materialize(
        entries_with_counts.fillna({"n_chunks": 1})
        .groupBy(
            *bucket_key,
            "n_chunks",
            F.pmod(F.xxhash64(fingerprint), "n_chunks").alias("chunk"),
        )
        .agg(F.collect_list(fingerprint).alias("members"))
    )


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        sizes = [
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        ]
        _, starts = np.unique(
            np.cumsum(sizes[0] * sizes[1]) // PAIRS_PER_BATCH, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            members, others = batch[start:end].columns
            candidates = others.take(members.value_parent_indices())
            left = np.repeat(
                members.flatten().to_numpy(), candidates.value_lengths().to_numpy()
            )
            right = candidates.flatten().to_numpy()
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                _spanning_forest(left[is_match], right[is_match]),
                names=["node", "other"],
            )


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges to one from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    is_non_root = nodes != nodes[root]
    return [nodes[is_non_root], nodes[root[is_non_root]]]
