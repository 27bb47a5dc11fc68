"""Pack tokenized documents into as few training sequences as possible, splitting only long ones.

The packing plan is computed from the length histogram of the whole corpus, whose size depends only
on the sequence capacity. Pieces are then ranked by length, and each piece's rank alone determines
its placement in the plan.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import InputError
from starmart.llm.batches import Batches, iter_text_slices
from starmart.llm.columns import row_struct, text_or_empty
from starmart.llm.configurations import Configuration, plan_sequences
from starmart.llm.tokenizing import Vocabulary, ids_to_binary
from starmart.operators.numbering import with_position
from starmart.runtime import materialize, ship_package

MAX_SEQUENCE_LENGTH = 4096
TOKENIZE_BATCH_BYTES = 3 << 20
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``start`` is the piece's token offset in its document. Only documents longer than ``capacity``
    tokens are split. Null or empty text yields only the end token. Null ids and duplicate rows are
    processed normally, other columns are ignored and empty input returns no rows.
    """
    ship_package(docs.sparkSession)
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts_df.mapInArrow(
        partial(_tokenize_and_split, vocabulary, capacity), PIECE_SCHEMA
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Existing columns with those names are replaced; all others are preserved. Pieces of equal length
    are interchangeable. Raises ``InputError`` if a ``length`` is null or outside [1, ``capacity``].
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    keyed_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(row_struct(), "length", row_id)
    )
    plan = plan_sequences(_length_histogram(keyed_df, capacity))
    ranked_df = with_position(
        keyed_df.select("length", "serial"), ["length", "serial"], start=0
    )
    ship_package(pieces_df.sparkSession)
    placements_df = ranked_df.select(
        "serial", _piece_placement(plan, F.col("position")).alias("place")
    )
    return keyed_df.join(placements_df.hint("shuffle_hash"), "serial").select(
        "row.*", "place.*"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return concatenated ``ids`` and the pieces' ``doc_ids`` and ``lengths`` for each sequence."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _tokenize_and_split(
    vocabulary: Vocabulary, capacity: int, batches: Batches
) -> Batches:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], TOKENIZE_BATCH_BYTES):
            token_ids, doc_lengths = vocabulary.encode(batch["text"][row_slice])
            n_pieces = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_index = (
                np.arange(len(doc_index)) - (np.cumsum(n_pieces) - n_pieces)[doc_index]
            )
            piece_lengths = np.minimum(
                doc_lengths[doc_index] - piece_index * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": piece_lengths,
                    "ids": ids_to_binary(token_ids, piece_lengths),
                }
            )
            pa.default_memory_pool().release_unused()


def _length_histogram(pieces_df: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces_df.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise InputError(f"{demand[0]} pieces lack a length from 1 to {capacity}")
    return demand


def _piece_placement(plan: Counter[Configuration], position: Column) -> Column:
    """Map a piece's rank by length to its ``sequence_id`` and ``offset``.

    A slot is one offset across all copies of a configuration. Pieces fill slots, shortest first.
    """
    slots, first_sequence_id = [], 0
    for config, copies in plan.items():
        lengths = np.repeat(*zip(*config))
        offsets = np.cumsum(lengths) - lengths
        slots += [
            (length, first_sequence_id, offset, copies)
            for length, offset in zip(lengths, offsets)
        ]
        first_sequence_id += copies
    _, first_sequence_ids, offsets, slot_sizes = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    slot_starts = np.cumsum(slot_sizes) - slot_sizes

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_placement(positions: pa.Array) -> pa.Array:
        ranks = positions.to_numpy()
        slot = np.searchsorted(slot_starts, ranks, side="right") - 1
        fields = [first_sequence_ids[slot] + ranks - slot_starts[slot], offsets[slot]]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return lookup_placement(position)
