import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.errors import InputError
from starmart.llm import queries
from starmart.llm.configurations import (
    total_length,
    plan_sequences,
    round_relaxation,
    solve_relaxation,
)
from starmart.llm.packing import (
    MAX_SEQUENCE_LENGTH,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from starmart.runtime import session_settings
from tests.comparing import NO_BROADCAST_OR_COALESCE_CONF, assert_rows_equal
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    generate_text,
    table,
    vocabulary,
)


def assert_gapless(pieces, capacity):
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    assert sorted(end_offsets) == list(range(len(end_offsets)))


@settings(deadline=None, max_examples=30, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), max_size=8))
def test_plan_allocates_exactly_one_slot_per_piece(counts):
    plan = plan_sequences(np.array([counts.get(n, 0) for n in range(41)]))
    slot_counts = Counter()
    for configuration, n_sequences in plan.items():
        assert n_sequences > 0 and total_length(configuration) <= 40
        slot_counts.update({length: n * n_sequences for length, n in configuration})
    assert slot_counts == counts


def test_lp_relaxation_is_near_optimal_on_first_fit_decreasing_worst_case():
    sizes = np.array([23, 26, 27, 51])
    counts = np.array([12, 6, 6, 6]) * 1000
    solution = solve_relaxation(sizes, counts, 100)
    assert (
        sum(
            np.array(configuration) * weight
            for configuration, weight in solution.items()
        )
        > counts - 1e-3
    ).all()
    assert solution.total() == pytest.approx(9000, rel=0.01)
    demand = np.bincount(sizes, counts, 101).astype(int)
    assert round_relaxation(demand).total() > 8800
    assert plan_sequences(demand).total() <= 9009


def test_query_splits_only_long_documents_and_minimizes_sequence_count(
    spark, corpus_dir, sample_rows
):
    packed = queries.packed_pieces(spark, corpus_dir)
    expected = []
    for doc_id, text in sample_rows:
        ids = np.array(reference_token_ids(text), "<u4")
        for piece, start in enumerate(range(0, len(ids), MAX_SEQUENCE_LENGTH)):
            chunk = ids[start : start + MAX_SEQUENCE_LENGTH]
            expected.append((doc_id, piece, start, len(chunk), zlib.crc32(chunk)))
    assert_rows_equal(
        packed.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    pieces = packed.collect()
    assert_gapless(pieces, MAX_SEQUENCE_LENGTH)
    min_sequences = math.ceil(
        sum(piece.length for piece in pieces) / MAX_SEQUENCE_LENGTH
    )
    assert len({piece.sequence_id for piece in pieces}) == min_sequences


def test_sequences_contain_their_pieces_with_duplicate_texts(spark):
    docs = documents(
        spark,
        ((n, generate_text(n, n % 23) if n % 3 else "a copy") for n in range(300)),
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        packed = pack_pieces(split_documents(docs, vocabulary(), 32), 32)
        pieces = packed.collect()
    assert_gapless(pieces, 32)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.length) in zip(sequence.doc_ids, sequence.lengths)


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema_ddl = "length int, serial string, row string, offset string"
    packed = pack_pieces(table(spark, schema_ddl, [(8, "a", "b", "replaced")]), 8)
    assert_rows_equal(packed, [(8, "a", "b", 0, 0)])
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(table(spark, schema_ddl, [(0,), (9,), (None,), (1,)]), 8)


def test_empty_input_returns_no_sequences(spark):
    packed = pack_pieces(split_documents(documents(spark, []), vocabulary()))
    assert assemble_sequences(packed).collect() == []
