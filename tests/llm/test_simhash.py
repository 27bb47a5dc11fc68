import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from starmart.llm import queries
from starmart.llm.components import find_connected_components
from starmart.llm.simhash import (
    drop_near_duplicates,
    near_duplicates,
    find_spanning_edges,
)
from starmart.runtime import session_settings
from tests.comparing import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_no_cross_join,
    assert_rows_equal,
    get_physical_plan,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 4] for n in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in component_by_node[a]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_simhash_components_match_brute_force(spark, corpus_dir, sample_rows):
    rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in sample_rows]
    fingerprints = [fingerprint for _, fingerprint in rows]
    edges = brute_force_close_pairs(fingerprints, 4)
    component_by_node = components(fingerprints, edges)
    expected = []
    for doc_id, fp in rows:
        member_ids = (
            other_id
            for other_id, other_fp in rows
            if other_fp in component_by_node[fp] and other_id is not None
        )
        expected.append((doc_id, f"{fp:016x}", min(member_ids, default=None)))
    assert edges
    assert_rows_equal(queries.simhash_components(spark, corpus_dir), expected)


@pytest.mark.parametrize("distance", [1, 4, 7])
def test_spanning_edges_preserve_connectivity_at_max_distance_and_in_large_buckets(
    spark, distance
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints += [fingerprints[0] ^ rng.getrandbits(24) for _ in range(250)]
    signed = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        edges_df = find_spanning_edges(
            table(spark, "fingerprint long", zip(signed)), distance, 16
        )
        component_by_node = components(signed, edges_df.collect())
    assert component_by_node == components(
        signed, brute_force_close_pairs(signed, distance)
    )
    assert_no_cross_join(edges_df)


def test_variant_index_is_not_broadcast(spark):
    rng = random.Random(0)
    fingerprints = [0, 1, *(rng.getrandbits(63) for _ in range(200))]
    edges_df = find_spanning_edges(
        table(spark, "fingerprint long", zip(fingerprints)), 4
    )
    assert set(edges_df.collect()) == {(1, 0)}
    assert "Broadcast" not in get_physical_plan(edges_df)


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, n) for n in range(500, 900)),
        (7, 7),
    ]
    roots_df = find_connected_components(table(spark, "node long, other long", edges))
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 500) for n in [*range(501, 900), 999]
    ]
    assert_rows_equal(roots_df, expected)


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    original = generate_text("copied", 3000)
    duplicates = [
        (n, f"{original.encode().upper().decode()} edit{n % 5}") for n in range(2, 40)
    ]
    docs_df = documents(spark, [*duplicates, (1, original), *EDGE_CASE_ROWS])
    blank_rows = [(901, ""), EDGE_CASE_ROWS[2], (None, None)]
    expected = [
        (1, original),
        *(row for row in dict.fromkeys(EDGE_CASE_ROWS) if row not in blank_rows),
    ]
    assert_rows_equal(
        drop_near_duplicates(docs_df), documents(spark, expected).collect()
    )


def test_retained_document_keys_are_not_broadcast(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, [(1, "one"), (2, "two"), (3, "ONE")])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2]
    assert "Broadcast" not in get_physical_plan(deduplicated_df)


def test_texts_are_shuffled_once(spark):
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = get_physical_plan(
            drop_near_duplicates(documents(spark, [(1, "one"), (2, "two")]))
        )
    assert len(re.findall(r"\) Exchange\nInput .*\b(?:row|first)#", plan)) == 1


@pytest.mark.parametrize("operator", [near_duplicates, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
