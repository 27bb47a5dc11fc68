import hashlib
import re
from collections import defaultdict

import pytest

from starmart.llm import queries
from starmart.llm.decontamination import Benchmark
from starmart.llm.tables import BENCHMARK
from starmart.sources.parquet import read_table
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "what Is the 7th word of this made-up Ünicode question, really?"


def reference_hits(items, rows):
    """Yield each document's ID, word count, matched word positions and matched item IDs."""

    def split_words(text):
        lowered = (text or "").encode().lower().decode()
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), positions, matched_ids - {None}


def test_overlap_query_matches_reference_without_python_udfs(
    spark, corpus_dir, sample_rows
):
    items = read_table(spark, corpus_dir, BENCHMARK).collect()
    expected = []
    for doc_id, n_words, positions, matched_ids in reference_hits(items, sample_rows):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, n_words, len(positions), len(matched_ids), digest, bool(positions))
        )
    overlap = queries.benchmark_overlap(spark, corpus_dir)
    assert any(row[-1] for row in expected)
    assert_rows_equal(overlap, expected)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(overlap))


@pytest.mark.parametrize("room", [1 << 20, 500], ids=["one broadcast", "in blocks"])
def test_matches_short_duplicate_and_null_id_items_at_any_position(spark, room):
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, "alpha beta"),
        (None, "gamma"),
        (1, None),
        (2, "!"),
    ]
    texts = [
        f"{generate_text(1, 20_000)} {QUESTION.replace(' ', '_')}",
        QUESTION.replace("Ü", "ü"),
        "ALPHA, beta alpha\nbeta alphabeta gamma",
    ]
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (2, "clean"),
        (None, "gamma"),
        *EDGE_CASE_ROWS,
    ]
    benchmark = Benchmark(table(spark, ITEMS_SCHEMA, items), max_broadcast_bytes=room)
    expected = [
        (i, n, len(positions), sorted(matched_ids))
        for i, n, positions, matched_ids in reference_hits(items, rows)
    ]
    assert_rows_equal(benchmark.find_in(documents(spark, rows)).drop("spans"), expected)


def test_removes_contaminated_spans_or_documents_and_preserves_clean_rows(spark):
    benchmark = Benchmark(table(spark, ITEMS_SCHEMA, [(1, QUESTION), (2, "gamma")]))
    docs = documents(
        spark,
        [(906, f"« Before: {QUESTION} After gamma"), (2, "gamma!"), *EDGE_CASE_ROWS],
    )
    cleaned_rows = [(906, "« Before: After "), (2, ""), *EDGE_CASE_ROWS]
    assert_rows_equal(
        benchmark.cut_spans(docs), documents(spark, cleaned_rows).collect()
    )
    assert_rows_equal(
        benchmark.drop_documents(docs), documents(spark, EDGE_CASE_ROWS).collect()
    )


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark = Benchmark(table(spark, ITEMS_SCHEMA, []))
    assert_rows_equal(
        empty_benchmark.find_in(documents(spark, [(1, "a b")])), [(1, 2, 0, [], [])]
    )
    assert (
        Benchmark(table(spark, ITEMS_SCHEMA, [(1, "a")]))
        .find_in(documents(spark, []))
        .isEmpty()
    )
