import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.quality_rules import judge_quality, keep_quality
from starmart.runtime import session_settings
from tests.comparing import (
    NO_BROADCAST_OR_COALESCE_CONF,
    assert_rows_equal,
    get_physical_plan,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

BORDERLINE_TEXTS = [
    generate_text(0, 9),
    generate_text(0, 10),
    f"a b c d e {generate_text(1, 40)} a b c d e",
    f"a b c d e {generate_text(1, 39)} a b c d e",
    "x x x x x x",
    "one #*$%&|<>\n\n\none #*$%&|<>\r\n \n \none #*$%&|<>",
]


def reference_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_metrics_match_reference_without_python_udfs(
    spark, folder, sample_rows
):
    rows = [*sample_rows, *enumerate(BORDERLINE_TEXTS, start=-9)]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    verdicts_df = queries.quality_verdicts(spark, folder)
    expected = [(doc_id, *reference_metrics(text or "")) for doc_id, text in rows]
    assert_rows_equal(verdicts_df.select(verdicts_df.columns[:7]), expected)
    assert verdicts_df.where("kept AND base_failed").isEmpty()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_OR_COALESCE_CONF], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize("host", ["shop", None])
def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    spark, settings, host
):
    footer = generate_text("footer", 40)
    pages = [
        (n, f"{generate_text(n)}\n {footer.upper()}, {2000 + n}!\n\n--", host)
        for n in range(6)
    ]
    cleaned = [(n, f"{generate_text(n)}\n\n--", host) for n in range(6)]
    mostly_boilerplate = [
        (10, f"{footer} 1", host),
        (11, f"{footer} 1\n{generate_text(11, 12)}", host),
    ]
    other_host_pages = [
        (20 + n, f"{generate_text(n)}\n{footer} 1", "blog") for n in range(4)
    ]
    duplicates = [(30 + n, generate_text("copied"), host) for n in range(12)]
    with session_settings(spark, settings):
        filtered_df = keep_quality(
            documents(spark, pages + mostly_boilerplate + other_host_pages + duplicates)
        )
        assert_rows_equal(
            filtered_df,
            documents(spark, cleaned + other_host_pages + duplicates).collect(),
        )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_OR_COALESCE_CONF], ids=["broadcast", "shuffled"]
)
def test_removes_low_frequency_boilerplate_from_large_host(spark, settings):
    menu = generate_text("menu", 5)
    passage = generate_text("passage", 50)
    quote = generate_text("quote", 20)
    bodies = {n: generate_text(n) for n in range(3000)} | {
        n: f"{generate_text(n)}\n{quote}" for n in range(4)
    }
    suffixes = dict.fromkeys(range(10, 15), "\nRead on") | dict.fromkeys(
        range(20, 40), f"\n{passage}"
    )
    pages = [
        (n, f"{menu}\n{text}{suffixes.get(n, '') * (1 + (n == 10))}")
        for n, text in bodies.items()
    ]
    mostly_boilerplate = [
        (-n, f"{passage}\n{generate_text(f'stub {n}', 12)}") for n in range(1, 4)
    ]
    with session_settings(spark, settings):
        filtered_df = keep_quality(documents(spark, pages + mostly_boilerplate))
        assert_rows_equal(filtered_df.select("doc_id", "text"), list(bodies.items()))


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_OR_COALESCE_CONF], ids=["broadcast", "shuffled"]
)
def test_preserves_body_of_first_valid_document_per_near_duplicate_group(
    spark, settings
):
    def make_near_duplicate(seed: str, n: int) -> str:
        lines = [generate_text(f"{seed} {i}", 20) for i in range(6)]
        lines[n % 6] += f" {generate_text(n, 2)}"
        return "\n".join(lines)

    pages = {n: generate_text(n) for n in range(1, 6)}
    small_group = {n: make_near_duplicate("few", n) for n in range(10, 18)}
    large_group = {n: make_near_duplicate("many", n) for n in range(100, 2100)}
    footer = "\nand so it goes on"
    repetitive = {9: make_near_duplicate("few", 9) + footer * 9}
    null_id = {None: make_near_duplicate("few", 8)}
    rows = [
        (n, text + footer)
        for n, text in (
            pages | small_group | large_group | repetitive | null_id
        ).items()
    ]
    with session_settings(spark, settings):
        filtered_df = keep_quality(documents(spark, rows)).select("doc_id", "text")
        assert_rows_equal(
            filtered_df,
            [*pages.items(), (10, small_group[10]), (100, large_group[100])],
        )


def test_documents_without_boilerplate_are_not_shuffled(spark):
    rows = [
        (n, generate_text(n) + "\nAll rights reserved" * (n < 10)) for n in range(100)
    ]
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        filtered_df = keep_quality(documents(spark, rows).coalesce(1))
        actual = filtered_df.select(
            "doc_id", "text", F.spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, generate_text(n)) for n in range(100)
    ]
    assert len({row.task for row in actual if row.doc_id >= 10}) == 1


def test_keeps_edge_case_rows_with_at_least_ten_words(spark):
    expected = [
        row for row in EDGE_CASE_ROWS if reference_metrics(row[1] or "")[0] >= 10
    ]
    assert_rows_equal(
        keep_quality(documents(spark, EDGE_CASE_ROWS)),
        documents(spark, expected).collect(),
    )


@pytest.mark.parametrize("operator", [judge_quality, keep_quality])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []
