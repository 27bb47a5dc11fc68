"""Tests for the URL filter. All URLs are synthetic."""

import random

import pytest

from starmart.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm.corpus import generate_text, table, with_clashing_columns

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(ALLOW, "example.net", "/"),
    Rule(BLOCK, "net", "/es/tied/"),
]


def labelled_url(n: int) -> tuple[str, bool]:
    """Return a (url, blocked) pair. One in three is blocked, with a spam keyword in its host or path."""
    subdomain, path = generate_text(n, 2).split()
    if n % 6 == 0:
        subdomain += random.Random(n).choice(["casino", "-pills", "jackpot"])
    elif n % 6 == 3:
        path = f"adclick/{path}"
    return f"https://{subdomain}.example.org/{path}", n % 3 == 0


@pytest.fixture(scope="module")
def url_filter(spark):
    edge_cases = [(None, False), ("https://example.org/", None), ("", True)]
    return UrlFilter.fit(
        table(spark, LABELLED, [*map(labelled_url, range(600)), *edge_cases])
    )


def test_classifies_unseen_urls_by_host_and_path_without_shuffle(spark, url_filter):
    pages_df = table(spark, PAGES, ((n, labelled_url(n)[0]) for n in range(1000, 1300)))
    classified_df = url_filter.judge(pages_df)
    is_correct = [
        (row.verdict == BLOCK) == labelled_url(row.page_id)[1]
        for row in classified_df.collect()
    ]
    assert sum(is_correct) >= 295
    assert "Exchange" not in get_physical_plan(classified_df)


def test_longest_matching_rule_takes_precedence(spark, url_filter):
    long_path = "/en/" + "x" * 100_000
    cases = {
        "https://Casino.EXAMPLE.com/de/?a#b": (
            "casino.example.com",
            "/de/",
            "com/",
            ALLOW,
        ),
        "http://m.example.com/en/1#/x": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/://\n": ("example.com", "/EN/://\n", "com/", ALLOW),
        "http://example.net/es/tied/": (
            "example.net",
            "/es/tied/",
            "net/es/tied/",
            BLOCK,
        ),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        "http://Ébako.example.com?/en/": ("Ébako.example.com", "", None, ALLOW),
    }
    pages_df = with_clashing_columns(
        table(spark, PAGES, [(None, url) for url in cases] * 2)
    )
    classified_df = url_filter.judge(pages_df, RULES).drop("page_id", "block_score")
    assert_rows_equal(classified_df, [*cases.values()] * 2)


def test_untrained_filter_allows_all_and_malformed_urls_have_empty_host_and_path(spark):
    untrained_filter = UrlFilter.fit(table(spark, LABELLED, []))
    pages_df = table(spark, PAGES, [(1, None), (1, ""), (1, "example.com/en/")])
    assert_rows_equal(
        untrained_filter.judge(pages_df, RULES), [(1, "", "", None, ALLOW, 0.5)] * 3
    )
    assert untrained_filter.judge(table(spark, PAGES, [])).collect() == []
