"""Tests for URL filtering by rules and vocabulary. All URLs are synthetic."""

from riskloom.llm.settings import URL_RULES
from riskloom.llm.urls import UrlRule, UrlVocabulary, classify_urls
from tests.llm.support import to_multiset, create_df_with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string"


def verdicts(spark, urls, *options):
    classified_rows = classify_urls(
        create_df_with_clashing_columns(spark, enumerate(urls), PAGES_SCHEMA), *options
    ).collect()
    return {list(urls)[row.page_id]: row.verdict for row in classified_rows}


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            1,
            "http://A.Example.NET/en/1?q=/#",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        (2, "http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        (3, "http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (4, "http://example.net?to=/en/", "example.net", "", None, "allow"),
        (
            5,
            "http://porn.example.org/fr/",
            "porn.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        (6, "x://É.test/a://b.net/\n", "É.test", "/a://b.net/\n", None, "allow"),
        (7, "example.com/de/", "", "", None, "allow"),
        (8, "", "", "", None, "allow"),
        *[(None, None, "", "", None, "allow")] * 2,
    ]

    classified_df = classify_urls(
        create_df_with_clashing_columns(
            spark, [case[:2] for case in cases], PAGES_SCHEMA
        ),
        URL_RULES,
    )

    assert to_multiset(classified_df.drop("terms")) == to_multiset(
        (case[0], *case[2:]) for case in cases
    )


def test_blocks_urls_with_one_strict_term_or_multiple_soft_terms(spark):
    expected = {
        "http://a.test/XXX1": "block",
        "http://a.test/?q=%70orn": "block",
        "http://a.test/" + "long/" * 50_000 + "viagra": "block",
        "http://specialist.test/sussex-alphabet": "allow",
        "http://casino.test/casino/casino": "allow",
        "http://casino.test/jackpot": "block",
        "http://farm.test/free": "allow",
    }

    assert verdicts(spark, expected) == expected


def test_block_rule_wins_ties_and_empty_vocabulary_is_supported(spark):
    rules = [UrlRule("allow", "a.test", "/"), UrlRule("block", "test", "/de")]
    expected = {"http://a.test/de": "block", "http://b.test/porn": "allow"}

    assert verdicts(spark, expected, rules, UrlVocabulary((), {})) == expected
