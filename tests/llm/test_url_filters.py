"""Tests for the URL filter token index against evaluating every rule. All URLs are synthetic."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm.__main__ import main
from linkrank.llm.queries import SITE_RULES
from linkrank.llm.queries_sql import URL_VERDICTS_SQL
from linkrank.llm.url_filters import (
    SPAM_RULES,
    PatternRule,
    RuleIndex,
    SiteRule,
    apply_url_rules,
)
from tests.llm import corpora

URL_FILTER_CASES = {
    "https://WWW.Example.ORG/en/12?x=/es/": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/EN/1#top": ("example.org", "/EN/1", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://example.net/.com/de/": ("example.net", "/.com/de/", None, "allow"),
    "x://com/de/a\nb://c": ("com", "/de/a\nb://c", "com/de/", "block"),
    "http://Casino.example.com/fr/": ("casino.example.com", "/fr/", "com/fr/", "allow"),
    "http://Casino.example.com/en/": ("casino.example.com", "/en/", None, "block"),
    "http://roads.example.net/casino": ("roads.example.net", "/casino", None, "allow"),
    "http://É.example?a/b": ("É.example", "", None, "allow"),
    "http://example.com/de/"
    + "a/" * 99_000: ("example.com", "/de/" + "a/" * 99_000, "com/de/", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

_VERDICTS = st.sampled_from(["allow", "block"])
_HOSTS = st.text("ab.-", max_size=5)
_PATHS = st.text("aB1/-", max_size=5).map("/".__add__)
_RULES = st.builds(SiteRule, _VERDICTS, _HOSTS, _PATHS | st.just("")) | st.builds(
    PatternRule, _VERDICTS, st.text("aB1./^*", max_size=5), st.booleans()
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(_RULES, max_size=12), _HOSTS, _PATHS)
def test_index_candidates_include_all_matching_rules(rules, host, path):
    url = f"http://{host}{path}".lower()
    matching_rules = {rule for rule in rules if rule.fits(url, host, path)}
    assert matching_rules <= set(RuleIndex(rules, {"a": 5, "b": 2}).candidates(url))


def test_index_selects_candidates_by_rare_tokens_only():
    rules = [SiteRule("block", f"site{i}.example.com", "/en/") for i in range(5_000)]
    index = RuleIndex(rules, {"example": 900, "com": 1_000, "en": 500, "site7": 3})
    assert index.candidates("http://site7.example.com/en/page") == [rules[7]]


def test_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    pages_df = spark.createDataFrame(
        [(url,) for url in URL_FILTER_CASES] * 2, "url STRING"
    )
    verdicts_df = apply_url_rules(
        corpora.add_conflicting_columns(pages_df, "host", "rule"),
        [*SITE_RULES, *SPAM_RULES],
    )
    assert verdicts_df.count() == 2 * len(URL_FILTER_CASES)
    for row in verdicts_df.collect():
        assert (row.host, row.path, row.rule, row.verdict) == URL_FILTER_CASES[row.url]


def test_empty_rules_and_empty_table(spark):
    pages_df = spark.createDataFrame([("http://example.org/",)], "url STRING")
    assert apply_url_rules(pages_df, [], default="block").first().verdict == "block"
    assert apply_url_rules(pages_df.limit(0), SITE_RULES).collect() == []


def test_cli_query_matches_reference_sql(spark, tmp_path):
    main(["url_verdicts", corpora.get_sample_folder("sf0.1"), f"{tmp_path}/verdicts"])
    actual = spark.read.parquet(f"{tmp_path}/verdicts").drop("pattern").collect()
    assert sorted(actual) == corpora.query_sample_table(
        URL_VERDICTS_SQL, "pages", "sf0.1"
    )
