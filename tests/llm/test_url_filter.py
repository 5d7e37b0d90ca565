"""Tests for the glob automaton (checked against regular expressions) and URL classification."""

import re
from itertools import product
from urllib.parse import urljoin

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from wickline.llm import jobs
from wickline.llm.definitions import SITE_RULES_SQL
from wickline.llm.texts import TextArray
from wickline.llm.url_filter import GlobAutomaton, SiteRule, classify_urls

GLOB_TOKEN_TO_REGEX = {
    "a": "a",
    "b": "b",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**/": ".*/",
    "[b/]": "[b/]",
    r"\*": r"\*",
}
GLOB_TOKEN_TO_REGEX |= {
    "[a-c]": "[a-c]",
    "[*-]": "[*-]",
    "[!a]": "[^a/]",
    "[!a-c*]": "[^a-c*/]",
}
GLOBS = st.lists(
    st.lists(st.sampled_from(list(GLOB_TOKEN_TO_REGEX)), max_size=5), max_size=40
)


@settings(max_examples=300, deadline=None)
@given(GLOBS, st.lists(st.text("ab/*-", max_size=8), max_size=10))
def test_automaton_finds_first_matching_glob(globs, texts):
    patterns = [
        *("".join(GLOB_TOKEN_TO_REGEX[token] for token in glob) for glob in globs),
        ".*",
    ]
    expected = [
        next(n for n, pattern in enumerate(patterns) if re.fullmatch(pattern, text))
        for text in texts
    ]
    automaton = GlobAutomaton(list(map("".join, globs)))
    assert (
        automaton.first_match(TextArray.of(pa.array(texts, pa.string()))).tolist()
        == expected
    )


def test_long_glob_can_span_multiple_machine_words():
    texts = TextArray.of(pa.array(["é" * 50 + "/x/" + "y" * 100, "é" * 50 + "y" * 99]))
    assert GlobAutomaton(["é" * 50 + "**" + "y" * 100]).first_match(texts).tolist() == [
        0,
        1,
    ]


def test_handles_edge_case_urls(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/Ä?x=/y#z",
            "www.example.net",
            "/en/Ä",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "http://Ä.example.org/a.net/\nb",
            "Ä.example.org",
            "/a.net/\nb",
            None,
            "allow",
        ),
        (
            "http://casino.example.org/fr/",
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        (
            "http://m.casino-win.example.org/en/",
            "m.casino-win.example.org",
            "/en/",
            None,
            "block",
        ),
        (
            "http://downloads.example.org/casino.",
            "downloads.example.org",
            "/casino.",
            None,
            "allow",
        ),
        ("http://example.org/a/b.EXE?c", "example.org", "/a/b.EXE", None, "block"),
        (
            "http://me@example.com.:80//%64e/",
            "me@example.com.:80",
            "//%64e/",
            None,
            "block",
        ),
        ("http://example.org?to=http://example.net/", "example.org", "", None, "allow"),
        (
            "://example.com/de/%" + "x" * 20_000,
            "example.com",
            "/de/%" + "x" * 20_000,
            "example.com/de/",
            "block",
        ),
    ] * 2
    pages_df = spark.createDataFrame(
        [(case[0], 1, 2, 3) for case in cases],
        "url string, host int, rule int, verdict int",
    )
    assert (
        classify_urls(pages_df, jobs.SITE_RULES)
        .select("url", "host", "path", "rule", "verdict")
        .collect()
        == cases
    )


def get_verdicts(spark, paths: list[str]) -> list[str]:
    pages_df = spark.createDataFrame(
        [(f"http://example.com{path}",) for path in paths], "url string"
    )
    return [row.verdict for row in classify_urls(pages_df, jobs.SITE_RULES).collect()]


def test_blocks_url_when_raw_or_normalized_path_matches(spark):
    paths = [
        "/" + "/".join(segments)
        for depth in range(5)
        for segments in product(["de", ".x", ".", ".."], repeat=depth)
    ]
    expected_blocked = [
        path.startswith("/de/") or urljoin("http://a", path).startswith("http://a/de/")
        for path in paths
    ]
    assert [
        verdict == "block" for verdict in get_verdicts(spark, paths)
    ] == expected_blocked


def test_malformed_escapes_and_deep_path_traversal_do_not_bypass_rules(spark):
    traversal = "/x" * 2_000 + "/.." * 2_000
    paths = [
        "/%64e/%zz",
        "/%64e/%",
        "/%64e/%ff%c3",
        "/%64e/%+1",
        "/x/%2E%2e/de/",
        f"{traversal}/de/",
    ]
    assert set(get_verdicts(spark, paths)) == {"block"}


def test_site_rule_wildcards_match_literally(spark):
    pages_df = spark.createDataFrame([("x://a/*",), ("x://a/b",)], "url string")
    assert [
        row.rule
        for row in classify_urls(pages_df, [SiteRule("block", "a", "/*")], []).collect()
    ] == ["a/*", None]


def test_handles_empty_input_and_empty_rules(spark):
    assert classify_urls(spark.createDataFrame([], "url string")).collect() == []
    assert (
        classify_urls(spark.createDataFrame([("x://a/",)], "url string"), [], [])
        .first()
        .verdict
        == "allow"
    )


def test_job_matches_reference_sql(spark, data_dir, sample_sql):
    verdicts_df = jobs.url_verdicts(spark, data_dir)
    site_rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(site_rule_verdicts_df.toArrow(), sample_sql(SITE_RULES_SQL))
    assert {row.verdict for row in verdicts_df.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
