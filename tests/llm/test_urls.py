"""Tests for URL filtering and glob matching. All URLs and credentials are synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.globs import NO_MATCH, GlobAutomaton, escape
from shelfcast.llm.urls import ALLOW, BLOCK, GlobRule, SiteRule, evaluate_urls
from tests.llm.corpora import to_sorted_tuples, get_physical_plan, with_clashing_columns

GLOB_TO_REGEX = {
    "a": "a",
    "é": "é",
    "/": "/",
    "b*": "b[^/]*",
    "/**": "/.*",
    "?": "[^/]",
    "?*": "[^/]+",
    "[a-c]": "[a-c]",
    "{,ab,c?}": "(|ab|c[^/])",
    r"\*": r"\*",
}

# Each case is a URL followed by its expected host, path, site rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://example.net?x=/", "example.net", "", None, ALLOW),
    ("http://planet/a.net/", "planet", "/a.net/", None, ALLOW),
    (
        "x://É.example.com/de/\nz://b/",
        "É.example.com",
        "/de/\nz://b/",
        "example.com/de/",
        BLOCK,
    ),
    (
        "https://casino-win.example.org/fr/1",
        "casino-win.example.org",
        "/fr/1",
        "org/fr/",
        ALLOW,
    ),
    (
        "https://user@Casino.example.org.:8080",
        "user@casino.example.org.:8080",
        "",
        None,
        BLOCK,
    ),
    ("https://roads.example.org/casino", "roads.example.org", "/casino", None, ALLOW),
    (
        "https://example.org//a/Setup%2EEXE",
        "example.org",
        "//a/Setup%2EEXE",
        None,
        BLOCK,
    ),
    ("https://example.org/100%", "example.org", "/100%", None, ALLOW),
    (
        f"https://example.org/{'a/' * 20_000}login",
        "example.org",
        f"/{'a/' * 20_000}login",
        None,
        BLOCK,
    ),
    ("example.net/en/", "", "", None, BLOCK),
    ("", "", "", None, BLOCK),
    (None, "", "", None, BLOCK),
]


def create_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=5),
        min_size=20,
        max_size=40,
    ),
    st.lists(st.text("abcé/*", max_size=6), max_size=30),
)
def test_automaton_matches_regex_across_machine_word_boundaries(patterns, texts):
    regexes = ["".join(GLOB_TO_REGEX[part] for part in pattern) for pattern in patterns]
    expected = [
        next(
            (i for i, regex in enumerate(regexes) if re.fullmatch(regex, text)),
            NO_MATCH,
        )
        for text in texts
    ]
    automaton = GlobAutomaton.compile(["".join(pattern) for pattern in patterns])
    assert automaton.first_match(pa.array(texts, pa.string())).tolist() == expected


def test_thousands_of_escaped_patterns_match_literally():
    texts = [f"site{i}/*[{{?,}}]\\" for i in range(2000)]
    automaton = GlobAutomaton.compile(list(map(escape, texts)))
    assert automaton.first_match(pa.array(texts)).tolist() == list(range(2000))


def test_site_rules_take_precedence_over_glob_rules(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    result_df = evaluate_urls(
        create_pages_df(spark, [(page_id, case[0]) for page_id, case in cases]),
        queries.SITE_RULES,
    )
    assert "Exchange" not in get_physical_plan(result_df)
    assert to_sorted_tuples(result_df.drop("pattern").collect()) == to_sorted_tuples(
        (page_id, *case[1:]) for page_id, case in cases
    )


def test_tied_site_rules_block_and_first_matching_glob_applies(spark):
    site_rules = [
        SiteRule(ALLOW, "a.b.org", "/"),
        SiteRule(BLOCK, "b.org", "/x/"),
        SiteRule(ALLOW, "c.org", ""),
    ]
    glob_rules = [GlobRule(ALLOW, "*/free/**"), GlobRule(BLOCK, "**")]
    rows = list(
        enumerate(
            ["x://a.b.org/x/", "x://c.org", "x://c.organ/free/1", "x://c.organ/1"]
        )
    )
    result_df = evaluate_urls(create_pages_df(spark, rows), site_rules, glob_rules)
    assert [row.verdict for row in result_df.collect()] == [BLOCK, ALLOW, ALLOW, BLOCK]


def test_handles_empty_input_and_rules_and_rejects_unknown_verdict(spark):
    assert evaluate_urls(create_pages_df(spark, [])).count() == 0
    assert (
        evaluate_urls(create_pages_df(spark, [(1, "x://casino.org")]), [], [])
        .first()
        .verdict
        == ALLOW
    )
    with pytest.raises(ValueError, match="verdict"):
        evaluate_urls(create_pages_df(spark, []), [SiteRule("maybe", "org")])
