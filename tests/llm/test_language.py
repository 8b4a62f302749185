"""Tests for language identification. The pages defined here are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import avg, col, expr

from shelfcast.llm import language, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns

ENGLISH = "the weather was warm and the children were playing with their friends"
GERMAN = "das wetter war schön und die kinder spielten draußen mit ihren freunden"
FRENCH = "le temps était beau et les enfants jouaient dehors avec leurs amis"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (None, GERMAN, "de"),
        (3, FRENCH, "fr"),
    ]
    rows += [(4, None, "xx"), (5, "a", None)]
    return language.train_language_model(documents(spark, rows, ", lang string"))


def identify(spark, rows, model):
    pages = with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    return language.identify_languages(pages, model).collect()


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl = [(None, "http://news.example.com/", ENGLISH)] * 80 + [
        (None, "http://www.journal.org/", FRENCH)
    ] * 20
    crawl += [(None, "http://www.blatt.org/", GERMAN)] * 20 + [
        (None, "http://en.blatt.org/", ENGLISH)
    ] * 12
    cases = [
        (
            "http://en.blatt.org/",
            f'<html lang="en"><script>{ENGLISH * 9}</script><nav>{ENGLISH}</nav>{FRENCH}',
            "fr",
        ),
        ("http://new.example.info/", "<HTML class=x LANG='de-AT'><p>123</p>", "de"),
        ("http://new.example.fr:80/", "", "fr"),
        ("http://www.blatt.org/", None, "de"),
        ("http://en.blatt.org/", None, "en"),
        ("http://new.journal.org/", None, "fr"),
        (None, "<html lang=xx>", "en"),
        (
            "nonsense",
            f"<!-- {ENGLISH * 80_000} -->{GERMAN.replace('ö', '&ouml;')}",
            "de",
        ),
    ]
    predictions = identify(
        spark, crawl + [(i, url, html) for i, (url, html, _) in enumerate(cases)], model
    )
    assert len(predictions) == len(crawl) + len(cases)
    case_predictions = sorted(row for row in predictions if row.page_id is not None)
    assert [row.lang for row in case_predictions] == [
        expected for *_, expected in cases
    ]


def test_handles_edge_cases_ties_and_empty_input(spark, model):
    assert model.languages == ("de", "en", "fr")
    assert all(
        1 / 3 <= row.confidence <= 1
        for row in identify(spark, [(1, text, text) for text in EDGE_CASE_TEXTS], model)
    )
    assert identify(spark, [(1, None, None)], model) == [
        (1, "de", pytest.approx(1 / 3), None, None)
    ]
    assert identify(spark, [], model) == []
    untrained = language.train_language_model(documents(spark, [], ", lang string"))
    assert identify(spark, [(1, None, ENGLISH)], untrained) == [
        (1, "und", 0.0, None, None)
    ]


def test_held_out_texts_are_identified_without_markup(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    held_out = docs.filter("doc_id % 2 = 1")
    pages = held_out.selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html", "lang AS truth"
    )
    predictions = language.identify_languages(
        pages, language.train_language_model(docs.filter("doc_id % 2 = 0"))
    )
    assert (
        predictions.join(pages, "page_id")
        .agg(avg(expr("int(lang = truth)")))
        .first()[0]
        > 0.95
    )


def test_boilerplate_elements_are_stripped_only_when_closed(spark):
    expected = {
        "a <NAV class=x>b <p>c</p>\n</nav > d <aside>e</aside> f <footer\n>g</footer>": "a d f",
        "a <nav> b <aside> c <footer> d": "a b c d",
        "a <nav-bar>b</nav-bar> c <nav>d <nav-item>e</nav-item></nav> f": "a b c f",
        "a <nav> b <nav>c</nav> d": "a b d",
        "a <style-box>b</style-box> c <script> d": "a b c",
        f"a <nav>{'<i>b</i>' * 100_000}</nav> c {'<nav>' * 100_000} d": "a c d",
    }
    actual = (
        documents(spark, enumerate(expected))
        .select("doc_id", language.extract_visible_text(col("text")))
        .collect()
    )
    assert [" ".join(text.split()) for _, text in sorted(actual)] == list(
        expected.values()
    )


def test_text_after_unclosed_or_custom_element_determines_language(spark, model):
    tags = ("<nav>", "<aside class=x>", "<footer>", "<nav-bar>home</nav-bar>")
    pages = [
        (i, None, f"the weather {tag} {GERMAN} {GERMAN}") for i, tag in enumerate(tags)
    ]
    assert [row.lang for row in identify(spark, pages, model)] == ["de"] * len(tags)
