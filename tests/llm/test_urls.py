from __future__ import annotations

import math
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.support import assert_same_rows
from tidemill.llm.queries import URL_RULES
from tidemill.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    count_page_unigrams,
    viterbi_split,
)

WORD_COUNTS = {
    "cheap": 30,
    "casino": 20,
    "bonus": 20,
    "city": 50,
    "library": 40,
    "in": 200,
    "on": 150,
    "us": 90,
    "books": 9,
}


def run_url_filter(spark, urls, rules):
    schema = "page_id string, url string, host string, rule string"
    pages_df = spark.createDataFrame([(url, url, "x", "x") for url in urls], schema)
    return filter_urls(
        pages_df,
        rules,
        spark.createDataFrame(WORD_COUNTS.items(), "word string, occurrences long"),
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1"),
        ("http://example.org?u=http://a.com/de/", "example.org", "", None),
        ("x://É.com/de/\nb#/fr/", "É.com", "/de/\nb", "com/de/"),
        ("x://É.com/de/\nb#/fr/", "É.com", "/de/\nb", "com/de/"),
        ("://com/fr/", "com", "/fr/", "com/fr/"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None),
        (f"http://{'ab' * 9_000}/", "ab" * 9_000, "/", None),
        ("example.org/es/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    results = run_url_filter(spark, [url for url, *_ in expected], URL_RULES).collect()
    assert_same_rows([row[:4] for row in results], expected)
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    assert all(row.verdict == verdicts[row.rule] for row in results if row.rule)
    assert all(row.verdict == ALLOW for row in results if not row.host)


def test_classifier_labels_unseen_hosts_by_their_tokens(spark):
    rules = [UrlRule(BLOCK, "cheapcasino.test"), UrlRule(ALLOW, "citylibrary.test")]
    training_urls = ["http://cheapcasino.test/bonus/1"] * 20 + [
        "http://citylibrary.test/books"
    ] * 30
    unseen_urls = ["http://casinobonus.test/", "http://librarybooks.test/"]
    rows_by_host = {
        row.host: row
        for row in run_url_filter(spark, training_urls + unseen_urls, rules).collect()
    }
    assert (
        rows_by_host["casinobonus.test"].verdict,
        rows_by_host["librarybooks.test"].verdict,
    ) == (BLOCK, ALLOW)
    # This host's in-vocabulary tokens are "casino" and "test". The vocabulary has 7 tokens, with 80 occurrences in
    # blocked pages and 120 in allowed pages.
    odds = 20 / 30 * (21 / 87) / (1 / 127) * (21 / 87) / (31 / 127)
    assert rows_by_host["casinobonus.test"].block_probability == pytest.approx(
        odds / (1 + odds)
    )


def test_classifier_blocks_nothing_when_trained_on_one_class(spark):
    result_df = run_url_filter(
        spark,
        ["http://casino.test/", "http://cheapcasino.example/"],
        [UrlRule(BLOCK, "test")],
    )
    assert_same_rows(
        result_df.select("rule", "verdict"), [("test/", BLOCK), (None, ALLOW)]
    )


@pytest.mark.parametrize("name", ["cheapcasino", "bonusincity", "xqzlibrary", "z"])
def test_viterbi_finds_maximum_likelihood_split(name):
    total = sum(WORD_COUNTS.values())

    def likelihood(words):
        return math.prod(
            WORD_COUNTS.get(word, 0.1 ** len(word)) / (total + 10) for word in words
        )

    candidates = (
        boundaries
        for size in range(len(name))
        for boundaries in combinations(range(1, len(name)), size)
    )
    max_likelihood = max(
        likelihood(
            [name[start:end] for start, end in pairwise((0, *boundaries, len(name)))]
        )
        for boundaries in candidates
    )
    split = viterbi_split(name, WORD_COUNTS, total)
    assert "".join(split) == name
    assert math.isclose(likelihood(split), max_likelihood)


def test_unigrams_come_from_visible_text(spark):
    pages_df = spark.createDataFrame(
        [("<p class=a>Two two</p><script>no('</p>')</script>words",), (None,)],
        "html string",
    )
    assert_same_rows(
        count_page_unigrams(pages_df), Counter("two two words".split()).items()
    )
