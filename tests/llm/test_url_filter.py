"""Tests for URL rules and the weighted vocabulary. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from farelens.llm.queries import URL_RULES, url_verdicts
from farelens.llm.url_filter import Rule, Vocabulary, classify_urls
from tests.support import dense
from tests.support.compare import assert_same_rows


def test_parses_host_and_path_and_applies_longest_matching_rule(table):
    expected = [
        (
            "http://A.Example.COM/en/1?x#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("http://É.net/fr/a\nb#://other", "É.net", "/fr/a\nb", "net/fr/", "block"),
        ("http://porn.example.com/de/", "porn.example.com", "/de/", "com/", "allow"),
        ("http://porn.example.org/de/", "porn.example.org", "/de/", None, "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        table([row[:1] for row in expected], "url STRING"), URL_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(table):
    expected = [
        ("http://a.test/XXX/1/xxx2", "block", 2, 0),
        ("http://a.test/p%6Frn", "block", 1, 0),
        ("http://essex.test/specialist/alphabets", "allow", 0, 0),
        ("http://casino.test/casino/casino", "allow", 0, 1),
        ("http://casino-win.test/", "block", 0, 2),
        ("http://a.test/free-cheap-flights", "allow", 0, 2),
        (f"http://a.test/{'page/' * 200_000}warez", "block", 1, 0),
    ]
    classified_df = classify_urls(table([row[:1] for row in expected], "url STRING"))
    assert_same_rows(
        classified_df.select("url", "verdict", "strict_hits", "soft_hits"), expected
    )


def test_hit_counts_match_per_term_regex_search(table):
    rng = random.Random(1)
    vocabulary = Vocabulary(["aba", "b-b"], {"a": 1, "ab": 2, "a-b": 4})
    urls = ["".join(rng.choices("aab-/1", k=rng.randrange(25))) for _ in range(300)]

    def compute_expected_row(url: str) -> tuple:
        hits = {
            term: len(re.findall(f"(?<![a-z])(?={term}(?![a-z]))", url))
            for term in [*vocabulary.strict, *vocabulary.soft]
        }
        weights = [weight for term, weight in vocabulary.soft.items() if hits[term]]
        return (
            url,
            sum(hits[term] for term in vocabulary.strict),
            len(weights),
            sum(weights),
        )

    classified_df = classify_urls(table(zip(urls), "url STRING"), vocabulary=vocabulary)
    actual = classified_df.select("url", "strict_hits", "soft_hits", "soft_weight")
    assert_same_rows(actual, map(compute_expected_row, urls))


def test_handles_rule_ties_column_name_collisions_and_empty_input(table):
    pages = table([("http://a.test/x",)], "url STRING").withColumns(
        {"Verdict": lit(1), "host": lit(2), "name": lit(3)}
    )
    rules = [Rule("allow", "a.test", "/"), Rule("block", "A.test", "/")]
    (row,) = classify_urls(pages, rules, Vocabulary([], {})).collect()
    assert (row.verdict, row.host, row.name) == ("block", "a.test", 3)
    assert classify_urls(table([], "url STRING"), rules).isEmpty()
    with pytest.raises(ValueError, match="allow or block"):
        Rule("maybe", "a.test")


def test_classifies_every_page(spark, datasets):
    verdicts = url_verdicts(spark, datasets["medium"]).toPandas()
    assert sorted(verdicts.page_id) == sorted(
        dense.load(datasets["medium"], "pages").page_id
    )
    assert set(verdicts.verdict) == {"allow", "block"}
