"""URL classification using allow and block rules, with keyword matching as a fallback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from farelens.llm.frames import make_text_udf

# Terms that unambiguously identify adult, gambling, pharma spam or piracy sites.
STRICT_TERMS = """
    porn porno pornography xxx hentai camgirl camgirls sexcam sexcams
    onlinecasino freebets sportsbetting viagra cialis cheappills warez keygen
""".split()

# Weighted terms that are common on those sites and link farms, but also occur on legitimate sites.
SOFT_TERMS = {
    **dict.fromkeys(
        "adult sex sexy nude nudes escort escorts erotic fetish".split(), 1.5
    ),
    **dict.fromkeys(
        "casino poker slots roulette jackpot betting bet bets".split(), 1.5
    ),
    **dict.fromkeys("pills steroids payday replica torrent cracked spam".split(), 1.5),
    **dict.fromkeys(
        "ads adserver popunder track tracker click dating webcam".split(), 1.0
    ),
    **dict.fromkeys("free cheap win bonus hot girls loans pharmacy farm".split(), 0.5),
}

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HITS_TYPE = pa.struct(
    {"strict_hits": pa.int32(), "soft_hits": pa.int32(), "soft_weight": pa.float64()}
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the `path` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule's verdict is allow or block, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms and thresholds for URL keyword matching.

    A URL is blocked if it contains any `strict` term, or at least `min_soft_terms` distinct `soft`
    terms with a total weight of at least `min_soft_weight`.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


DEFAULT_VOCABULARY = Vocabulary(STRICT_TERMS, SOFT_TERMS)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `strict_hits`, `soft_hits` and `soft_weight`.

    The longest matching rule determines the verdict, and block takes precedence on ties. If no rule
    matches, the vocabulary is used. An Aho-Corasick automaton finds all its terms in one pass over
    the percent-decoded, lowercased URL. A term only matches if it has no adjacent letters, so `sex`
    does not match `essex`. `strict_hits` counts occurrences and `soft_hits` counts distinct terms.

    A URL that is null or lacks `://` has an empty host and path, so no rule matches, but keyword
    matching still applies. Rows are classified independently, without truncation or a shuffle.
    Duplicate rows get the same result, empty input gives empty output, and existing columns with
    the same names are overwritten.
    """
    url = coalesce(col("url"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )

    rule = _longest_matching_rule(rules, col("host"), col("path"))
    count_terms = make_text_udf(
        _TermCounter(vocabulary), "strict_hits INT, soft_hits INT, soft_weight DOUBLE"
    )
    hits = count_terms("url")
    is_blocked = (hits["strict_hits"] > 0) | (
        (hits["soft_hits"] >= vocabulary.min_soft_terms)
        & (hits["soft_weight"] >= vocabulary.min_soft_weight)
    )
    verdict = coalesce(rule["verdict"], when(is_blocked, "block").otherwise("allow"))
    hit_columns = {field.name: hits[field.name] for field in _HITS_TYPE}
    return parsed.withColumns({"rule": rule["name"], "verdict": verdict, **hit_columns})


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in ranked
    ]
    return coalesce(*matches, lit(None).cast("STRUCT<name: STRING, verdict: STRING>"))


class _TermCounter:
    def __init__(self, vocabulary: Vocabulary):
        self._strict = {term.lower() for term in vocabulary.strict}
        self._soft = {term.lower(): weight for term, weight in vocabulary.soft.items()}
        self._automaton = ahocorasick.Automaton()
        for term in sorted({*self._strict, *self._soft}):
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def __call__(self, urls: list[str]) -> pa.Array:
        return pa.array([self._count(unquote(url).lower()) for url in urls], _HITS_TYPE)

    def _count(self, url: str) -> tuple[int, int, float]:
        padded = f" {url} "
        terms = [
            term
            for end_index, term in (
                self._automaton.iter(padded) if len(self._automaton) else ()
            )
            if not padded[end_index - len(term)].isalpha()
            and not padded[end_index + 1].isalpha()
        ]
        soft_terms = sorted(set(terms) - self._strict)
        strict_hits = sum(term in self._strict for term in terms)
        return (
            strict_hits,
            len(soft_terms),
            sum(self._soft[term] for term in soft_terms),
        )
