"""URL-based page filtering: explicit allow/block rules first, then a weighted term blocklist.

An Aho-Corasick automaton finds all terms in a single pass over a URL, regardless of vocabulary
size. A term matches only if it has no adjacent letters, so "sussex" does not match "sex". One
strict term blocks a page; soft terms must reach both a distinct count and a total weight threshold.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type

from riskloom.llm.corpus import text_or_empty
from riskloom.llm.workers import configure_workers
from riskloom.session import to_struct_type


class UrlRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


# Pornography, gambling and counterfeit drug terms that rarely have another meaning in a URL.
STRICT_TERMS = (
    "bestiality",
    "camgirl",
    "cialis",
    "hentai",
    "onlinecasino",
    "porn",
    "porno",
    "sexcam",
    "viagra",
    "xxx",
)

# Weights for terms that suggest those categories, spam or tracking but also have legitimate uses.
SOFT_TERMS = {
    "ads": 0.6,
    "adult": 0.8,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "bonus": 0.4,
    "buy": 0.3,
    "cash": 0.4,
    "casino": 0.8,
    "cheap": 0.5,
    "click": 0.4,
    "crack": 0.5,
    "dating": 0.5,
    "escort": 0.7,
    "farm": 0.2,
    "free": 0.3,
    "hot": 0.3,
    "jackpot": 0.7,
    "keygen": 0.8,
    "loans": 0.5,
    "nude": 0.8,
    "payday": 0.6,
    "pharmacy": 0.5,
    "pills": 0.7,
    "poker": 0.6,
    "replica": 0.5,
    "sex": 0.7,
    "slots": 0.6,
    "spam": 0.8,
    "track": 0.4,
    "warez": 0.8,
    "win": 0.3,
    "x": 0.2,
}

_TERM_MATCHES_SCHEMA = (
    "strict array<string>, soft array<string>, soft_weight double, occurrences int"
)


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase blocklist terms, with distinct count and total weight thresholds for soft terms."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


def url_host(url: Column) -> Column:
    """Extract the host, between the first ``://`` and any ``/``, ``?`` or ``#``; lowercase A-Z."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _url_part(url, 2)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary | None = None,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``terms`` for each page.

    The longest matching rule takes precedence, with ties resolved in favor of blocking. If no rule
    matches, the verdict comes from matching the vocabulary against the full percent-decoded,
    lowercased URL. ``terms`` lists the vocabulary matches in either case. No shuffle is required.

    A URL that is null or has no ``://`` has an empty host and path, so it matches no rule. Null ids
    and duplicate rows are preserved. Other columns are ignored.
    """
    vocabulary = vocabulary or UrlVocabulary()
    configure_workers(pages.sparkSession)
    url, terms = text_or_empty("url"), col("terms")
    blocked_by_terms = (size(terms.strict) > 0) | (
        (size(terms.soft) >= vocabulary.min_soft_terms)
        & (terms.soft_weight >= vocabulary.min_soft_weight)
    )
    rule_match = _match_longest_rule(col("host"), col("path"), rules)
    return pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        _match_url_terms(make_valid_utf8(url), vocabulary).alias("terms"),
    ).select(
        "page_id",
        "host",
        "path",
        rule_match.rule.alias("rule"),
        coalesce(
            rule_match.verdict, when(blocked_by_terms, "block"), lit("allow")
        ).alias("verdict"),
        "terms",
    )


def _url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("rule"), verdict.alias("verdict")))

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)


def _match_url_terms(url: Column, vocabulary: UrlVocabulary) -> Column:
    return_type = to_struct_type(_TERM_MATCHES_SCHEMA)
    arrow_type = to_arrow_type(return_type)
    strict_terms = set(vocabulary.strict)

    def summarize_matches(matches: list[str]) -> tuple:
        soft_matches = sorted({term for term in matches if term in vocabulary.soft})
        weight = round(sum(vocabulary.soft[term] for term in soft_matches), 9)
        return (
            sorted(strict_terms.intersection(matches)),
            soft_matches,
            weight,
            len(matches),
        )

    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*strict_terms, *vocabulary.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            matches = (
                _find_whole_word_matches(automaton, url) for url in urls.to_pylist()
            )
            yield pa.array(map(summarize_matches, matches), arrow_type)

    return arrow_udf(match_terms, return_type)(url)


def _find_whole_word_matches(automaton: ahocorasick.Automaton, url: str) -> list[str]:
    text = f" {unquote(url).lower()} "
    matches = automaton.iter(text) if len(automaton) else ()
    return [
        term
        for end_index, term in matches
        if not text[end_index - len(term)].isalpha()
        and not text[end_index + 1].isalpha()
    ]
