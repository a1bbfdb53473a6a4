"""URL filtering with site rules and a weighted term blocklist."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from footcast.llm.tasks import sanitise_text, with_kernel_columns

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match flags an adult, gambling, drug or malware site.
STRICT_TERMS = (
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
# Terms that are harmless on their own, mapped to the weight each adds to a URL's score.
SOFT_TERMS = {
    "ads": 1.0,
    "adult": 1.5,
    "bet": 1.5,
    "bets": 1.5,
    "bonus": 1.0,
    "cams": 1.0,
    "cheap": 1.0,
    "crack": 1.5,
    "dating": 1.0,
    "escort": 1.5,
    "farm": 0.5,
    "free": 0.5,
    "jackpot": 1.5,
    "nude": 1.5,
    "pharmacy": 1.0,
    "pills": 1.5,
    "poker": 1.5,
    "sex": 1.5,
    "slots": 1.5,
    "spam": 1.5,
    "track": 1.0,
    "win": 0.5,
    "x": 0.5,
}


class SiteRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a lower-case host and its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule's name in the output. The matching rule with the longest name applies."""
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """A term blocklist. A URL is blocked by one strict term, or by at least ``min_soft_terms``
    distinct soft terms with a total weight of at least ``min_soft_weight``."""

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            automaton.add_word(term.lower(), (term.lower(), weight))
        automaton.make_automaton()
        return automaton

    def _hits(self, url: str) -> dict[str, float | None]:
        """Map terms found in the URL with no adjacent letter to their weights (None if strict)."""
        padded = f" {unquote(url).lower()} "
        matches = self._automaton.iter(padded) if len(self._automaton) else ()
        return {
            term: weight
            for end_index, (term, weight) in matches
            if not padded[end_index - len(term)].isalpha()
            and not padded[end_index + 1].isalpha()
        }

    def judge(self, urls: pa.Array) -> dict:
        """Return the hit counts, soft-term weight and verdict for each URL in a batch."""
        hits = [self._hits(url) for url in urls.to_pylist()]
        strict_counts = [
            sum(weight is None for weight in url_hits.values()) for url_hits in hits
        ]
        soft_counts = [
            len(url_hits) - n_strict for url_hits, n_strict in zip(hits, strict_counts)
        ]
        weights = [sum(filter(None, url_hits.values()), 0.0) for url_hits in hits]
        blocked = [
            n_strict > 0
            or (n_soft >= self.min_soft_terms and weight >= self.min_soft_weight)
            for n_strict, n_soft, weight in zip(strict_counts, soft_counts, weights)
        ]
        return {
            "strict_hits": pa.array(strict_counts, pa.int32()),
            "soft_hits": pa.array(soft_counts, pa.int32()),
            "soft_weight": weights,
            "verdict": [BLOCK if is_blocked else ALLOW for is_blocked in blocked],
        }


DEFAULT_BLOCKLIST = TermBlocklist(STRICT_TERMS, SOFT_TERMS)


def _longest_match_attribute(rules: Sequence[SiteRule], attribute: str) -> Column:
    """Return ``attribute`` of the longest matching rule. Ties prefer longer hosts, then BLOCK."""
    dotted_host = concat(lit("."), "host")
    ranked = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK)
    )
    cases = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            getattr(rule, attribute),
        )
        for rule in reversed(ranked)
    ]
    return coalesce(*cases, lit(None).cast("string"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    blocklist: TermBlocklist = DEFAULT_BLOCKLIST,
    url_col: str = "url",
) -> DataFrame:
    """Add a ``verdict`` to each row from its longest matching rule, falling back to the blocklist.

    Also adds ``host``, ``path``, the matching ``rule`` (null if none), the distinct term counts
    ``strict_hits`` and ``soft_hits``, and the total ``soft_weight``. One case-insensitive
    Aho-Corasick pass finds all terms in the percent-decoded URL; "sex" doesn't match in "essex".

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path continues to ``?`` or ``#``. Without ``://`` both are empty. Null or empty URLs are
    allowed, and long URLs are not truncated. Rows are classified independently without a shuffle,
    so duplicates get the same verdict and empty input gives empty output. Existing columns with
    the same names as the new ones are overwritten.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    clean_url = sanitise_text(url_col)
    host, path = (
        regexp_extract(clean_url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    schema = "strict_hits int, soft_hits int, soft_weight double, verdict string"
    return (
        with_kernel_columns(pages, clean_url, blocklist.judge, schema)
        .withColumn(
            "host", translate(host, string.ascii_uppercase, string.ascii_lowercase)
        )
        .withColumn("path", path)
        .withColumn("rule", _longest_match_attribute(rules, "name"))
        .withColumn(
            "verdict", coalesce(_longest_match_attribute(rules, "verdict"), "verdict")
        )
    )
