"""Allow or block pages by URL rules, falling back to host reputation when no rule matches."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    lit,
    regexp_extract,
    struct,
    transform,
    translate,
    when,
)

from shipstop.llm.corpus import stage
from shipstop.llm.link_graph import SCORE_COLUMNS, extract_linked_hosts, propagate_trust
from shipstop.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a hostname as gambling, adult or pharmacy spam.
SPAM_WORDS = ("bets", "betting", "casino", "pills", "poker", "porn", "viagra", "xxx")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    spam_words: Sequence[str] = SPAM_WORDS,
    distrust_threshold: float = 0.01,
    damping: float = 0.85,
) -> DataFrame:
    """Classify every row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and
    ``distrust``. The longest matching rule applies, and block rules win ties.

    Unmatched pages inherit their host's verdict. A host is a blocked seed if its name contains one
    of ``spam_words`` or rules block most of its pages; otherwise it is a trusted seed if rules
    allow most. Seed scores are propagated over the link graph of all pages. A non-seed host is
    blocked if its distrust exceeds both its trust and ``distrust_threshold``.

    A URL that is null or has no ``://`` gets an empty host and path, propagates no score and is
    allowed. Null HTML has no links. Duplicate rows are each classified; other columns are ignored.
    """
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        transform(extract_linked_hosts(col("html")), _lower_ascii).alias("targets"),
    )
    pages_with_rules = stage(
        parsed.withColumn("fit", _match_longest_rule(rules)).select(
            *parsed.columns, "fit.*"
        )
    )
    pages_with_host = pages_with_rules.where(col("host") != "")
    links = pages_with_host.select(
        col("host").alias("source"), explode("targets").alias("target")
    )
    seeds = stage(_build_seeds(pages_with_host, links, spam_words))
    host_scores = propagate_trust(links, seeds, damping).join(seeds, "host", "left")

    is_distrusted = col("distrust") > greatest("trust", lit(distrust_threshold))
    is_blocked = coalesce(col("score") == "distrust", is_distrusted)
    verdict = coalesce("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))
    scored_pages = lookup(pages_with_rules, host_scores, ["host"]).fillna(
        0.0, list(SCORE_COLUMNS)
    )
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), *SCORE_COLUMNS
    )


def _lower_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(host_matches & col("path").startswith(rule.path), result)

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    return coalesce(
        *map(match_rule, ranked_rules),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _build_seeds(
    pages: DataFrame, links: DataFrame, spam_words: Sequence[str]
) -> DataFrame:
    """Return each seed host and the ``score`` it propagates. A host may be only a link target."""
    verdict = col("verdict")
    host_verdicts = pages.select("host", lit(1).alias("pages"), verdict).unionByName(
        links.select(col("target").alias("host")), allowMissingColumns=True
    )
    spam_pattern = "|".join(map(re.escape, spam_words)) or "(?!)"
    is_spam = col("host").rlike(f"(?<![a-z])(?:{spam_pattern})(?![a-z])")
    has_majority = {
        label: 2 * count_if(verdict == label) > F.sum("pages")
        for label in (ALLOW, BLOCK)
    }
    score = when(is_spam | has_majority[BLOCK], "distrust").when(
        has_majority[ALLOW], "trust"
    )
    return host_verdicts.groupBy("host").agg(score.alias("score")).dropna()
