"""URL filtering by explicit rules, with host reputation in the link graph as the fallback.

Trust propagates from trusted hosts along links, as personalised PageRank, because good sites rarely
link to bad ones. Distrust propagates from blocked hosts along reversed links, so a site is
penalised for its outbound links but not for its inbound links.
"""

from __future__ import annotations

import itertools
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
    zeroifnull,
)

from ebbwatch.errors import SettingsError
from ebbwatch.operators.joins import skew_safe_join
from ebbwatch.runtime import materialize_as_parquet
from ebbwatch.sources.files import scratch_folder

ALLOW, BLOCK = "allow", "block"

# Words in a host name that mark adult, advertising, gambling, pharmacy and spam sites.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

_URL = r"://([^/?#]*)([^?#]*)"
_ANCHOR = r"<[aA]\s[^<>]*+>"
_LINKED_HOST = r"""(?i)\shref\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s>]+)"""
_NOFOLLOW_REL = r"""(?i)\srel\s*+=\s*+["']?[\w ]*\b(?:nofollow|ugc)\b"""

# Aggregate scores at this interval to keep the query plan small regardless of the iteration count.
_STEPS_PER_SUM = 16


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise SettingsError(f"A rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """Host and path, such as `example.com/en/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class PropagationConfig:
    """Reputation propagation settings. Each seed starts at a score of 1, regardless of graph size.

    Attributes:
        damping: Fraction of its score that a host propagates, split evenly among its links.
        tolerance: Maximum total error across all scores at convergence, as a fraction of
            `min_distrust` or of one seed's score, whichever is less.
        min_distrust: A host is blocked if its distrust is at least this, and at least its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.2

    def __post_init__(self) -> None:
        if not (
            0 < self.damping < 1 and 0 < self.tolerance < 1 and self.min_distrust > 0
        ):
            raise SettingsError(
                "Damping and tolerance lie between 0 and 1, the threshold above 0"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    seeds: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each (page_id, url, html) row as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust`.

    The longest matching rule takes precedence, with ties broken by rule order. Unmatched pages get
    their host's verdict. A host is a blocked seed if its name contains one of `blocked_words` or
    the rules block most of its pages; otherwise it is a trusted seed if they allow most. `seeds`
    can supply additional (host, verdict) rows.

    A null URL, or one without `://`, has an empty host and path, is excluded from the graph and is
    allowed, like any host with no distrust. Null HTML yields no links. Duplicate rows are
    preserved, extra columns are ignored, and empty input returns no rows.
    """
    rule_results = apply_rules(pages, rules)
    links = materialize_as_parquet(extract_host_links(pages))
    seed_hosts = _find_seed_hosts(rule_results, links, blocked_words)
    if seeds is not None:
        seed_hosts = seed_hosts.unionByName(
            seeds.select("host", "verdict").dropna()
        ).distinct()
    scored = skew_safe_join(
        rule_results, compute_host_reputation(links, seed_hosts, config), ["host"]
    )
    is_distrusted = col("distrust") >= greatest("trust", lit(config.min_distrust))
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.fillna(0.0, ["trust", "distrust"]).withColumn("verdict", verdict)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each page's `host`, `path`, best matching `rule` and `verdict` (null if unmatched)."""
    matches = [
        when(rule.fits(col("host"), col("path")), lit([rule.name, rule.verdict]))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return pages.select(
        "page_id", _host().alias("host"), _url_part(2).alias("path")
    ).select("*", best_match[0].alias("rule"), best_match[1].alias("verdict"))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the distinct (`source`, `target`) hyperlink edges between different hosts.

    Links marked `nofollow` or `ugc` are excluded because the site does not endorse them.
    """
    anchors = regexp_extract_all("html", lit(_ANCHOR), 0)
    endorsed = F.filter(
        anchors, lambda tag: tag.contains("//") & ~tag.rlike(_NOFOLLOW_REL)
    )
    hosts = transform(
        endorsed, lambda tag: _ascii_lower(regexp_extract(tag, _LINKED_HOST, 1))
    )
    links = pages.select(_host().alias("source"), explode(hosts).alias("target"))
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` reachable from `seeds` (host, verdict).

    Both solve score = seed + damping * (score propagated by neighbours), which is personalised
    PageRank up to a constant factor. Each iteration propagates only the previous iteration's
    delta, handling both scores in one join. A delta can contribute at most damping / (1 - damping)
    times itself in later iterations, so the loop runs until that bound is within tolerance,
    regardless of the number of seeds.
    """
    max_error = config.tolerance * min(config.min_distrust, 1)
    convergence_threshold = max_error * (1 - config.damping) / config.damping
    forward_edges = links.select(
        lit(ALLOW).alias("verdict"), col("source").alias("host"), "target"
    )
    edges = forward_edges.union(links.select(lit(BLOCK), "target", "source"))
    key_cols = ["verdict", "host"]
    with scratch_folder(links.sparkSession, "reputation") as scratch_dir:
        edge_weights = edges.groupBy(*key_cols).agg(
            (config.damping / count("*")).alias("share")
        )
        edges = materialize_as_parquet(
            skew_safe_join(
                edges, materialize_as_parquet(edge_weights, scratch_dir), key_cols
            ),
            scratch_dir,
        )
        delta = total = materialize_as_parquet(
            seeds.select(*key_cols, lit(1.0).alias("score")), scratch_dir
        )
        for iteration in itertools.count(1):
            contributions = (
                skew_safe_join(edges, delta, key_cols, "inner")
                .groupBy("verdict", col("target").alias("host"))
                .agg(F.sum(col("score") * col("share")).alias("score"))
            )
            delta = materialize_as_parquet(contributions, scratch_dir)
            total = total.unionByName(delta)
            if (
                delta.agg(zeroifnull(F.sum("score"))).first()[0]
                <= convergence_threshold
            ):
                break
            if iteration % _STEPS_PER_SUM == 0:
                total = materialize_as_parquet(
                    total.groupBy(*key_cols).agg(F.sum("score").alias("score")),
                    scratch_dir,
                )
        scores = [
            F.round(
                F.sum(when(col("verdict") == verdict, col("score")).otherwise(0.0)), 12
            )
            for verdict in (ALLOW, BLOCK)
        ]
        return materialize_as_parquet(
            total.groupBy("host").agg(*scores).toDF("host", "trust", "distrust")
        )


def _find_seed_hosts(
    rule_results: DataFrame, links: DataFrame, blocked_words: Sequence[str]
) -> DataFrame:
    """Find seed hosts among both crawled hosts and hosts that appear only as link targets."""
    pattern = "|".join(map(re.escape, blocked_words))
    has_blocked_word = (
        col("host").rlike(f"(?<![a-z])(?:{pattern})(?![a-z])")
        if pattern
        else lit(False)
    )

    def is_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    verdict = when(has_blocked_word | is_majority(BLOCK), BLOCK).when(
        is_majority(ALLOW), ALLOW
    )
    crawled_seeds = rule_results.groupBy("host").agg(verdict.alias("verdict")).dropna()
    link_targets = links.select(
        col("target").alias("host"), lit(BLOCK).alias("verdict")
    )
    return crawled_seeds.unionByName(link_targets.filter(has_blocked_word)).distinct()


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL, group)


def _host() -> Column:
    return _ascii_lower(_url_part(1))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
