"""Allow or block pages by URL rules, falling back to link-based host reputation when no rule matches.

Trust propagates from trusted hosts along outbound links (TrustRank; Gyöngyi et al., 2004). Distrust propagates from
blocked hosts back to the hosts that link to them (Krishnan and Raj, 2006). Both are personalised PageRank.
"""

import math
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.llm.rows import enrich_rows, text_or_empty
from variantry.scaling.scratch import materialize

# Hostname tokens that indicate gambling, adult content, pharmaceutical spam or advertising.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
    "adserver",
)

_ABSOLUTE_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)


class UrlFilterRule(NamedTuple):
    """A rule that allows or blocks URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlFilterRule],
    seeds_df: DataFrame | None = None,
    damping: float = 0.85,
    threshold: float = 0.1,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the host's ``trust`` and ``distrust``, and a ``verdict``.

    The longest matching rule takes precedence. If none matches, seed hosts use their seed label, and other hosts
    are blocked if distrust exceeds trust by more than ``threshold`` (seeds start with a score of 1). ``seeds_df``
    has ``host`` and ``trusted`` columns and defaults to :func:`derive_seed_hosts`. Hosts with conflicting seed
    labels are blocked.

    URLs that are null or lack ``://`` get an empty host and path, are excluded from the graph, and are allowed.
    Null HTML yields no links. Links between hosts are deduplicated across pages and duplicate rows.
    """
    raw_seeds_df = (
        derive_seed_hosts(pages_df, rules)
        if seeds_df is None
        else seeds_df.filter("host != '' AND trusted IS NOT NULL")
    )
    seeds_df = materialize(
        raw_seeds_df.groupBy("host").agg(F.bool_and("trusted").alias("trusted")),
        "seeds",
    )
    scores_df = propagate_trust(extract_host_links(pages_df), seeds_df, damping).join(
        seeds_df, "host", "left"
    )
    is_blocked = F.coalesce(
        ~F.col("trusted"), F.col("distrust") - F.col("trust") > threshold
    )
    verdicts_df = scores_df.select(
        F.col("host").alias("key"), "trust", "distrust", is_blocked.alias("is_blocked")
    )
    rule = _longest_matching_rule(rules)
    return enrich_rows(
        with_host_and_path(pages_df),
        verdicts_df,
        key=F.col("host"),
        columns=lambda host: {
            "rule": rule["name"],
            "verdict": F.coalesce(
                rule["verdict"], F.when(host["is_blocked"], "block").otherwise("allow")
            ),
            "trust": F.coalesce(host["trust"], F.lit(0.0)),
            "distrust": F.coalesce(host["distrust"], F.lit(0.0)),
        },
    )


def with_host_and_path(pages_df: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` (from the first ``://`` to ``/``, ``?`` or ``#``) and ``path`` (up to ``?`` or ``#``)."""
    host, path = (
        F.regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return pages_df.withColumns({"host": _lower_ascii(host), "path": path})


def extract_host_links(pages_df: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) edges of the host link graph, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all(text_or_empty("html"), F.lit(_ABSOLUTE_LINK_PATTERN))
    )
    links_df = with_host_and_path(pages_df).select(
        F.col("host").alias("source"), F.explode(targets).alias("target")
    )
    return (
        links_df.withColumn("target", _lower_ascii(F.col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def derive_seed_hosts(
    pages_df: DataFrame,
    rules: Sequence[UrlFilterRule],
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Return ``host`` and ``trusted`` for the hosts that can be labelled without the link graph.

    A host is blocked if the rules block most of its pages or a token of its name is in ``blocked_words``.
    Otherwise it is trusted if the rules allow more of its pages than they block.
    """
    verdict = _longest_matching_rule(rules)["verdict"]
    n_allowed = F.count_if(verdict == "allow")
    n_blocked = F.count_if(verdict == "block")
    has_blocked_word = F.exists(
        F.split("host", "[^a-z]+"), lambda token: token.isin(list(blocked_words))
    )
    trusted = F.when(has_blocked_word | (2 * n_blocked > F.count("*")), False).when(
        n_allowed > n_blocked, True
    )
    pages_by_host = (
        with_host_and_path(pages_df.select("url")).filter("host != ''").groupBy("host")
    )
    return pages_by_host.agg(trusted.alias("trusted")).filter("trusted IS NOT NULL")


def propagate_trust(
    links_df: DataFrame,
    seeds_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the distinct seeds in ``seeds_df``.

    Each seed starts with a mass of 1. In each iteration, a host multiplies the mass it last received by ``damping``
    and distributes it evenly among its neighbours. Its score is the sum of its mass over all iterations. Iteration
    stops once damping alone has reduced each seed's mass to ``tolerance``, or no mass propagates, so scores never
    depend on disconnected hosts. Skew from high-degree hosts is handled by partial aggregation and AQE skew joins.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "Damping must lie between 0 and 1, and the tolerance must be positive."
        )
    edges_df = materialize(
        links_df.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (trusted, host, neighbour)"
        ),
        "flows",
    )
    degrees_df = materialize(edges_df.groupBy("trusted", "host").count(), "degrees")
    mass_dfs = [seeds_df.select("trusted", "host", F.lit(1.0).alias("mass"))]
    for _ in range(math.ceil(math.log(tolerance, damping))):
        contribs_df = (
            mass_dfs[-1]
            .join(degrees_df, ["trusted", "host"])
            .withColumn("mass", F.expr("mass / count") * damping)
        )
        messages_df = edges_df.join(
            materialize(contribs_df, "parts"), ["trusted", "host"]
        )
        received_df = messages_df.groupBy(
            "trusted", F.col("neighbour").alias("host")
        ).agg(F.sum("mass").alias("mass"))
        mass_dfs.append(materialize(received_df, "wave"))
        if mass_dfs[-1].isEmpty():
            break
    return (
        reduce(DataFrame.union, mass_dfs)
        .groupBy("host")
        .agg(
            F.expr("round(sum(if(trusted, mass, 0)), 9) AS trust"),
            F.expr("round(sum(if(trusted, 0, mass)), 9) AS distrust"),
        )
    )


def _longest_matching_rule(rules: Sequence[UrlFilterRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``. Block rules win ties."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rule_array = F.array(
        *(
            F.struct(*map(F.lit, (rule.host + rule.path, *rule)))
            for rule in sorted_rules
        )
    )
    typed_rules = rule_array.cast(
        "array<struct<name: string, verdict: string, host: string, path: string>>"
    )

    def matches_url(rule: Column) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & F.col("path").startswith(rule["path"])

    return F.get(F.filter(typed_rules, matches_url), 0)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
