"""URL filtering with allow/block rules, falling back to host reputation when no rule matches."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column
from shelfcast.llm import link_graph
from shelfcast.operators.joins import Lookup
from shelfcast.sources.scratch import Checkpoints

ALLOW, BLOCK = "allow", "block"
MAX_NET_DISTRUST = 0.5
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an absolute or protocol-relative href; other links stay on the same host.
LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a lowercase host and its subdomains, under a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path, as in ``example.com/en/``."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    max_net_distrust: float = MAX_NET_DISTRUST,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's key, ``host``, ``path``, ``rule``, ``verdict``, ``trust``, ``distrust``.

    A host's seed trust is the fraction of its pages that rules allow, and its seed distrust is the
    fraction they block. ``seeds`` (``host, trust, distrust``) adds any number of extra seeds. Both
    scores are propagated over the link graph. A page that matches no rule is blocked if its host's
    distrust exceeds its trust by more than ``max_net_distrust``, where a full seed has weight 1.
    Scores are accurate to a thousandth of a seed, or of that threshold if it is between 0 and 1.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Null or empty
    HTML has no links, and long HTML is never truncated. Duplicate rows each get a verdict, and empty
    input returns an empty DataFrame. Other columns are ignored. See :func:`apply_rules` for rule
    precedence.
    """
    renamed_df = pages.select(*map(as_column, (key, url, html))).toDF(
        "page", "url", "html"
    )
    verdicts_df = apply_rules(renamed_df, rules)
    with_host_df = verdicts_df.filter(F.col("host") != "")
    verdict_rates = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("int"))
        for verdict in (ALLOW, BLOCK)
    )
    weights_df = (
        with_host_df.groupBy("host")
        .agg(*verdict_rates)
        .toDF("host", *link_graph.SCORE_TYPES)
    )
    if seeds is not None:
        weights_df = weights_df.union(seeds.select(*weights_df.columns))
    tolerance = link_graph.TOLERANCE * (
        max_net_distrust if 0 < max_net_distrust < 1 else 1
    )
    with Checkpoints() as checkpoints:
        scores_df = link_graph.propagate_trust(
            extract_host_links(with_host_df), weights_df, tolerance=tolerance
        )
        reputation_lookup = Lookup.of(scores_df)
        checkpoints.retain_only(reputation_lookup.rows)

    scored_pages_df = reputation_lookup.join_to(
        verdicts_df.drop("html", "url"), ["host"], "left"
    )
    is_distrusted = F.col("distrust") - F.col("trust") > max_net_distrust
    return scored_pages_df.fillna(0.0, link_graph.SCORE_TYPES).select(
        F.col("page").alias(key),
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        *link_graph.SCORE_TYPES,
    )


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], *, url: str = "url"
) -> DataFrame:
    """Append ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if none matches).

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, and the path from there to a
    ``?`` or ``#``. The longest rule takes precedence; ties go to the longer host, then to block rules.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"a verdict is {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}"
        )
    url_col = F.coalesce(as_column(url).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url_col, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != BLOCK)
    )

    def get_first_match(field: str) -> Column:
        candidates = (
            F.when(_matches_rule(rule), getattr(rule, field)) for rule in sorted_rules
        )
        return F.coalesce(*candidates, F.lit(None).cast("string"))

    parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
    return parsed_df.withColumns(
        {"rule": get_first_match("name"), "verdict": get_first_match("verdict")}
    )


def extract_host_links(
    pages: DataFrame, *, host: str = "host", html: str = "html"
) -> DataFrame:
    """Return a ``source``, ``target`` edge for each host that a page's anchor tags link to."""
    targets = F.regexp_extract_all(
        as_column(html).cast("string"), F.lit(LINKED_HOST_PATTERN)
    )
    links_df = pages.select(as_column(host), F.explode(F.array_distinct(targets)))
    return links_df.toDF("source", "target").withColumn(
        "target", _ascii_lower(F.col("target"))
    )


def _matches_rule(rule: Rule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    return host_matches & F.col("path").startswith(rule.path)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ascii_uppercase, ascii_lowercase)
