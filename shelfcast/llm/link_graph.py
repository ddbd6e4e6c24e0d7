"""Propagate trust and distrust scores over the host link graph.

Trust is personalised PageRank from trusted seeds: good hosts link to good hosts (Gyöngyi,
Garcia-Molina and Pedersen, 2004). Distrust is personalised PageRank from blocked seeds on the
reversed graph: a host that links to bad hosts is suspect (Krishnan and Raj, 2006).
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from shelfcast.functions.values import nan_to_null, total
from shelfcast.operators.joins import Lookup, join_lookup
from shelfcast.sources.scratch import Checkpoints, materialize

DAMPING = 0.85
TOLERANCE = 1e-3
SCORE_TYPES = ("trust", "distrust")
NODE_KEYS = ["walk", "host"]
STATE_METRICS = ("score", "moving", "surprise")


class _TailEstimate(NamedTuple):
    """Estimated remaining score, as a multiple of the latest increment, and its error bound."""

    to_come: float
    error: float


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for every ``host`` reachable from the seeds.

    ``links`` has ``source`` and ``target``; ``seeds`` has ``host`` and its weights ``trust`` and
    ``distrust``. Each random walk restarts at the seeds with probability ``1 - damping``, and from
    every dangling node. Its scores sum to its total seed weight, so without links each seed keeps
    its own weight. Both walks iterate together until every host's error is within ``tolerance``,
    regardless of the seed count. A total seed weight below 1 scales that walk's tolerance down.

    Links are deduplicated; self-links and links with a null endpoint are ignored. Duplicate seeds
    are summed, and missing or non-positive weights are ignored. To handle skew from high-degree
    hosts, incoming scores are pre-aggregated before the shuffle, and outgoing scores use a lookup
    join rather than a group-by.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be from 0 to below 1, and the tolerance above 0")
    with Checkpoints() as checkpoints:
        transitions = _build_transitions(links, damping)
        weights = seeds.select(
            "host", *(F.col(walk).cast("double") for walk in SCORE_TYPES)
        )
        initial = weights.unpivot("host", list(SCORE_TYPES), "walk", "moving").dropna()
        initial = initial.filter(nan_to_null("moving") > 0).withColumn(
            "score", F.col("moving")
        )
        state, seed_totals = _materialize_state(
            initial.withColumn("surprise", F.col("moving"))
        )
        if not all(math.isfinite(seed_totals[w].score) for w in SCORE_TYPES):
            raise ValueError("the seeds' weights must be finite")
        max_error = {w: tolerance * min(seed_totals[w].score, 1) for w in SCORE_TYPES}
        prev_totals, totals, decay = (
            seed_totals,
            seed_totals,
            dict.fromkeys(SCORE_TYPES, 0.0),
        )
        while any(
            _estimate_tail(totals[w], decay[w], damping).error > max_error[w]
            for w in SCORE_TYPES
        ):
            decay = {
                w: min(totals[w].moving / (prev_totals[w].moving or 1), damping)
                for w in SCORE_TYPES
            }
            prev_totals, (state, totals) = totals, _materialize_state(
                _propagate_step(state, transitions, decay)
            )
            checkpoints.retain_only(transitions, state.rows)
        checkpoints.retain_only(state.rows)

    def final_score(walk: str) -> Column:
        tail_factor = _estimate_tail(totals[walk], decay[walk], damping).to_come
        # Restarting from dangling nodes scales all scores of a walk by the same factor.
        scale = seed_totals[walk].score / (
            totals[walk].score + tail_factor * totals[walk].moving or 1
        )
        return (
            scale * _sum_for_walk(walk, F.col("score") + tail_factor * F.col("moving"))
        ).alias(walk)

    return state.rows.groupBy("host").agg(*map(final_score, SCORE_TYPES))


def _build_transitions(links: DataFrame, damping: float) -> DataFrame:
    """Return the ``next`` hosts per walk and host, with the ``share`` of score each receives."""
    edges_by_walk = F.expr(
        "stack(2, 'trust', source, target, 'distrust', target, source)"
    )
    distinct_links = materialize(
        links.select("source", "target").filter("source != target").distinct()
    )
    transitions = distinct_links.select(edges_by_walk.alias(*NODE_KEYS, "next"))
    shares = transitions.groupBy(*NODE_KEYS).agg(
        (damping / F.count("*")).alias("share")
    )
    return materialize(join_lookup(transitions, shares, NODE_KEYS))


def _propagate_step(
    state: Lookup, transitions: DataFrame, decay: dict[str, float]
) -> DataFrame:
    """Return the unaggregated next state; ``surprise`` is the residual from geometric decay."""
    flow = F.col("moving") * F.col("share")
    incoming = (
        state.join_to(transitions, NODE_KEYS)
        .filter(flow > 0)
        .select("walk", "next", flow, flow, flow)
    )
    walk_decay = F.coalesce(
        *(F.when(F.col("walk") == walk, decay[walk]) for walk in SCORE_TYPES)
    )
    accumulated = state.rows.select(
        *NODE_KEYS, "score", F.lit(0.0), -walk_decay * F.col("moving")
    )
    return accumulated.union(incoming).toDF(*NODE_KEYS, *STATE_METRICS)


def _materialize_state(contributions: DataFrame) -> tuple[Lookup, dict[str, Row]]:
    """Sum the metrics by walk and host, and collect each walk's totals of their absolute values."""
    sums = contributions.groupBy(*NODE_KEYS).agg(
        *(F.sum(m).alias(m) for m in STATE_METRICS)
    )
    observation = Observation()
    totals = (
        F.struct(*(_sum_for_walk(w, F.abs(m)).alias(m) for m in STATE_METRICS)).alias(w)
        for w in SCORE_TYPES
    )
    return Lookup.of(sums.observe(observation, *totals)), observation.get


def _estimate_tail(totals: Row, decay: float, damping: float) -> _TailEstimate:
    """Truncate the series or extrapolate it at rate ``decay``, whichever has the lower error bound.

    The bounds hold because omitted score retains at most ``damping`` of its mass per iteration.
    """
    error_factor = damping / (1 - damping)
    truncated = _TailEstimate(0.0, error_factor * totals.moving)
    geometric = _TailEstimate(
        decay / (1 - decay), error_factor * totals.surprise / (1 - decay)
    )
    return geometric if geometric.error < truncated.error else truncated


def _sum_for_walk(walk: str, value: Column) -> Column:
    return total(F.when(F.col("walk") == walk, value))
