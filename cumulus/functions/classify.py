"""Threshold tiers and substring rules as CASE expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scoring class of a player season from points per game: strictly above the bound.
SCORING_TIERS = [(20, "star"), (15, "good"), (10, "average")]
SCORING_DEFAULT = "bad"
SCORING_CLASSES = ["bad", "average", "good", "star"]

# Quality class of an actor year from the mean film rating: strictly above the bound.
QUALITY_TIERS = [(8, "star"), (7, "good"), (6, "average")]
QUALITY_DEFAULT = "bad"

# Traffic channel of a referrer: the first rule whose substring occurs wins,
# otherwise the referrer itself is the channel.
REFERRER_CHANNEL_RULES = [
    (("linkup",), "Linkup"),
    (("t.chirp", "l.chirp"), "Chirp"),
    (("findly",), "Findly"),
    (("lernwerk",), "On Site"),
]


def classify_thresholds(value: Column, tiers: Sequence[tuple[float, str]],
                        default: str) -> Column:
    """Label of the first tier whose bound ``value`` strictly exceeds.

    Tiers are tried in the given order; NULL and values under every bound get
    ``default``.
    """
    expr = None
    for bound, label in tiers:
        cond = value > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def classify_patterns(value: Column, rules: Sequence[tuple[Sequence[str], str]],
                      passthrough: bool = True, default: str | None = None) -> Column:
    """Label of the first rule with a case-sensitive substring of ``value``.

    Unmatched values pass through unchanged (or get ``default``); NULL stays NULL.
    """
    expr = None
    for needles, label in rules:
        cond = None
        for needle in needles:
            hit = F.instr(value, needle) > 0
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = value if passthrough else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def referrer_channel(referrer: Column) -> Column:
    return classify_patterns(referrer, REFERRER_CHANNEL_RULES)


def scoring_class(pts: Column) -> Column:
    return classify_thresholds(pts, SCORING_TIERS, SCORING_DEFAULT)


def quality_class(mean_rating: Column) -> Column:
    return classify_thresholds(mean_rating, QUALITY_TIERS, QUALITY_DEFAULT)
