"""The five AdaBoost learner-weight rules, as plain scalar functions.

The weighted error of a round is a single scalar, so the learner weight is
computed once on the Spark driver and folded into the next projection as a
literal.
"""

from __future__ import annotations

import math

EPS = 1e-10

# Rule names, in the order they are reported.
ALPHA_RULES = ("full", "smoothed", "floor", "clip", "guarded")


def alpha_for(rule: str, e: float, eps: float = EPS) -> float | None:
    """Learner weight for weighted error ``e`` under ``rule``.

    full:     ln((1-e)/e), a zero e read as eps
    smoothed: 0.5 ln((1-e+eps)/(e+eps))
    floor:    0.5 ln((1-e)/e), a zero e read as eps
    clip:     0.5 ln((1-e)/e) with e clipped to [eps, 1-eps]
    guarded:  None (reject) if e > 0.5, 1 if e == 0, else smoothed
    """
    if rule == "full":
        ee = eps if e == 0 else e
        return math.log((1 - ee) / ee)
    if rule == "smoothed":
        return 0.5 * math.log((1 - e + eps) / (e + eps))
    if rule == "floor":
        ee = eps if e == 0 else e
        return 0.5 * math.log((1 - ee) / ee)
    if rule == "clip":
        ee = min(max(e, eps), 1 - eps)
        return 0.5 * math.log((1 - ee) / ee)
    if rule == "guarded":
        if e > 0.5:
            return None
        if e == 0:
            return 1.0
        return 0.5 * math.log((1 - e + eps) / (e + eps))
    raise ValueError(f"unknown alpha rule {rule!r}")
