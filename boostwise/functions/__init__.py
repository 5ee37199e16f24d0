"""Column-level helpers: hashing, learner-weight rules and test statistics."""

from boostwise.functions.hashing import unit_hash
from boostwise.functions.alpha import ALPHA_RULES, alpha_for

__all__ = ["unit_hash", "ALPHA_RULES", "alpha_for"]
