"""Seeded, deterministic pseudo-random numbers derived from row keys.

A draw is a pure function of (seed, purpose, key), so recomputing a lost
partition gives the same rows, and results do not depend on partitioning or
row order.  Different purposes give independent draws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def seeded_hash(seed: int, purpose: str, *keys: Column | str) -> Column:
    """64-bit hash of the keys, salted by seed and purpose."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)


def seeded_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform double in [0, 1) from the keys."""
    return seeded_hash(seed, purpose, *keys).bitwiseAND(F.lit(_MASK_53)).cast("double") / float(1 << 53)
