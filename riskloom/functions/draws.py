"""Deterministic random sampling based only on a seed and a row key.

Spark's samplers depend on the physical data layout, so task retries or a different file order
can change their results. Hash-based draws are reproducible across runs and partitionings.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, when, xxhash64

DEFAULT_SEED = 42
_POISSON_TAIL_TOLERANCE = 1e-12


def uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform draw in [0, 1). Different salts give independent draws."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *keys), 11) / 2.0**53


def choice(
    draw: Column, probabilities: Mapping[object, float], default: object
) -> Column:
    """Map a uniform draw to a weighted outcome. ``default`` gets the remaining probability."""
    outcome = when(lit(False), default)
    for value, upper_bound in zip(
        probabilities, accumulate(probabilities.values()), strict=True
    ):
        outcome = outcome.when(draw < upper_bound, value)
    return outcome.otherwise(default)


def poisson(draw: Column, mean: float) -> Column:
    """Map a uniform draw to a Poisson count using inverse transform sampling."""
    if mean <= 0:
        raise ValueError(f"The mean of a Poisson count must be positive, not {mean}.")
    pmf: dict[int, float] = {}
    while len(pmf) <= mean or pmf[len(pmf) - 1] > _POISSON_TAIL_TOLERANCE:
        count = len(pmf)
        pmf[count] = math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return choice(draw, pmf, len(pmf))
