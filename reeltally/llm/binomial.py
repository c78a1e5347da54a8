"""Exact binomial tails as built-in functions, for up to billions of trials."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# By Hoeffding's bound, terms over `sqrt(20 * trials)` from the largest are below `exp(-40)` of it.
_SQUARED_TAIL_CUTOFF_PER_TRIAL = 20

# The largest number whose factorial fits a long.
_MAX_FACTORIAL_INPUT = 20
# The coefficients of 1/n, 1/n**3, 1/n**5 and 1/n**7 in Stirling's series.
_STIRLING_COEFFICIENTS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680)


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """The probability of at most so many successes, summed term by term from logarithms.

    Terms that are too small to change a double are skipped, so the work grows only with the square
    root of the trials. `chance` lies strictly between 0 and 1.
    """
    largest = F.least(successes, F.floor((trials + 1) * chance))
    reach = F.ceil(F.sqrt(trials * float(_SQUARED_TAIL_CUTOFF_PER_TRIAL)))
    low = F.greatest(largest - reach, F.lit(0))
    high = F.least(largest + reach, successes)

    def state(term: Column, total: Column) -> Column:
        return F.struct(term.alias("term"), total.alias("total"))

    def add_term(sums: Column, count: Column) -> Column:
        ratio = (trials - count) / (count + 1) * (chance / (1 - chance))
        return state(sums.term + F.log(ratio), sums.total + F.exp(sums.term))

    first = state(_log_probability(low, trials, chance), F.lit(0.0))
    return F.aggregate(F.sequence(low, high), first, add_term)["total"]


def _log_probability(successes: Column, trials: Column, chance: float) -> Column:
    failures = trials - successes
    orders = (
        _log_factorial(trials) - _log_factorial(failures) - _log_factorial(successes)
    )
    return orders + successes * math.log(chance) + failures * math.log1p(-chance)


def _log_factorial(count: Column) -> Column:
    tail = sum(
        factor * F.pow(count, -1 - 2 * at)
        for at, factor in enumerate(_STIRLING_COEFFICIENTS)
    )
    series = (count + 0.5) * F.log(count) - count + math.log(math.tau) / 2 + tail
    return F.when(count > _MAX_FACTORIAL_INPUT, series).otherwise(
        F.log(F.factorial(count))
    )
