"""Test statistics and their tail probabilities as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, sequence, sqrt, when

MIN_P_VALUE = 1e-300

# Each expansion converges to double precision within this many terms on its side of the switch point.
_TERMS = 120
_SWITCH_POINT = 4.5


def chi_square_tail(statistic: Column) -> Column:
    """Return the upper tail probability of the chi-square distribution with one degree of freedom.

    This equals erfc(x) for x = sqrt(statistic / 2), but Spark has no built-in erfc. Small values use the power
    series of erf (Abramowitz and Stegun 7.1.6) and large values use Laplace's continued fraction (7.1.14), so
    very small p-values keep their relative precision.
    """
    x = sqrt(statistic / 2)
    gaussian = exp(-statistic / 2) / math.sqrt(math.pi)
    descending_indices = sequence(lit(_TERMS), lit(1))
    series = aggregate(
        descending_indices, lit(1.0), lambda acc, n: 1 + acc * statistic / (2 * n + 1)
    )
    continued_fraction = aggregate(
        descending_indices, x, lambda acc, n: x + n / 2 / acc
    )
    p_value = when(statistic < _SWITCH_POINT, 1 - 2 * x * gaussian * series).otherwise(
        gaussian / continued_fraction
    )
    return when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def mcnemar_statistic(
    only_first_correct: Column, only_second_correct: Column
) -> Column:
    """Return McNemar's statistic with Edwards' continuity correction, or 0 if there are no discordant pairs."""
    corrected_diff = (F.abs(only_first_correct - only_second_correct) - 1).cast(
        "double"
    )
    discordant_count = only_first_correct + only_second_correct
    return when(discordant_count == 0, 0.0).otherwise(
        corrected_diff * corrected_diff / discordant_count
    )
