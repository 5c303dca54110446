"""Sums, means and rates. All ignore nulls, and division by zero returns null.

Metrics that get rounded use decimal division. Floating-point error can push a tie in the wrong direction, and
Spark's decimal ``avg`` already rounds to six decimal places, which would cause double rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, count_if, lit, try_divide

from wardlight.schemas import BIGINT, DOUBLE, MONEY_TOTAL

MILLION = 1_000_000


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(numerator.cast(DOUBLE), denominator.cast(DOUBLE))


def exact_ratio(numerator: Column, count: Column) -> Column:
    """Divide an amount or count by a count to 18 decimal places, enough to detect rounding ties exactly."""
    return try_divide(numerator.cast(MONEY_TOTAL), count.cast(BIGINT))


def round_half_even(value: Column, scale: int = 2) -> Column:
    """Round ties to the nearest even digit, as the management reports do."""
    return bround(value, scale).cast(DOUBLE)


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round ties away from zero, as the dashboard does."""
    return F.round(value, scale).cast(DOUBLE)


def sum_or_zero(values: Column | str) -> Column:
    """Sum integer values, returning 0 if there are none."""
    return coalesce(F.sum(values), lit(0))


def sum_money(amounts: Column | str) -> Column:
    """Sum monetary amounts to the cent, returning 0 if there are none."""
    return sum_or_zero(amounts).cast(MONEY_TOTAL)


def mean(values: Column | str) -> Column:
    """Return the unrounded mean. The sum is exact, so the result does not depend on partitioning."""
    return ratio(F.sum(values), F.count(values))


def exact_mean(values: Column | str) -> Column:
    """Return the mean as a decimal suitable for rounding."""
    return exact_ratio(F.sum(values), F.count(values))


def fraction_true(flags: Column | str) -> Column:
    """Return the unrounded fraction of non-null flags that are true."""
    return ratio(count_if(flags), F.count(flags))


def exact_percent_true(flags: Column | str) -> Column:
    """Return the percentage of non-null flags that are true, as a decimal suitable for rounding."""
    return exact_ratio(100 * count_if(flags), F.count(flags))
