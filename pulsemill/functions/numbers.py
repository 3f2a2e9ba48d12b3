"""Numeric parsing, clamping, scaling and division. Both null and NaN are treated as missing values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemill.functions.columns import ColumnOrName, to_column

# Optional sign, ASCII digits with at most one decimal point, optional exponent. A plain cast would also
# accept "NaN", "1f" and hexadecimal numbers.
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"


def nan_to_null(number: ColumnOrName) -> Column:
    """Return the number as a double, replacing NaN with null."""
    return F.nanvl(number, F.expr("double(null)"))


def fill_missing(number: ColumnOrName, fill_value: float) -> Column:
    """Return the number as a double, replacing missing values with ``fill_value``."""
    return F.coalesce(nan_to_null(number), F.lit(float(fill_value)))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double, allowing surrounding spaces. Invalid or non-finite values become null."""
    text = to_column(text)
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z") & (F.abs(number) < math.inf), number
    )


def clamp(number: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]``. Missing values become null."""
    clamped = F.least(F.greatest(number, F.lit(float(low))), F.lit(float(high)))
    return F.when(F.isnotnull(nan_to_null(number)), clamped)


def min_max_scale(number: ColumnOrName, low: float, high: float) -> Column:
    """Scale ``[low, high]`` to ``[0, 1]`` without clamping. If ``low == high``, every number maps to 0."""
    if low == high:
        return clamp(number, 0.0, 0.0)
    return (nan_to_null(number) - float(low)) / float(high - low)


def scale_fixed_range(
    number: ColumnOrName, low: float = 0.0, high: float = 1.0
) -> Column:
    """Min-max scale with fixed bounds, as streaming requires. Missing values are imputed with the midpoint, 0.5."""
    return fill_missing(min_max_scale(number, low, high), 0.5)


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 4) -> Column:
    """Divide two integers and round half to even at ``digits`` decimals. A zero or null denominator gives 0.

    Uses decimal division because floating-point error can make an exact tie round the wrong way.
    """
    quotient = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.coalesce(F.bround(quotient, digits).cast("double"), F.lit(0.0))


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail probability of the chi-square distribution, or 1 for zero degrees of freedom."""
    statistic = to_column(statistic)
    dof = to_column(dof)
    gamma_class = F.lit("org.apache.commons.math3.special.Gamma")
    p_value = F.java_method(
        gamma_class, F.lit("regularizedGammaQ"), dof / 2.0, statistic / 2.0
    )
    return F.when(dof > 0, p_value.cast("double")).otherwise(1.0)
