"""Rounding helpers for monetary amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_float_error(amount: Column | str) -> Column:
    """Round to six decimal places, so that 150 * 0.57 is 85.5 and not 85.49999999999999."""
    return F.round(amount, 6)


def round_half_up(amount: Column | str) -> Column:
    """Round a computed amount to a whole number, with ties rounded away from zero."""
    return F.round(round_float_error(amount))
