"""Formulas for rates, the price index and prices.

Inputs are passed as column names, and nulls propagate to the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightfare.functions.rounding import round_float_error, round_half_up

# Columns that define a price band. The price formulas expect them on each input row.
PRICE_BAND_COLUMNS = ("base_price", "min_price", "max_price")


@dataclass(frozen=True)
class Damping:
    """Parameters for damping indexes outside ``[min_index, max_index]`` towards ``target``.

    ``kept_above`` and ``kept_below`` are the fractions of the distance to the target that remain
    after damping.
    """

    target: float = 0.9
    min_index: float = 0.7
    max_index: float = 1.13
    kept_above: float = 0.45
    kept_below: float = 0.35


DEFAULT_DAMPING = Damping()


def revpar(revenue: str, inventory: str) -> Column:
    """Compute revenue per available room, rounded to whole units. Zero inventory counts as 1."""
    divisor = f"if({inventory} = 0 OR {revenue} = 0, 1, {inventory})"
    return round_half_up(F.expr(f"{revenue} / {divisor}"))


def nightly_rate(total_price: str, room_count: str, nights: Column | str) -> Column:
    """Compute the rate per room night. A null or non-positive night count is treated as 1."""
    return F.try_divide(total_price, F.col(room_count) * F.greatest(nights, F.lit(1.0)))


def min_max_scale(value: str, low: str, high: str) -> Column:
    """Min-max scale the value to [0, 1]. Returns 0 if the range is a single point."""
    return F.expr(f"({value} - {low}) / if({high} = {low}, 1, {high} - {low})")


def min_max_restore(scaled: str, low: str, high: str) -> Column:
    """Invert `min_max_scale`."""
    return F.expr(f"{scaled} * ({high} - {low}) + {low}")


def anchor_price() -> Column:
    """Compute the price at an index of 1, a fixed weighted average of the row's band prices."""
    return F.expr("0.4 * base_price + 0.5 * max_price + 0.1 * min_price")


def asked_price(index: str) -> Column:
    """Compute the demand-based price before it is clamped to the price band."""
    return round_float_error(anchor_price() * F.col(index))


def bounded_price(index: str) -> Column:
    """Compute a new price, clamped to the price band and rounded half-even to a whole number.

    The maximum is checked first, which matters if the band's minimum exceeds its maximum.
    """
    price = asked_price(index)
    floor = F.col("min_price")
    ceiling = F.col("max_price")
    return F.rint(
        F.when(price > ceiling, ceiling).when(price < floor, floor).otherwise(price)
    )


def event_price(index: str, coefficient: str | None = None) -> Column:
    """Compute the serving price: apply the event coefficient, if any, and clamp to the price band.

    Unlike `bounded_price`, this rounds half away from zero and checks the minimum first.
    """
    price = round_float_error(
        anchor_price() * F.col(index) * F.expr(f"coalesce({coefficient or 1}, 1)")
    )
    floor = F.col("min_price")
    ceiling = F.col("max_price")
    return F.round(
        F.when(price < floor, floor).when(price > ceiling, ceiling).otherwise(price)
    )


def damped_index(index: str, damping: Damping = DEFAULT_DAMPING) -> Column:
    """Apply one damping step to the index. The result may still be out of bounds."""
    value = F.col(index)
    distance = F.abs(value - damping.target)
    return (
        F.when(
            value > damping.max_index, damping.target + distance * damping.kept_above
        )
        .when(value < damping.min_index, damping.target - distance * damping.kept_below)
        .otherwise(value)
    )


def relative_change(value: str, baseline: str) -> Column:
    """Compute the fractional change from the baseline, or null if the baseline is 0."""
    return F.try_divide(value, baseline) - 1
