"""Division and rounding helpers shared by all cost and rate metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, try_divide

from funnelwright.functions.columns import ColumnOrName, as_column


def round_scaled(value: Column, decimal_places: int) -> Column:
    """Scale a double by a power of ten, round half away from zero and scale back.

    ``F.round(value, decimal_places)`` rounds the double's decimal representation instead, which can be a cent
    higher near a tie: 12.76 / 88 gives 0.14 here and 0.15 with ``F.round``. Published figures use this function.
    """
    scale = 10.0**decimal_places
    return F.round(value * scale) / scale


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    decimal_places: int | None = None,
) -> Column:
    """Return the quotient as a double, or null if either operand is null or the denominator is zero.

    Monetary amounts are summed exactly as decimals and only cast to double for this division.
    """
    quotient = try_divide(as_column(numerator).cast("double"), as_column(denominator))
    return (
        quotient if decimal_places is None else round_scaled(quotient, decimal_places)
    )


def whole_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return the ratio of two counts as an integer percentage, rounded half up using exact integer arithmetic."""
    part, total = as_column(part), as_column(total)
    return call_function("div", 200 * part + total, 2 * total).cast("int")
