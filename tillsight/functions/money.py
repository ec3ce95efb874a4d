"""Deterministic monetary sums that are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, when

# At or above this magnitude, a double lacks the precision for paise and scaling it could overflow.
_LARGE_AMOUNT_THRESHOLD = 1e15


def money_sum(amount: Column | str) -> Column:
    """Sum amounts to ten decimal places, rounding to a double only once at the end.

    Whole and fractional paise are summed as integer-valued doubles. This is exact up to 90 trillion rupees and
    several times faster than Spark decimals. Larger sums incur floating-point rounding but never fail.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    in_range_amount = when(F.abs(amount) >= _LARGE_AMOUNT_THRESHOLD, 0.0).otherwise(
        amount
    )
    paise = rint(in_range_amount * 100)
    scaled_remainder = rint((in_range_amount - paise / 100) * 1e10)
    return (F.sum(paise) + F.sum(scaled_remainder) / 1e8) / 100 + F.sum(
        amount - in_range_amount
    )
