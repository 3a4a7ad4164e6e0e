"""Money and ratio expressions.

Money is stored as integer pence and reported in pounds at two decimals,
exactly; sums of pounds widen to decimal(28,2).  Ratios are doubles computed
from exact totals, NULL when the divisor is zero or missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pence_to_pounds(c: Column | str, scale: int = 2) -> Column:
    """Integer pence to pounds as decimal(18, scale), rounding half up past `scale`."""
    pounds = _col(c).cast(DecimalType(20, 0)) / F.lit(100)
    return F.round(pounds, scale).cast(DecimalType(18, scale))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL for a zero or NULL operand divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def cpm(money: Column | str, impressions: Column | str) -> Column:
    """Cost per thousand impressions: money x 1000 / impressions, as a double."""
    return safe_divide(_col(money) * F.lit(1000), impressions)
