"""Exact money arithmetic on decimals.

Averages, ratios and percents are rounded once, halves away from zero, with
exact decimal operations only, so no result passes through floating point
or an intermediate rounding, whatever the size of the operands.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_WIDE = "decimal(38,6)"


def parse_money(col: Column, data_type: str = MONEY) -> Column:
    """Decimal text with a dot into a decimal; anything else becomes NULL."""
    return F.when(col.rlike(MONEY_PATTERN), col.try_cast(data_type))


def div_round(num: Column, den: Column, places: int = 2) -> Column:
    """num / den rounded to `places`, halves away from zero; NULL when den is 0 or NULL.

    With n = num * 10**places and d = den, the result in units of 10**-places
    is sign * floor((2|n| + |d|) / 2|d|). The floor is taken as
    (a - a % b) / b, which is exact on decimals.
    """
    n = (num.cast(_WIDE) * F.lit(10 ** places)).cast(_WIDE)
    d = den.cast(_WIDE)
    a = (F.abs(n) * 2 + F.abs(d)).cast(_WIDE)
    b = (F.abs(d) * 2).cast(_WIDE)
    whole = ((a - a % b) / b).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    scaled = signed * F.lit(Decimal(1).scaleb(-places))
    return F.when(d != 0, scaled.cast(f"decimal(38,{places})"))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole, exact, rounded once."""
    return div_round(part * F.lit(100), whole, places)


def exact_mean(col: Column, places: int = 2) -> Column:
    """Aggregate: mean of the non-NULL values, exact and rounded once."""
    return div_round(F.sum(col), F.count(col), places)


def money_sum(col: Column) -> Column:
    """Aggregate: sum as decimal(38,2)."""
    return F.sum(col).cast("decimal(38,2)")

