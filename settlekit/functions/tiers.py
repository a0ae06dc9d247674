"""Commission tiers: the average rating selects a rate and a per-delivery minimum.

The mean is never computed as a rounded number. A threshold t = p / q is
tested exactly on the integer rating sum and count: r < t  <=>  sum * q < p * count.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Tier:
    below: Decimal | None  # applies while the mean is under this bound; None for the top tier
    rate: Decimal
    minimum: Decimal


# Commission tiers of the settlement rules, lowest rating first: mean below 4
# pays 5% with at least 100 per delivery, below 4.5 pays 7% with at least 150,
# below 4.9 pays 8% with at least 175, and 4.9 or more (or no rating) 10% with
# at least 200.
DEFAULT_TIERS: tuple[Tier, ...] = (
    Tier(Decimal("4"), Decimal("0.05"), Decimal("100")),
    Tier(Decimal("4.5"), Decimal("0.07"), Decimal("150")),
    Tier(Decimal("4.9"), Decimal("0.08"), Decimal("175")),
    Tier(None, Decimal("0.10"), Decimal("200")),
)
# Payout of a delivery without a courier, which matches no tier: only the
# fallback minimum applies.
UNMATCHED_MINIMUM = Decimal("200")
# Company share of the order value and courier share of tips.
PROCESSING_FEE_RATE = Decimal("0.25")
TIP_SHARE = Decimal("0.95")


def tier_index(rating_sum: Column, rating_count: Column,
               tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> Column:
    """0-based tier for an exact mean sum / count; no rating selects the top tier."""
    expr = F.lit(len(tiers) - 1)
    for i in reversed(range(len(tiers) - 1)):
        bound = Fraction(tiers[i].below)
        below = rating_sum * F.lit(bound.denominator) < rating_count * F.lit(bound.numerator)
        expr = F.when((rating_count > 0) & below, F.lit(i)).otherwise(expr)
    return expr


def pick(index: Column, values: list, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> Column:
    """The value for the tier at ``index`` (a column of tier numbers)."""
    expr = None
    for i, value in enumerate(values):
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(index == i, v) if expr is None else expr.when(index == i, v)
    return expr


def rate_of(index: Column, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> Column:
    return pick(index, [t.rate for t in tiers], tiers).cast("decimal(3,2)")


def minimum_of(index: Column, tiers: tuple[Tier, ...] = DEFAULT_TIERS) -> Column:
    return pick(index, [t.minimum for t in tiers], tiers).cast("decimal(14,2)")


def payout(amount: Column, rate: Column, minimum: Column) -> Column:
    """Per-delivery payout: the larger of amount x rate and the minimum, exact.

    GREATEST skips NULLs, so a NULL amount or rate pays the minimum.
    """
    return F.greatest(amount * rate, minimum).cast("decimal(18,4)")


def exact_mean_3(total: Column, count: Column) -> Column:
    """total / count rounded once, half away from zero, to 3 decimals; NULL when count is 0.

    Integer arithmetic, floor((2000 * |total| + count) / (2 * count)) with the
    sign put back, instead of a decimal division that would round twice.
    """
    num = F.lit(2000) * F.abs(total) + count
    den = F.lit(2) * count
    quotient = (num - F.pmod(num, den)).cast("decimal(38,0)") / den.cast("decimal(38,0)")
    signed = F.when(total < 0, -quotient).otherwise(quotient).cast("decimal(38,0)")
    return F.when(count > 0, (signed * F.lit(Decimal("0.001"))).cast("decimal(14,3)"))
