"""Exact decimal money arithmetic and the courier payout tiers.

Amounts stay decimal end to end; rounding happens once, as the last step,
half away from zero (Spark's decimal cast and ``round`` both round HALF_UP).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums take these types before they meet a rate: narrow enough for Spark to keep
# every digit of the product, so nothing is rounded before the final cast.
PRECISE_TOTAL, PRECISE_TIPS, PRECISE_PAYOUT = "decimal(28,5)", "decimal(28,2)", "decimal(30,7)"

# Share of the order total kept by the platform.
PROCESSING_FEE = Decimal("0.25")
# Share of tips passed on to the courier (5 % covers payment processing).
TIP_SHARE = Decimal("0.95")

# Courier payout tiers by average rating r: (upper bound of r, share of the
# order total, minimum payout).  The first tier whose bound exceeds r applies;
# the last tier has no bound.
COURIER_TIERS = (
    (Decimal("4"), Decimal("0.05"), Decimal("100")),
    (Decimal("4.5"), Decimal("0.07"), Decimal("150")),
    (Decimal("4.9"), Decimal("0.08"), Decimal("175")),
    (None, Decimal("0.10"), Decimal("200")),
)


def dec(value) -> Column:
    """A decimal literal (never a double)."""
    return F.lit(Decimal(str(value)))


def amount(c: Column) -> Column:
    """Round once to the stored money type decimal(14,2)."""
    return c.cast("decimal(14,2)")


def exact_mean(total: Column, count: Column) -> Column:
    """total / count as a decimal with 18 fractional digits."""
    return total.cast("decimal(20,0)") / count.cast("decimal(20,0)")


def tier_number(rate_sum: Column, rate_count: Column, tiers=COURIER_TIERS) -> Column:
    """1-based tier of the exact mean rate_sum / rate_count.

    Compares ``rate_sum < bound * rate_count`` so that the boundary test is
    exact whatever the mean's expansion.
    """
    expr = None
    for i, (bound, _, _) in enumerate(tiers, start=1):
        if bound is None:
            expr = F.lit(i) if expr is None else expr.otherwise(F.lit(i))
            break
        cond = rate_sum.cast("decimal(30,0)") < dec(bound) * rate_count.cast("decimal(30,0)")
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def tier_value(tier: Column, position: int, tiers=COURIER_TIERS) -> Column:
    """The share (position 1) or minimum (position 2) of a tier number."""
    expr = None
    for i, row in enumerate(tiers, start=1):
        value = dec(row[position])
        expr = F.when(tier == i, value) if expr is None else expr.when(tier == i, value)
    return expr


def courier_payout(total: Column, tier: Column, tiers=COURIER_TIERS) -> Column:
    """greatest(total * share, minimum) for the tier, unrounded."""
    share = total.cast(PRECISE_TOTAL) * tier_value(tier, 1, tiers)
    return F.greatest(share, tier_value(tier, 2, tiers))
