"""Money expressions.

Amounts stay decimal from input to output: products of decimals are exact in
Spark, and ``round`` on a decimal rounds halves away from zero.  Dividing by
100 is written as multiplying by an exact ``0.01`` so no value ever passes
through a double.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hundred() -> Column:
    return F.lit(Decimal("100"))


def _one_hundredth() -> Column:
    return F.lit(Decimal("0.01"))


# Types of finished amounts.
MONEY = "decimal(10,2)"
PERCENT = "decimal(5,2)"


def to_cents(amount: Column) -> Column:
    """Round an exact decimal to cents, halves away from zero."""
    return F.round(amount, 2).cast(MONEY)


def gross_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit price, in cents."""
    return to_cents(quantity.cast("decimal(20,0)") * unit_price)


def net_amount(quantity: Column, unit_price: Column, discount_percent: Column) -> Column:
    """quantity x unit price x (100 - discount%) / 100, rounded on its own."""
    return to_cents(
        quantity.cast("decimal(20,0)") * unit_price * (_hundred() - discount_percent) * _one_hundredth()
    )


def discount_amount(quantity: Column, unit_price: Column, discount_percent: Column) -> Column:
    """quantity x unit price x discount% / 100, rounded on its own.

    Net and discount are each rounded separately, so on an exact half cent
    they may add up to a cent more than gross; never derive one from the
    other two.
    """
    return to_cents(
        quantity.cast("decimal(20,0)") * unit_price * discount_percent * _one_hundredth()
    )


def margin_percent(price: Column, cost: Column) -> Column:
    """(price - cost) / price x 100 to 2 places, halves away from zero.

    Worked in whole cents so the quotient is exact: the result in hundredths
    of a percent is the rounded integer quotient of 10000 x margin by price.
    NULL when price is 0 or either input is NULL.
    """
    margin_cents = ((price - cost) * _hundred()).cast("long")
    price_cents = (price * _hundred()).cast("long")
    # round(|m| * 10000 / |p|) = floor((2 * |m| * 10000 + |p|) / (2 * |p|)); the
    # operands stay below 2^53, so the exact integer quotient survives the
    # division.
    numer = F.abs(margin_cents) * F.lit(20000) + F.abs(price_cents)
    denom = F.abs(price_cents) * F.lit(2)
    hundredths = ((numer - numer % denom) / denom).cast("long")
    sign = F.signum(margin_cents).cast("long") * F.signum(price_cents).cast("long")
    value = (hundredths * sign).cast("decimal(20,0)") * _one_hundredth()
    return F.when(price_cents != 0, value.cast("double"))


def cents_to_dollars(cents: Column, decimal_places: int = 2) -> Column:
    """Integer cents to dollars at ``decimal_places``, halves away from zero.

    The value is widened to decimal(18,4) before dividing so the division
    is exact; the result type is decimal(18, decimal_places).
    """
    exact = cents.cast("decimal(18,4)") * _one_hundredth()
    return F.round(exact, decimal_places).cast(f"decimal(18,{decimal_places})")


def summed_cents_to_dollars(cents_sum: Column, precision: int = 28) -> Column:
    """A sum of integer cents (up to 19 digits) as exact dollars, decimal(precision, 2)."""
    return (cents_sum.cast("decimal(20,0)") * _one_hundredth()).cast(f"decimal({precision},2)")


def exact_sum(amount: Column, precision: int = 20) -> Column:
    """Sum of a 2-place money column, exact, as decimal(precision, 2).

    The sum runs over whole cents in a 64-bit integer, which aggregates
    far faster than a wide-decimal buffer; with ANSI mode on, an overflow
    (beyond about 92 quadrillion dollars) fails the job instead of wrapping.
    NULLs are ignored and a sum over none is NULL, as with ``sum``.
    """
    cents = F.sum((amount * _hundred()).cast("long"))
    return (cents.cast(f"decimal({precision},0)") * _one_hundredth()).cast(f"decimal({precision},2)")
