"""Claim amount expressions.

Amounts arrive as text with a dot decimal. A field without value counts as 0.
A non-empty field that is not a number stops the job, whatever the session's
ANSI setting, so that a bad delivery never turns silently into zero cost.

Per claim, with b = bed, p = perstus and g = gev:

* totaal = max(b, p): the claim's full cost (a patient share above the
  amount raises the total),
* ziv = totaal - p: the insurer's share,
* daily and yearly sums weight both by the quantity g.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import has_value

MONEY = "decimal(18,2)"


def _parsed(c: Column, type_name: str, what: str) -> Column:
    parsed = c.try_cast(type_name)
    failure = F.raise_error(F.concat(F.lit(f"unreadable {what}: "), c))
    return F.when(~has_value(c), F.lit(0).cast(type_name)).otherwise(
        F.coalesce(parsed, failure.cast(type_name))
    )


def amount(c: Column | str) -> Column:
    """A money field as decimal(18,2); 0 without value."""
    c = F.col(c) if isinstance(c, str) else c
    return _parsed(c, MONEY, "amount")


def quantity(c: Column | str) -> Column:
    """A quantity field as an integer; 0 without value.

    Only whole numbers are read: '1.0' is not a quantity.
    """
    c = F.col(c) if isinstance(c, str) else c
    whole = F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c)
    parsed = whole.try_cast("int")
    failure = F.raise_error(F.concat(F.lit("unreadable quantity: "), c))
    return F.when(~has_value(c), F.lit(0)).otherwise(
        F.coalesce(parsed, failure.cast("int"))
    )


def cents(c: Column | str) -> Column:
    """A money field as whole cents (bigint); 0 without value.

    Fixed-point cents keep sums exact and let Spark add plain longs instead
    of wide decimals. Common amounts stay within the decimals that Spark holds
    in a long; only larger ones take the wide path.
    """
    c = F.col(c) if isinstance(c, str) else c
    narrow, wide = (
        (c.try_cast(kind) * F.lit(100).cast("decimal(3,0)")).cast("bigint") for kind in ("decimal(14,2)", MONEY)
    )
    failure = F.raise_error(F.concat(F.lit("unreadable amount: "), c))
    return F.when(~has_value(c), F.lit(0).cast("bigint")).otherwise(
        F.coalesce(narrow, wide, failure.cast("bigint"))
    )


def weighted_cents(value_cents: Column | str, qty: Column | str) -> Column:
    """cents * quantity as bigint; stops the job on overflow."""
    value_cents = F.col(value_cents) if isinstance(value_cents, str) else value_cents
    qty = F.col(qty) if isinstance(qty, str) else qty
    product = F.try_multiply(value_cents, qty.cast("bigint"))
    return F.coalesce(product, F.raise_error(F.lit("cost overflow")).cast("bigint"))


def sum_cents(c: Column | str) -> Column:
    """Aggregate: exact sum of cents; stops the job on overflow."""
    c = F.col(c) if isinstance(c, str) else c
    total = F.try_sum(c)
    return F.when(F.count(F.lit(1)) == 0, F.lit(None).cast("bigint")).otherwise(
        F.coalesce(total, F.raise_error(F.lit("cost overflow")).cast("bigint"))
    )


def cents_to_money(c: Column | str) -> Column:
    """Whole cents back to decimal(18,2)."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast(MONEY)


def claim_total(bed: Column | str = "bed", perstus: Column | str = "perstus") -> Column:
    """Per-unit total cost of a claim: the larger of amount and patient share."""
    return F.greatest(amount(bed), amount(perstus))


def to_money(c: Column) -> Column:
    """Round a sum back to the published money type."""
    return c.cast(MONEY)
