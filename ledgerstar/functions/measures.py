"""Money and pricing expressions with exact decimal arithmetic.

Amounts stay decimals end to end.  Operands are narrowed before a
multiplication where needed so that Spark keeps every digit of the exact
product (a wider result would make Spark round once to fit 38 digits and
again when we round), and results are rounded half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstar.functions.dates import months_crossed

NA = "N/A"
# Price bands: upper bounds (exclusive) and labels, checked in this order.
PRICE_BANDS = [(100, "LOW"), (300, "MEDIUM"), (500, "HIGH")]
PRICE_BAND_TOP = "VERY HIGH"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str, type_name: str = "decimal(19,4)") -> Column:
    """NULL becomes 0 of the given type."""
    return F.coalesce(_col(c), F.lit(0).cast(type_name))


def profit(price: Column | str, cost: Column | str) -> Column:
    """Price minus cost rounded half-up to two places (may be negative)."""
    return F.round(_col(price) - _col(cost), 2).cast("decimal(20,2)")


def div_round(num: Column | str, den: Column | str, places: int, scale_by: int = 1) -> Column:
    """num x scale_by / den rounded half-up to ``places``, exactly; NULL when den is 0.

    Spark's decimal division keeps a limited number of places and rounds,
    so rounding its quotient again could be off by one unit.  Instead the
    result comes from an exact integral division of scaled operands,
    floor((2 x |num| x scale_by x 10^places + |den|) / (2 |den|)), signed.
    """
    n, d = _col(num), _col(den)
    factor = 2 * scale_by * 10 ** places
    scaled = F.abs(n) * F.lit(factor).cast(f"decimal({len(str(factor))},0)") + F.abs(d)
    twice = F.abs(d) * F.lit(2).cast("decimal(1,0)")
    quotient = F.call_function("div", scaled, twice).cast("decimal(38,0)")
    sign = (F.signum(n) * F.signum(d)).cast("decimal(1,0)")
    unit = F.lit(1).cast("decimal(1,0)") if places == 0 else \
        F.lit("0." + "0" * (places - 1) + "1").cast(f"decimal({places},{places})")
    return F.when(d.isNull() | (d == 0), F.lit(None)).otherwise(sign * quotient * unit)


def margin_pct(price: Column | str, cost: Column | str) -> Column:
    """(price - cost) / price x 100 rounded half-up to two places; 0 unless price > 0."""
    p, c = _col(price), _col(cost)
    ratio = div_round(p - c, p, 2, scale_by=100)
    return (F.when(p > 0, ratio).otherwise(F.lit(0))).cast("decimal(10,2)")


def lifecycle_status(end: Column | str, discontinued: Column | str) -> Column:
    """ACTIVE only when there is neither a sell end date nor a discontinued date."""
    return (F.when(_col(end).isNull() & _col(discontinued).isNull(), F.lit("ACTIVE"))
            .otherwise(F.lit("INACTIVE")))


def months_on_sale(price: Column | str, start: Column | str, end: Column | str,
                   as_of: Column) -> Column:
    """Months on sale: 0 for a zero price, else month boundaries from start to end or as_of."""
    return (F.when(_col(price) == 0, F.lit(0))
            .otherwise(months_crossed(start, F.coalesce(_col(end), as_of)))).cast("int")


def price_band(price: Column | str) -> Column:
    """First match of: 0 'N/A', < 100 LOW, < 300 MEDIUM, < 500 HIGH, else VERY HIGH."""
    p = _col(price)
    expr = F.when(p == 0, F.lit(NA))
    for bound, label in PRICE_BANDS:
        expr = expr.when(p < bound, F.lit(label))
    return expr.otherwise(F.lit(PRICE_BAND_TOP))


def line_total(qty: Column | str, price: Column | str, discount: Column | str) -> Column:
    """qty x price x (1 - discount), NULLs as 0, exact, rounded half-up to 4 places.

    qty x price is exact in decimal(28,4) and (1 - discount) in
    decimal(9,4), so their product is exact in decimal(38,8) before the
    single rounding.
    """
    q = F.coalesce(_col(qty), F.lit(0)).cast("decimal(10,0)")
    p = zero_if_null(price)
    d = zero_if_null(discount)
    gross = (q * p).cast("decimal(28,4)")
    keep = (F.lit(1).cast("decimal(1,0)") - d).cast("decimal(9,4)")
    return F.round(gross * keep, 4).cast("decimal(38,4)")


def net_unit_price(price: Column | str, discount: Column | str) -> Column:
    """price x (1 - discount), exact (eight places), NULLs as 0."""
    p = zero_if_null(price).cast("decimal(19,4)")
    keep = (F.lit(1).cast("decimal(1,0)") - zero_if_null(discount)).cast("decimal(9,4)")
    return (p * keep).cast("decimal(38,8)")


def convert(amount: Column | str, rate: Column | str, null_as_zero: bool = True) -> Column:
    """amount x rate rounded half-up to four places; a NULL rate gives 0 (or NULL)."""
    a = _col(amount).cast("decimal(18,4)")
    r = _col(rate).cast("decimal(10,4)")
    value = F.round(a * r, 4).cast("decimal(18,4)")
    if null_as_zero:
        return F.when(r.isNull(), F.lit(0).cast("decimal(18,4)")).otherwise(value)
    return value
