"""Column expressions shared by the analyses: month labels, money and exact rounding.

Prices arrive as ``DECIMAL(12,2)``. Inside the analyses money is carried as a
whole number of cents in a ``long``: exact, and summed with primitive
arithmetic rather than wide decimals (an overflow raises under ANSI mode
instead of wrapping). It becomes a double only on output. Ratios are rounded
half away from zero with exact decimal arithmetic, so ``100 * 201 / 20000``
gives 1.01 and never 1.0 as floating point rounding would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(12,2)"
_WIDE = "decimal(36,2)"
MICROS_PER_DAY = 86_400_000_000

# Order statuses the schema allows, compared exactly (case and spaces matter).
ALLOWED_STATUSES = ("completed", "cancelled", "returned")
COMPLETED = "completed"


def month_start(date_col: Column | str) -> Column:
    """First day of the calendar month of a date; cheap to group and sort on."""
    return F.trunc(F.col(date_col) if isinstance(date_col, str) else date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """The ``yyyy-MM`` text of a date (or of a month start)."""
    return F.date_format(F.col(date_col) if isinstance(date_col, str) else date_col, "yyyy-MM")


def money(cents: Column) -> Column:
    """A whole number of cents as a currency amount (double), converted exactly."""
    return (cents.cast("decimal(38,0)") / 100).cast("double")


def price_cents(price: Column) -> Column:
    """A two-decimal price in whole cents (``long``)."""
    return (price.cast(PRICE_TYPE) * F.lit(100).cast("decimal(3,0)")).cast("long")


def line_cents(quantity: Column, unit_price: Column) -> Column:
    """``quantity x unit_price`` in whole cents, exact; null when either is null."""
    return quantity.cast("long") * price_cents(unit_price)


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """``quantity x unit_price`` as an exact ``DECIMAL(23,2)``; null when either is null."""
    return quantity.cast("decimal(10,0)") * unit_price.cast(PRICE_TYPE)


def _hundredths(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in hundredths, rounded half away from zero, exactly.

    Uses ``q = floor((200|n| + |d|) / (2|d|))`` with an exact decimal remainder,
    so no intermediate value is ever rounded. Null when the denominator is 0.
    """
    n = F.abs(numerator.cast(_WIDE))
    d = F.abs(denominator.cast(_WIDE))
    d = F.when(d != 0, d)
    x = n * 200 + d
    y = d * 2
    q = ((x - x % y) / y).cast("decimal(38,0)")
    negative = (numerator < 0) != (denominator < 0)
    return F.when(negative, -q).otherwise(q)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to 2 decimals, as double.

    Null when the denominator is 0 or either side is null.
    """
    return _hundredths(numerator, denominator).cast("double") / 100.0


def pct(part: Column, whole: Column) -> Column:
    """``100 x part / whole`` rounded half away from zero to 2 decimals; null when whole is 0."""
    return rounded_ratio(part.cast(_WIDE) * 100, whole)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp read in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(date_col: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC of a date."""
    return F.unix_date(date_col).cast("long") * F.lit(MICROS_PER_DAY)
