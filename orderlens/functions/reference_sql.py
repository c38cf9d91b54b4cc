"""Building blocks for the reference SQL that states what each report returns.

Every report module keeps, beside its Spark code, a DuckDB SQL text over the
raw tables registered under their stored names (``customers``, ``products``,
``order_headers``, ``order_lines``, ``order_status_changes``). The texts are
written independently of the Spark plans (they deduplicate whole rows,
use ``COUNT(DISTINCT ...)``, ``NTILE`` and correlated forms freely) and the
tests compare both. Rounding is done on integers so that both engines round
half away from zero identically.
"""

from __future__ import annotations

# Distinct header rows, distinct lines with decimal prices, and the completed
# sales fact with its exact line amount.
SHOP_CTES = """
oh AS (SELECT DISTINCT * FROM order_headers),
ol AS (SELECT DISTINCT order_item_id, order_id, product_id, quantity,
              CAST(unit_price AS DECIMAL(12,2)) AS unit_price
       FROM order_lines),
cl AS (SELECT ol.order_item_id, ol.order_id, oh.customer_id, oh.order_date, ol.product_id, ol.quantity,
              ol.unit_price, ol.quantity * ol.unit_price AS amount
       FROM ol JOIN oh USING (order_id)
       WHERE oh.status = 'completed')"""


def with_shop(rest: str) -> str:
    """``WITH`` the shop CTEs, followed by ``rest`` (more CTEs starting with a comma, or a SELECT)."""
    return "WITH" + SHOP_CTES + rest


def month(expr: str) -> str:
    return f"strftime({expr}, '%Y-%m')"


def cents(expr: str) -> str:
    """An exact two-decimal amount as a whole number of cents."""
    return f"CAST(CAST({expr} AS DECIMAL(38,2)) * 100 AS HUGEINT)"


def hundredths(numerator: str, denominator: str) -> str:
    """``numerator / denominator`` (integers, the quotient in hundredths) rounded half away from zero.

    Returns the value divided by 100 as a double; null when the denominator is 0.
    """
    a = f"CAST(({numerator}) AS HUGEINT)"
    b = f"CAST(({denominator}) AS HUGEINT)"
    return (f"(CASE WHEN {b} = 0 THEN NULL ELSE sign({a}) * sign({b}) * "
            f"((2 * abs({a}) + abs({b})) // (2 * abs({b}))) END)::DOUBLE / 100")


def pct_of(part: str, whole: str) -> str:
    """``100 x part / whole`` for integer counts (or cents), rounded to 2 decimals."""
    return hundredths(f"10000 * CAST(({part}) AS HUGEINT)", whole)
