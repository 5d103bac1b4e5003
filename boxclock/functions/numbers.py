"""Exact arithmetic for monetary amounts and rounded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

USD_TOTAL_TYPE = "decimal(22,2)"


def usd_sum(amount: str = "charge_usd", where: str = "true") -> Column:
    """Sum ``amount`` over the rows matching ``where``; null if no rows match."""
    return expr(f"CAST(sum(IF({where}, {amount}, NULL)) AS {USD_TOTAL_TYPE})")


def usd_sum_or_zero(amount: str = "charge_usd", where: str = "true") -> Column:
    """Like `usd_sum`, but return 0 if no rows match."""
    return coalesce(usd_sum(amount, where), lit(0))


def rounded_ratio(
    numerator: str, denominator: str, precision: int, scale: int
) -> Column:
    """Divide two exact numeric values, rounding half away from zero; null if the denominator is 0.

    Decimal division already rounds its result, so rounding again can be off by one in the last digit.
    Integer division avoids this double rounding.
    """
    unscaled = f"({2 * 10**scale}BD * abs({numerator}) + abs({denominator})) DIV nullif(2BD * abs({denominator}), 0)"
    sign = f"IF((({numerator}) < 0) = (({denominator}) < 0), 1, -1)"
    return expr(
        f"CAST({sign} * ({unscaled}) * 1E-{scale}BD AS decimal({precision},{scale}))"
    )
