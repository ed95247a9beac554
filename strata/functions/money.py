"""Exact money arithmetic in integer units.

Prices, amounts and rates arrive as doubles holding a known number of decimal
places (2 for money, 3 for rates). Rounding a double product differs between
engines at ties, and decimal arithmetic in Spark runs through BigDecimal per
row. So values are turned into integer units (cents, mills) with
``floor(x * 10^k + 0.5)``, which is exact for a double that holds k places,
and all row-level arithmetic and sums are ``long`` arithmetic inside
whole-stage code generation. Only per-group results are divided back, as
decimals, and turned into doubles, which rounds each to the nearest double
exactly once.

Rounding is half away from zero throughout. A mean is
``sign(S) * ((2|S'| + n') div (2n'))`` for its integer numerator ``S'`` and
denominator ``n'``, so no intermediate value is rounded.

Row amounts whose integer products could leave the ``long`` range (quantity
beyond a million, prices beyond ten million or rates beyond 9) are computed
in decimals instead, so the result is exact for any input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def units(col: Column | str, scale: int) -> Column:
    """A double holding ``scale`` decimal places as an exact integer count of 10^-scale units."""
    return F.floor(_c(col) * (10 ** scale) + 0.5)


def amounts(quantity: str, unit_price: str, rate: str) -> tuple[Column, Column, Column]:
    """Gross, discount and net amounts as doubles with 2 places, from three column names.

    gross = round(quantity * unit_price, 2); discount = round(gross * rate, 2)
    on the rounded gross; net = round(gross - discount, 2). A NULL input gives
    NULL dependent amounts.
    """
    q, p, d = f"`{quantity}`", f"`{unit_price}`", f"`{rate}`"
    gross_c = f"(cast({q} as bigint) * floor({p} * 100 + 0.5))"
    prod = f"({gross_c} * floor({d} * 1000 + 0.5))"
    disc_c = f"(case when {prod} < 0 then -((-{prod} + 500) div 1000) else ({prod} + 500) div 1000 end)"
    in_range = f"(abs({q}) <= 1000000 and abs({p}) <= 10000000 and abs({d}) <= 9)"
    g_dec = f"cast(round(cast({q} as decimal(10, 0)) * cast({p} as decimal(18, 2)), 2) as decimal(28, 2))"
    d_dec = f"cast(round({g_dec} * cast({d} as decimal(10, 3)), 2) as decimal(28, 2))"
    gross = F.expr(f"case when {in_range} then {gross_c} / 100.0d else cast({g_dec} as double) end")
    discount = F.expr(f"case when {in_range} then {disc_c} / 100.0d else cast({d_dec} as double) end")
    net = F.expr(f"case when {in_range} then ({gross_c} - {disc_c}) / 100.0d "
                 f"else cast(round({g_dec} - {d_dec}, 2) as double) end")
    return gross, discount, net


def unit_sum(units_col: Column, scale: int) -> Column:
    """An aggregate: the exact sum of integer units as a double with ``scale`` places; NULL if none."""
    return (F.sum(units_col).cast(DecimalType(38, 0)) / F.lit(10 ** scale)).cast("double")


def unit_mean(total: str, count: str, scale: int) -> Column:
    """The mean of ``count`` values whose units sum to ``total`` (two column names), rounded half away from zero; NULL if none."""
    exact = f"cast({total} as decimal(38, 0))"
    q = f"((2 * abs({exact}) + {count}) div (2 * {count}))"
    return F.expr(f"case when {count} > 0 then cast(case when {exact} < 0 then -{q} else {q} end as double) / {10 ** scale} end")


def exact_sum(col: str, scale: int) -> Column:
    """Exact sum of a column holding ``scale`` decimal places, as a double; NULL if all values are NULL."""
    return unit_sum(units(col, scale), scale)


def half_up_mean(col: str, scale_in: int, scale_out: int) -> Column:
    """Exact mean of the non-NULL values of ``col`` rounded half away from zero.

    ``col`` is a column name or SQL expression whose values hold ``scale_in``
    decimal places; the mean is rounded to ``scale_out`` places and returned
    as a double. NULL when no value is present.
    """
    value = f"floor(({col}) * {10 ** scale_in} + 0.5)"
    total = f"cast(sum({value}) as decimal(38, 0))"
    n = f"count({col})"
    if scale_out >= scale_in:
        num = f"{total} * {10 ** (scale_out - scale_in)}"
        den = n
    else:
        num = total
        den = f"{n} * {10 ** (scale_in - scale_out)}"
    q = f"((2 * abs({num}) + {den}) div (2 * {den}))"
    signed = f"(case when {total} < 0 then -{q} else {q} end)"
    return F.expr(f"case when {n} = 0 then null else cast({signed} as double) / {10 ** scale_out} end")
