"""Numeric column expressions: lenient casts and exact half-away-from-zero rounding.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  Session ANSI mode is respected: nothing here can throw on
bad input, because every cast is a ``try_cast``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact sums are held in whole multiples of 10**-EXACT_SCALE.
EXACT_SCALE = 12
# Values of up to four decimals and below this many ten-thousandths are summed as longs.
_SHORT_SCALE, _SHORT_LIMIT = 4, 1 << 40
# Characters of a plain decimal number; a parser alone would also take '12d', '0x1p3' or 'NaN'.
_NUMBER = "^[-+.0-9eE]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: Column | str) -> Column:
    """Text read as a number and truncated toward zero; NULL when it is not a number.

    Surrounding spaces are ignored, so ``' 12 '`` gives 12, ``'12.0'`` gives 12,
    ``'-3.7'`` gives -3, while ``''``, ``'NA'``, ``'NaN'`` and out-of-range values give NULL.
    """
    text = F.trim(_col(c))
    # Empty text (most fields of cancelled flights and of the delay-cause
    # columns) never reaches the number parser, whose failure path is costly.
    return F.when((text != "") & text.rlike(_NUMBER), text.try_cast("double").try_cast("int"))


def lenient_double(c: Column | str) -> Column:
    """Text read as a decimal number, surrounding spaces ignored; NULL for anything else.

    ``'N/A'``, ``''``, ``'NaN'`` and infinities give NULL.
    """
    text = F.trim(_col(c))
    d = F.when((text != "") & text.rlike(_NUMBER), text.try_cast("double"))
    return F.when((F.abs(d) < F.lit(float("inf"))), d)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: the sum of doubles as written, with what a mean needs.

    A struct of ``units`` (the exact sum in multiples of 10**-EXACT_SCALE), ``about``
    (the sum as a double) and ``n`` (the values added; NULL, NaN and infinities are not).
    Adding ``0.1`` and ``0.2`` gives exactly ``0.3``, whatever the order.  Money and
    distances are nearly always short decimals that a scaled long holds exactly; all
    others are added as decimals of ``EXACT_SCALE`` places.  From about 1e25 on no decimal
    holds the sum in units; these are NULL then, and ``about`` stands for it.
    """
    x = F.when(F.abs(_col(c)) < F.lit(float("inf")), _col(c))
    units = F.rint(x * F.lit(float(10**_SHORT_SCALE)))
    short = (F.abs(units) < F.lit(float(_SHORT_LIMIT))) & (units / F.lit(float(10**_SHORT_SCALE)) == x)
    shorts = F.sum(F.when(short, units.cast("long"))).cast("decimal(25,0)") * F.lit(Decimal(10 ** (EXACT_SCALE - _SHORT_SCALE)))
    # Times 10**EXACT_SCALE in two steps, since a product of decimals keeps no more than six places.
    half = F.lit(Decimal(10 ** (EXACT_SCALE // 2)))
    others = F.try_multiply(F.try_sum(F.when(~short, x.try_cast(f"decimal(38,{EXACT_SCALE})"))), half)
    whole = others.try_cast("decimal(38,0)")
    others = F.try_add(F.try_multiply(whole, half), ((others - whole) * half).try_cast("decimal(38,0)"))
    none = F.lit(0).cast("decimal(38,0)")
    total = F.try_add(F.coalesce(shorts.cast("decimal(38,0)"), none), F.when(F.count_if(~short) == 0, none).otherwise(others))
    fits = (F.count(x) > 0) & (F.max(F.abs(x)) < F.lit(1e25))
    return F.struct(F.when(fits, total.try_cast("decimal(38,0)")).alias("units"), F.sum(x).alias("about"), F.count(x).alias("n"))


def merged_sum(c: Column | str) -> Column:
    """Aggregate: one exact sum from those of parts."""
    part = _col(c)
    whole = F.count_if((part["n"] > 0) & part["units"].isNull()) == 0
    return F.struct(F.when(whole, F.try_sum(part["units"])).alias("units"), F.sum(part["about"]).alias("about"), F.sum(part["n"]).alias("n"))


def _shared(c: Column | str, among: Column, places: int) -> Column:
    """An exact sum divided by ``among`` and rounded; NULL without values."""
    total, unit = _col(c), Decimal(10**EXACT_SCALE)
    # A double beyond this has no more than the wanted places.
    small = F.abs(total["units"]) < among * F.lit(unit * 9 * 10 ** (17 - places))
    rough = F.coalesce(total["units"].cast("double") / F.lit(float(unit)), total["about"]) / among.cast("double")
    return F.when((total["n"] > 0) & (among != 0), F.when(small, rounded_ratio_double(total["units"], among * F.lit(unit), places)).otherwise(rough))


def rounded_sum(c: Column | str, places: int) -> Column:
    """An exact sum rounded half away from zero, as the nearest double."""
    return _shared(c, F.lit(1), places)


def rounded_mean(c: Column | str, places: int, among: Column | None = None) -> Column:
    """The mean of the values in an exact sum (or their share for each of ``among``), rounded likewise."""
    return _shared(c, _col(c)["n"] if among is None else among, places)


def exact_mean(c: Column | str) -> Column:
    """The mean of the values in an exact sum, as a double."""
    total = _col(c)
    exact = total["units"].cast("double") / (total["n"].cast("double") * F.lit(float(10**EXACT_SCALE)))
    return F.when(total["n"] > 0, F.coalesce(exact, total["about"] / total["n"].cast("double")))


def rounded_ratio_units(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    Both operands are integral (long or decimal with scale 0).  The result is
    the rounded quotient times ``10**places`` as a long, so the caller picks the
    output type.  NULL when ``den`` is 0 or either operand is NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    two_scale = 2 * 10**places
    q = F.call_function("div", F.abs(n) * F.lit(two_scale) + d, d * F.lit(2))
    return F.when(d != 0, F.when(n < 0, -q).otherwise(q))


def rounded_ratio_decimal(num: Column | str, den: Column | str, places: int, precision: int = 16) -> Column:
    """``num / den`` rounded half away from zero, typed ``decimal(precision, places)``."""
    units = rounded_ratio_units(num, den, places)
    step = F.lit(Decimal(1).scaleb(-places))
    return (units.cast("decimal(20,0)") * step).cast(f"decimal({precision},{places})")


def rounded_ratio_double(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero, as the nearest double."""
    return rounded_ratio_units(num, den, places) / F.lit(float(10**places))


def rate_or_zero(num: Column | str, den: Column | str, places: int = 4) -> Column:
    """Taxi-style rate: the rounded ratio as a double, 0.0 when the divisor is 0."""
    d = _col(den)
    return F.when(d == 0, F.lit(0.0)).otherwise(rounded_ratio_double(num, d, places))
