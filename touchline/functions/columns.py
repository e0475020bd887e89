"""Scalar column helpers shared by every table builder.

All of them return ``Column`` expressions built from Spark's own functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal types used for exact sums.  Threat values carry five decimals and
# are below 1; xG-style values carry at most eight decimals.
THREAT = DecimalType(9, 5)
XG = DecimalType(12, 8)
COUNT = DecimalType(20, 0)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the decimal value of ``c``.

    Spark's ``round`` works on the decimal text of a double, so 1.005 rounds to
    1.01, which is what the tables promise.
    """
    return F.round(col(c), digits)


def round_double(c: str | Column, digits: int) -> Column:
    """Round a double half away from zero, in double arithmetic (generated
    code, no per-row decimal objects).

    A nudge of 1e-9 in scaled units lifts binary noise such as
    0.0055 / 10 = 0.000549999... back onto the tie it stands for, so a true
    tie rounds away from zero; adding 0.0 turns a negative zero into zero.
    """
    x = col(c)
    scale = F.lit(float(10**digits))
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5) + F.lit(1e-9)) / scale + F.lit(0.0)


def round_decimal(c: str | Column, digits: int) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(col(c), digits).cast("double")


def exact(c: str | Column, dtype: DecimalType = THREAT) -> Column:
    """Cast a short double to an exact decimal before summing it."""
    return col(c).cast(dtype)


def exact_sum(c: str | Column, dtype: DecimalType = THREAT) -> Column:
    """Exact decimal sum of doubles that have no more decimals than ``dtype``.

    The values are added up as whole numbers of the last decimal place: a cast to
    decimal goes through the text of every double, which takes several times as long.
    """
    units = F.floor(col(c) * F.lit(float(10**dtype.scale)) + F.lit(0.5))
    place = F.lit(Decimal(1).scaleb(-dtype.scale))
    return (F.sum(units).cast("decimal(19,0)") * place).cast(DecimalType(dtype.precision + 10, dtype.scale))


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Floating division that is NULL when the divisor is 0 or NULL."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d != 0, n / d)


def per_90(total: str | Column, minutes: str | Column) -> Column:
    """``(total / minutes) * 90``; NULL at zero or NULL minutes."""
    return safe_div(total, minutes) * F.lit(90.0)


def count_if(cond: Column) -> Column:
    """Count of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def is_true(c: str | Column) -> Column:
    """Three-valued test that reads NULL as false."""
    return F.coalesce(col(c), F.lit(False))


def sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))
