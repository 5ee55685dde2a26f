"""Scalar column helpers.

All of them are plain built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as a return-or-cancel outcome (the proxy label).
RETURN_STATUSES = ("Returned", "Cancelled")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: str | Column) -> Column:
    """NaN and NULL both mean "missing"; fold NaN into NULL for a double column."""
    return F.nanvl(col(c).cast("double"), F.lit(None).cast("double"))


def round_half_even(c: str | Column, places: int) -> Column:
    """Round half to even at ``places`` decimals by scaling, rounding to an integer and unscaling.

    ``rint(x * 10^p) / 10^p`` reproduces the usual dataframe-library rounding bit for bit,
    which ``round``/``bround`` on decimals do not.
    """
    scale = float(10**places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: str | Column, den: str | Column, places: int | None = 3) -> Column:
    """num / den as a double; NULL on a NULL input or a zero denominator."""
    r = F.try_divide(col(num).cast("double"), col(den).cast("double"))
    return r if places is None else round_half_even(r, places)


def is_return(status: str | Column = "OrderStatus") -> Column:
    """1 when the status is exactly Returned or Cancelled, else 0 (NULL status gives 0)."""
    return F.when(col(status).isin(*RETURN_STATUSES), F.lit(1)).otherwise(F.lit(0))


def weekend_flag(date: str | Column = "Date") -> Column:
    """1 for a Saturday or Sunday date, else 0 (NULL date gives 0)."""
    return F.when(F.weekday(col(date)).isin(5, 6), F.lit(1)).otherwise(F.lit(0))


def seeded_hash(salt: str, key: str | Column) -> Column:
    """Deterministic 60-bit rank key: the first 15 hex digits of md5(salt || key) as a bigint.

    Used instead of random draws so that samples, masks and splits do not depend on
    partitioning or row order, and so the same choice can be stated in plain SQL.
    """
    digest = F.md5(F.concat(F.lit(salt), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def flag(cond: Column) -> Column:
    """Boolean condition to a 0/1 int where NULL counts as false."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
