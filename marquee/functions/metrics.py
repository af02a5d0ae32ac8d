"""Rounding and guarded division used by every KPI formula."""

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(x: Column | str) -> Column:
    """Round half to even at two decimals on doubles (``rint(x * 100) / 100``).

    Rounds the binary double as it is, so 1.015 gives 1.01 and 0.125 gives 0.12.
    """
    return F.rint(_col(x).cast("double") * F.lit(100.0)) / F.lit(100.0)


def safe_div(a: Column | str, b: Column | str) -> Column:
    """a / b as a double, with 0 when b is 0 or either side is null."""
    return F.coalesce(F.try_divide(_col(a).cast("double"), _col(b).cast("double")), F.lit(0.0))


def share_percent(part: Column | str, whole: Column | str) -> Column:
    """Rounded percentage of ``part`` in ``whole``."""
    return r2(safe_div(part, whole) * F.lit(100.0))


# SQL-text forms of the same formulas, for projections with many derived
# columns: one parsed expression per column analyses much faster than a deep
# tree built call by call from Python.

def r2_sql(x: str) -> str:
    """SQL text of :func:`r2`."""
    return f"rint(({x}) * 100D) / 100D"


def safe_div_sql(a: str, b: str) -> str:
    """SQL text of :func:`safe_div`."""
    return f"coalesce(try_divide(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)), 0D)"
