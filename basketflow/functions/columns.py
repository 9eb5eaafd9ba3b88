"""Column expressions shared by the plans.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses that count as lost business (cancelled or sent back).
LOST_STATUSES = ("Cancelled", "Returned")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_kept(status: str | Column = "status") -> Column:
    """True for a kept order or line: status present and not a lost status (exact text)."""
    s = _c(status)
    return s.isNotNull() & ~s.isin(*LOST_STATUSES)


def is_lost(status: str | Column = "status") -> Column:
    """True for a lost order: status exactly 'Cancelled' or 'Returned' (null status is not lost)."""
    s = _c(status)
    return F.coalesce(s.isin(*LOST_STATUSES), F.lit(False))


def lost_flag(status: str | Column = "status") -> Column:
    """1 for a lost order, else 0 (null status gives 0)."""
    return F.when(is_lost(status), 1).otherwise(0).cast("int")


def week_monday(d: str | Column) -> Column:
    """The Monday on or before date ``d``."""
    return F.trunc(_c(d), "week")


def month_first(d: str | Column) -> Column:
    """First day of the month of date ``d``."""
    return F.trunc(_c(d), "month")


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end`` (Jan 31 -> Feb 1 is 1)."""
    s, e = _c(start), _c(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d != 0, n / d)


def flag_max(cond: Column) -> Column:
    """Aggregate: 1 if any row satisfies ``cond``, else 0."""
    return F.max(F.when(cond, 1).otherwise(0)).cast("int")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end`` (end - start)."""
    return F.datediff(_c(end), _c(start)).cast("int")
