"""Column expressions shared by the reports.

Money stays decimal end to end. Rounded ratios are computed with exact
integer division, so a value that lies exactly on a half rounds up (away from
zero), as the reports require, without a double rounding through an
intermediate decimal scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def sum0(c: Column | str, dtype: str | None = None) -> Column:
    """Sum with nulls as 0, and 0 for an all-null or empty group."""
    zero = F.lit(0).cast(dtype) if dtype else F.lit(0)
    return F.coalesce(F.sum(col(c)), zero)


_HALF_UP_RATIO = """
CREATE OR REPLACE TEMPORARY FUNCTION salescope_half_up_ratio(n DECIMAL(38,6), d DECIMAL(38,6), k INT)
RETURNS DECIMAL(38,6)
RETURN CASE WHEN d IS NULL OR d = 0 OR n IS NULL THEN NULL
  ELSE CAST((CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END)
            * ((abs(n) * CAST(2 * power(10, k) AS DECIMAL(20,0)) + abs(d)) div (abs(d) * 2)) AS DECIMAL(38,0))
       / CAST(power(10, k) AS DECIMAL(20,0)) END
"""
_registered: set[str] = set()


def register_half_up_ratio() -> None:
    """Register the rounding function once per session (temporary functions are session-scoped)."""
    spark = SparkSession.getActiveSession()
    key = spark._jsparkSession.sessionUUID()
    if key not in _registered:
        spark.sql(_HALF_UP_RATIO)
        _registered.add(key)


def round_ratio(num: Column | str, den: Column | str, scale: int, dtype: str | None = None, inline: bool = False) -> Column:
    """Exact ``round(num / den, scale)``, half up (away from zero); null when den is 0 or null, or the result does not fit ``dtype``.

    ``num`` and ``den`` are integers or decimals with at most 6 fraction digits.
    The rounded quotient is ``(2·|num|·10^scale + |den|) div (2·|den|)``, which
    Spark's ``div`` evaluates exactly, with the sign restored afterwards. The
    formula is a SQL function registered once per session; the analyzer
    inlines it, so it runs as native, code-generated expressions. Inside a
    higher-order function's lambda, where SQL functions cannot be called, pass
    ``inline=True`` to build the same expression from columns.
    """
    if inline:
        return _round_ratio_inline(num, den, scale, dtype)
    register_half_up_ratio()
    out = F.call_function(
        "salescope_half_up_ratio", col(num).cast("decimal(38,6)"), col(den).cast("decimal(38,6)"), F.lit(scale)
    )
    return out.try_cast(dtype) if dtype else out


def _round_ratio_inline(num: Column | str, den: Column | str, scale: int, dtype: str | None) -> Column:
    n = col(num).cast("decimal(38,6)")
    d = col(den).cast("decimal(38,6)")
    an, ad = F.abs(n), F.abs(d)
    doubled = (an * F.lit(2 * 10**scale) + ad).cast("decimal(38,6)")
    quotient = F.call_function("div", doubled, (ad * F.lit(2)).cast("decimal(38,6)"))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient)
    value = signed.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(20,0)")
    out = F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(value)
    return out.try_cast(dtype) if dtype else out


def round_ratio_or_zero(num: Column | str, den: Column | str, scale: int, dtype: str) -> Column:
    """``round_ratio`` when ``den > 0``, else 0 (the report convention for rates)."""
    return F.when(col(den) > 0, round_ratio(num, den, scale)).otherwise(F.lit(0)).try_cast(dtype)


def pct_change(cur: Column | str, prev: Column | str) -> Column:
    """``100 · (cur - prev) / prev`` as an unrounded double; null on a zero or missing base."""
    c, p = col(cur).cast("double"), col(prev).cast("double")
    return F.when(p.isNull() | (p == 0), F.lit(None).cast("double")).otherwise(F.lit(100.0) * (c - p) / p)


def rounded_pct_change(cur: Column | str, prev: Column | str, scale: int, dtype: str, zero_base: str = "null") -> Column:
    """``round(100 · (cur - prev) / prev, scale)``.

    ``zero_base`` picks the convention for a base that is not positive:
    ``"null"`` (daily and channel reports) or ``"zero"`` (weekly and monthly
    summaries, dashboard).
    """
    c, p = col(cur), col(prev)
    value = round_ratio((c - p) * F.lit(100), p, scale)
    if zero_base == "zero":
        return F.when(p > 0, value).otherwise(F.lit(0)).try_cast(dtype)
    return F.when(p.isNull() | (p == 0), F.lit(None)).otherwise(value).try_cast(dtype)


def safe_div(num: Column | str, den: Column | str, default: float | None = 0.0) -> Column:
    """Double division guarded against a zero or null denominator."""
    n, d = col(num).cast("double"), col(den).cast("double")
    fallback = F.lit(default).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(n / d)


def weekday(c: Column | str) -> Column:
    """Weekday with Monday = 0 and Sunday = 6."""
    return F.weekday(col(c))


def week_start(c: Column | str) -> Column:
    """The Monday of the ISO week holding the date."""
    return F.date_trunc("week", col(c)).cast("date")


def calendar_features(c: Column | str) -> dict[str, Column]:
    """Weekday (Monday 0), weekend flag, month, day of month, week of month and ISO week."""
    d = col(c)
    wd = F.weekday(d)
    return {
        "weekday": wd.cast("int"),
        "is_weekend": (wd >= 5).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "week_of_month": (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int"),
        "iso_week": F.weekofyear(d).cast("int"),
    }


def period_bounds(day: str | dt.date, grain: str) -> tuple[dt.date, dt.date, dt.date, dt.date]:
    """Current and previous (start, end) for a day, a trailing week or a calendar month.

    ``day`` grain compares a day with the same weekday a week earlier; ``week``
    compares ``[day-6, day]`` with ``[day-13, day-7]``; ``month`` compares the
    calendar month holding ``day`` with the whole previous month.
    """
    d = as_date(day)
    if grain == "day":
        prev = d - dt.timedelta(days=7)
        return d, d, prev, prev
    if grain == "week":
        return d - dt.timedelta(days=6), d, d - dt.timedelta(days=13), d - dt.timedelta(days=7)
    if grain == "month":
        start = d.replace(day=1)
        nxt = (start + dt.timedelta(days=32)).replace(day=1)
        prev_end = start - dt.timedelta(days=1)
        return start, nxt - dt.timedelta(days=1), prev_end.replace(day=1), prev_end
    raise ValueError(f"unknown grain {grain!r}")


def label_codes(c: Column | str, labels: dict[str, str]) -> Column:
    """Display label of a code, falling back to the code itself."""
    if not labels:
        return col(c)
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col(c)), col(c))
