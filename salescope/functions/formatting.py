"""Display formatting for report text, as column expressions.

Values are rounded before they are formatted: ``format_number`` rounds half
to even, so rounding first keeps the displayed digits half-up like the
numbers in the reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.expressions import col


def thousands(c: Column | str) -> Column:
    """Whole number with thousands separators."""
    return F.format_number(F.round(col(c).cast("decimal(38,2)"), 0), 0)


def won_units(c: Column | str) -> Column:
    """Money in units of 10^8 (억) or 10^4 (만) with one decimal, plain below 10^4."""
    v = col(c).cast("decimal(38,2)")
    return (
        F.when(F.abs(v) >= 100_000_000, F.concat(F.format_number(F.round(v / 100_000_000, 1), 1), F.lit("억")))
        .when(F.abs(v) >= 10_000, F.concat(F.format_number(F.round(v / 10_000, 1), 1), F.lit("만")))
        .otherwise(thousands(v))
    )


def signed_pct(c: Column | str) -> Column:
    """Signed percentage with one decimal ("+12.3%"), or "N/A" when null."""
    v = F.round(col(c).cast("decimal(38,6)"), 1)
    text = F.concat(F.when(v > 0, F.lit("+")).otherwise(F.lit("")), F.format_number(v, 1), F.lit("%"))
    return F.when(v.isNull(), F.lit("N/A")).otherwise(text)


def arrow(c: Column | str) -> Column:
    """Direction marker of a change: ▲, ▼ or -."""
    v = col(c)
    return F.when(v > 0, F.lit("▲")).when(v < 0, F.lit("▼")).otherwise(F.lit("-"))


def month_day(c: Column | str) -> Column:
    return F.date_format(col(c), "MM/dd")


def stars(c: Column | str, scale: int = 5) -> Column:
    """A rating as filled and empty stars, rounded half up."""
    filled = F.least(F.lit(scale), F.greatest(F.lit(0), F.round(col(c).cast("decimal(10,2)"), 0).cast("int")))
    return F.concat(F.repeat(F.lit("★"), filled), F.repeat(F.lit("☆"), F.lit(scale) - filled))


def breakdown_text(breakdown: Column | str, k: int | None = None) -> Column:
    """A channel array as "channel share%" items joined by commas (the first ``k`` if given)."""
    arr = col(breakdown)
    if k is not None:
        arr = F.slice(arr, 1, k)
    return F.array_join(F.transform(arr, lambda x: F.concat(x["channel"], F.lit(" "), x["share_pct"].cast("string"), F.lit("%"))), ", ")


def breakdown_json(breakdown: Column | str) -> Column:
    return F.to_json(col(breakdown))
