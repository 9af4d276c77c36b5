"""Revenue of the coming days per brand and channel.

Each series is forecast by its recent level and weekday pattern. Recent days
count more: a day's weight halves every ``half_life`` days. The half-life is
learned once for all series, as the one with the smallest error on the last
recorded week. Everything is a grouped sum, so a series of any length is one
row after the first aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.forecast import SERIES, forecast_metrics

HALF_LIVES = (7, 14, 28, 56)
HISTORY = 60
HORIZON = 7
MIN_ROWS = 7
#: Days of average level that a weekday's own mean is blended with.
SMOOTHING = 1.0


def weekday_levels(sales: DataFrame, end: dt.date, half_lives: tuple[int, ...] = HALF_LIVES) -> DataFrame:
    """Forecasts of the ``HORIZON`` days after ``end`` per series and half-life, from the ``HISTORY`` days up to ``end``."""
    recent = sales.filter(F.col("sale_date").between(F.lit(end - dt.timedelta(days=HISTORY - 1)), F.lit(end)))
    rows = recent.select(
        *SERIES,
        F.weekday("sale_date").alias("weekday"),
        F.date_diff(F.lit(end), "sale_date").alias("age"),
        F.col("revenue").cast("double").alias("revenue"),
        F.explode(F.array(*[F.lit(h) for h in half_lives])).alias("half_life"),
    ).withColumn("weight", F.pow(F.lit(0.5), F.col("age") / F.col("half_life")))
    value = F.col("weight") * F.col("revenue")
    days = [end + dt.timedelta(days=i + 1) for i in range(HORIZON)]
    sums = rows.groupBy(*SERIES, "half_life").agg(
        F.count("*").alias("n"),
        (F.sum(value) / F.sum("weight")).alias("level"),
        F.array(
            *[
                F.struct(
                    F.lit(day).alias("sale_date"),
                    F.sum(F.when(F.col("weekday") == day.weekday(), value).otherwise(0.0)).alias("value"),
                    F.sum(F.when(F.col("weekday") == day.weekday(), F.col("weight")).otherwise(0.0)).alias("weight"),
                )
                for day in days
            ]
        ).alias("days"),
    )
    each = sums.filter(F.col("n") >= MIN_ROWS).select(*SERIES, "half_life", "level", F.explode("days").alias("d"))
    predicted = (F.col("d.value") + SMOOTHING * F.col("level")) / (F.col("d.weight") + SMOOTHING)
    return each.select(*SERIES, "half_life", "d.sale_date", F.round(predicted, 2).alias("predicted"))


def revenue_outlook(sales: DataFrame, end: dt.date) -> tuple[DataFrame, DataFrame]:
    """(forecast of the week after ``end``, accuracy on the held-out week up to ``end``) from current sales rows.

    A (brand, channel) needs ``MIN_ROWS`` rows in the last ``HISTORY`` days.
    The accuracy is that of the chosen half-life; without a held-out week to
    compare, the longest half-life is taken.
    """
    held_out = sales.select(*SERIES, "sale_date", F.col("revenue").cast("double").alias("actual"))
    tried = weekday_levels(sales, end - dt.timedelta(days=HORIZON)).join(held_out, [*SERIES, "sale_date"]).checkpoint(eager=True)
    errors = tried.groupBy("half_life").agg(F.sum(F.pow(F.col("predicted") - F.col("actual"), 2)).alias("error"))
    best = errors.orderBy("error", "half_life").first()  # one row per half-life
    half_life = best.half_life if best else max(HALF_LIVES)
    accuracy = forecast_metrics(tried.filter(F.col("half_life") == half_life)).withColumn("half_life", F.lit(half_life))
    forecast = weekday_levels(sales, end, (half_life,)).drop("half_life").withColumnRenamed("predicted", "predicted_revenue")
    return forecast, accuracy
