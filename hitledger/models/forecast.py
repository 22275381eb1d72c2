"""Forecast hourly request volume from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    lit,
    percentile,
    sqrt,
    try_divide,
    weekday,
    zeroifnull,
)

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.operators.series import fill_gaps
from hitledger.sources.scratch import materialize

# Traffic drifts over time, so a day's weight in the weekday level decays with this half-life.
HALF_LIFE_WEEKS = 3

_MAX_RECENCY_WEIGHT = 2**40


def forecast_hourly_requests(
    requests: DataFrame, cutoff: datetime, horizon_hours: int = 168
) -> DataFrame:
    """Return the ``actual`` load, ``forecast`` and ``baseline`` for each hour from ``cutoff``.

    The forecast is the weekday's recency-weighted median load times an hour-of-day seasonal
    factor. Both are fitted on all days before the cutoff. Days are not weighted by volume, so the
    estimates are robust to outages and traffic spikes. The baseline is the mean of all training
    hours.
    """
    cutoff_hour = clock.time_bucket_index(clock.HOUR, clock.timestamp_literal(cutoff))
    hour = col("hour")
    request_hours = requests.where(R.has_time()).select(
        clock.time_bucket_index(clock.HOUR).alias("hour"), lit(1).alias("actual")
    )
    horizon = requests.sparkSession.range(horizon_hours).select(
        cutoff_hour + col("id"), lit(0)
    )
    hourly_counts = request_hours.union(horizon).groupBy("hour").agg(*R.sums("actual"))
    series = materialize(
        fill_gaps(hourly_counts.where(hour < cutoff_hour + horizon_hours), "hour")
    )
    series = series.withColumns(
        _calendar_features(clock.time_bucket_start(clock.HOUR, hour))
    )

    training = series.where(hour < cutoff_hour)
    training_mean = zeroifnull(training.agg(avg("actual")).scalar())
    day_mean = avg("actual").over(Window.partitionBy("log_date"))
    hour_factors = (
        training.withColumn("factor", try_divide("actual", day_mean))
        .groupBy("hour_of_day")
        .agg(avg("factor").alias("factor"))
    )
    half_lives = (cutoff_hour - F.max(hour)) / (HALF_LIFE_WEEKS * 7 * 24)
    recency_weight = floor(F.pow(0.5, half_lives) * _MAX_RECENCY_WEIGHT) + 1
    weekday_levels = (
        training.groupBy("weekday", "log_date")
        .agg(avg("actual").alias("level"), recency_weight.alias("weight"))
        .groupBy("weekday")
        .agg(percentile("level", 0.5, col("weight")).alias("level"))
    )
    return (
        series.where(hour >= cutoff_hour)
        .join(hour_factors, "hour_of_day", "left")
        .join(weekday_levels, "weekday", "left")
        .withColumn("baseline", training_mean)
        .withColumn(
            "forecast", coalesce("level", "baseline") * coalesce("factor", lit(1.0))
        )
        .select("hour_start", "actual", "forecast", "baseline")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast and of the baseline."""
    return forecasts.agg(
        *(
            sqrt(avg((col(name) - col("actual")) ** 2)).alias(f"{name}_rmse")
            for name in ("forecast", "baseline")
        )
    )


def _calendar_features(hour_start: Column) -> dict[str, Column]:
    return {
        "hour_start": hour_start,
        "log_date": clock.log_date(hour_start),
        "weekday": weekday(hour_start),
        "hour_of_day": F.hour(hour_start),
    }
