"""Day-ahead forecasts of hourly clicks per seller."""

from datetime import date
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.functions.columns import coalesce_zero, sum_where
from clicktally.functions.times import (
    DAY_MS,
    HOUR_MS,
    floor_div,
    floor_to,
    midnight_ms,
    utc_hour,
)
from clicktally.sources.workspace import materialize

_HOURS = 24
# Standard deviation, in hours, of the Gaussian kernel that smooths the hourly profile.
_SMOOTHING_HOURS = 1.5
# Number of active hours at which a seller's own profile gets half the weight; a uniform prior gets the rest.
_PRIOR_HOURS = 30
# Equivalent prior weight for the weekday/weekend factor, in active hours across all sellers.
_PRIOR_SELLER_HOURS = 1_000
# Cap the peak count for each hour of day at this multiple of a typical active hour, to avoid fitting to a spike.
_FLOOD_FACTOR = 20


def _is_weekend(epoch_day):
    """Return whether an epoch day (int or Column) is a Saturday or Sunday. Day 0 was a Thursday."""
    return (epoch_day % 7 + 10) % 7 >= 5


def forecast_day(clicks: DataFrame, day: date) -> DataFrame:
    """Forecast hourly clicks on the UTC ``day`` for every seller with a click before it.

    ``predicted`` is the seller's mean hourly rate with spikes capped, times a weekday or weekend factor
    shared by all sellers, times the seller's smoothed hourly profile. Clicks are bursty, so sample size
    is measured in active hours rather than clicks. ``baseline`` is the unadjusted mean rate and
    ``actual`` is the observed count. Predictions use only data from before ``day``.
    """
    cutoff = midnight_ms(day)
    hour_start = F.col("hour_start")
    is_training = hour_start < cutoff
    hourly_counts = materialize(
        clicks.filter(F.col("event_ms") < cutoff + DAY_MS)
        .groupBy("seller_id", floor_to("event_ms", HOUR_MS).alias("hour_start"))
        .agg(F.sum("copies").alias("clicks"))
    )
    training_days, day_factor = _compute_calendar_stats(
        hourly_counts.filter(is_training), cutoff // DAY_MS
    )
    seller_stats = (
        hourly_counts.groupBy("seller_id", utc_hour(hour_start).alias("hour"))
        .agg(
            sum_where(is_training, "clicks").alias("before"),
            F.max(F.when(is_training, F.col("clicks"))).alias("busiest"),
            sum_where(is_training, F.log("clicks")).alias("log_clicks"),
            sum_where(~is_training, "clicks").alias("actual"),
            F.count_if(is_training).alias("active"),
        )
        .groupBy("seller_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("hour", "before", "busiest", "actual"))
            ).alias("by_hour"),
            F.sum("before").alias("clicks"),
            F.sum("active").alias("active"),
            F.exp(F.try_divide(F.sum("log_clicks"), F.sum("active"))).alias("typical"),
        )
        .filter(F.col("clicks") > 0)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS - 1))))
    )
    hour = F.col("hour")
    return seller_stats.select(
        "seller_id",
        (hour.cast("long") * HOUR_MS + cutoff).alias("hour_start"),
        (_smoothed_clicks(hour) * day_factor / training_days).alias("predicted"),
        (F.col("clicks") / (training_days * _HOURS)).alias("baseline"),
        coalesce_zero(F.map_from_arrays("by_hour.hour", "by_hour.actual")[hour]).alias(
            "actual"
        ),
    )


def _smoothed_clicks(hour: Column) -> Column:
    """Return the number of training clicks that a seller's smoothed profile allocates to an hour of the day."""
    weight = F.col("active") / (F.col("active") + _PRIOR_HOURS)
    kernel = F.lit(_smoothing_kernel())

    def add_contribution(acc: Column, stats: Column) -> Column:
        excess = F.greatest(
            stats["busiest"] - _FLOOD_FACTOR * F.col("typical"), F.lit(0.0)
        )
        return acc + (stats["before"] - excess) * (
            weight * kernel[F.abs(stats["hour"] - hour)] + (1 - weight) / _HOURS
        )

    return F.aggregate("by_hour", F.lit(0.0), add_contribution)


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors for the model and for the baseline."""
    return forecast.agg(
        F.sum((F.col("predicted") - F.col("actual")) ** 2).alias("model_error"),
        F.sum((F.col("baseline") - F.col("actual")) ** 2).alias("baseline_error"),
    )


def _compute_calendar_stats(
    hourly_counts: DataFrame, target_day: int
) -> tuple[int, float]:
    """Return the number of training days and the weekday/weekend seasonality factor for ``target_day``."""
    day = floor_div("hour_start", DAY_MS)
    target_is_weekend = _is_weekend(target_day)
    first_day, matching_share, active_hours = hourly_counts.agg(
        F.min(day),
        sum_where(_is_weekend(day) == target_is_weekend, "clicks") / F.sum("clicks"),
        F.count("*"),
    ).first()
    days = range(target_day - 1 if first_day is None else first_day, target_day)
    matching_days = sum(
        _is_weekend(epoch_day) == target_is_weekend for epoch_day in days
    )
    if not matching_days or not active_hours:
        return len(days), 1.0
    weight = active_hours / (active_hours + _PRIOR_SELLER_HOURS)
    return len(days), 1 + weight * (matching_share * len(days) / matching_days - 1)


def _smoothing_kernel() -> list[float]:
    """Return normalized Gaussian weights for offsets of 0 to 23 hours, wrapping around midnight."""
    weights = [
        exp(-((min(offset, _HOURS - offset) / _SMOOTHING_HOURS) ** 2) / 2)
        for offset in range(_HOURS)
    ]
    return [weight / sum(weights) for weight in weights]
