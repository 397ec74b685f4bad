"""Forecast daily departures per airport as network traffic multiplied by the airport's share.

Network traffic is modelled with weekly seasonality and holiday effects. An airport's share depends on the timetable,
which changes often, so it is estimated mostly from the last few days and partly from the same weekday in earlier
weeks. The full history is aggregated: older days get less weight, but there is no lookback cutoff.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lit,
    right,
    rint,
    sequence,
    weekday,
    when,
)

from gateclock.functions.measures import as_column, safe_divide, row_count, total
from gateclock.sources.scratch import materialize

# Fixed-date US holidays (MM-DD) on which airlines run reduced schedules.
_FIXED_HOLIDAYS = ["01-01", "07-04", "12-24", "12-25"]


@dataclass(frozen=True)
class DecayConfig:
    """Time-decay settings: three half-lives in days, and a `tail` weight that decays only as 1 / age."""

    share: float = 2
    weekday_share: float = 7
    traffic: float = 14
    tail: float = 0.1

    def weight(self, age: Column, half_life: float) -> Column:
        return F.pow(0.5, age / half_life) + self.tail / (7 + age)


def holiday_name(day: Column | str) -> Column:
    """Return MM-DD for a fixed-date holiday, "thanksgiving" for the fourth Thursday of November, otherwise null."""
    day = as_column(day)
    month_day = right(day.cast("string"), lit(5))
    is_thanksgiving = month_day.between("11-22", "11-28") & (weekday(day) == 3)
    return when(is_thanksgiving, "thanksgiving").when(
        month_day.isin(_FIXED_HOLIDAYS), month_day
    )


def _with_expected_traffic(
    network_traffic: DataFrame, forecast_dates: DataFrame, decay: DecayConfig
) -> DataFrame:
    """Add `expected`: the weekday's baseline traffic, scaled on holidays by a historical holiday factor.

    A holiday with no history falls back to the factor pooled across all holidays.
    """
    non_holiday_flights = when(col("holiday").isNull(), col("flights"))
    weight = when(
        non_holiday_flights.isNotNull(), decay.weight(col("age"), decay.traffic)
    )
    weekday_baselines = network_traffic.groupBy("weekday").agg(
        safe_divide(F.sum(weight * non_holiday_flights), F.sum(weight)).alias("usual")
    )

    baseline_window = Window.partitionBy("weekday").orderBy("age").rangeBetween(-28, 28)
    past_holidays = network_traffic.withColumn(
        "normal", avg(non_holiday_flights).over(baseline_window)
    ).dropna(subset=["holiday", "normal"])
    holiday_factor = safe_divide(F.sum("flights"), F.sum("normal")).alias("factor")
    scale = when(
        col("holiday").isNotNull(),
        coalesce("factor", past_holidays.agg(holiday_factor).scalar()),
    )
    return (
        forecast_dates.join(weekday_baselines, "weekday", "left")
        .join(past_holidays.groupBy("holiday").agg(holiday_factor), "holiday", "left")
        .withColumn("expected", col("usual") * coalesce(scale, lit(1.0)))
    )


def _compute_origin_shares(history: DataFrame, decay: DecayConfig) -> DataFrame:
    """Return each origin's recency-weighted `share` of network traffic per `weekday`."""
    age = col("age")
    is_same_weekday = weekday("flightdate") == col("weekday")
    weekday_weight = when(
        is_same_weekday, decay.weight(age, decay.weekday_share) / 2
    ).otherwise(0)
    weight = decay.weight(age, decay.share) + weekday_weight
    return (
        history.withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .groupBy("origin", "weekday")
        .agg(F.sum(weight * col("flights")).alias("weighted"))
        .withColumn(
            "share",
            safe_divide(
                "weighted", F.sum("weighted").over(Window.partitionBy("weekday"))
            ),
        )
    )


def forecast_departures(
    flights: DataFrame,
    start_date: datetime.date,
    horizon_days: int = 28,
    decay: DecayConfig = DecayConfig(),
) -> DataFrame:
    """Return forecast and actual departures for `horizon_days` from `start_date`, per origin seen before that date."""
    key_cols = ["origin", "flightdate"]
    daily_counts = materialize(
        flights.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(row_count().alias("flights"))
    )
    history = daily_counts.withColumn(
        "age", datediff(lit(start_date), "flightdate")
    ).filter("age > 0")
    calendar_cols = {
        "weekday": weekday("flightdate"),
        "holiday": holiday_name("flightdate"),
    }
    network_traffic = (
        history.groupBy("flightdate", "age")
        .agg(total("flights").alias("flights"))
        .withColumns(calendar_cols)
    )
    forecast_date = date_add(lit(start_date), col("id").cast("int")).alias("flightdate")
    forecast_dates = (
        flights.sparkSession.range(horizon_days)
        .select(forecast_date)
        .withColumns(calendar_cols)
    )

    # Round to whole flights: most airports have only a few per day, and a fraction would never match the actual count.
    forecast = coalesce(rint(col("share") * col("expected")), lit(0.0))
    return (
        _compute_origin_shares(history, decay)
        .join(
            materialize(_with_expected_traffic(network_traffic, forecast_dates, decay)),
            "weekday",
        )
        .join(daily_counts, key_cols, "left")
        .select(
            *key_cols,
            coalesce("flights", lit(0)).alias("actual_flights"),
            forecast.alias("forecast_flights")
        )
    )
