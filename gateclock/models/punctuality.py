"""Predict delays and cancellations for individual flights.

Each function trains on flights before `split_day` and returns predictions and actual outcomes from that day onward.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    floor,
    lit,
    log,
    rint,
    weekday,
    when,
)

from gateclock.functions.clock import scheduled_hour
from gateclock.functions.measures import (
    cancelled_count,
    clamp,
    is_cancelled,
    is_late,
    row_count,
    to_long,
)
from gateclock.functions.rows import explode_rows
from gateclock.models.layered import NumericTarget, BinaryTarget, ModelSpec, fit
from gateclock.schema import AIRLINE, FLIGHT_KEY, FLIGHT_NUMBER, ROUTE
from gateclock.sources.scratch import materialize

CRUISE_MILES_PER_MINUTE = 8

# Daily rates are smoothed by adding this many pseudo-observations at the baseline rates.
_PRIOR_FLIGHTS = 20
_BASELINE_RATES = {"cancelled": 0.02, "late": 0.18}


def _impute_with_indicator(name: str, value: Column) -> dict[str, Column]:
    """Split a nullable feature into a zero-imputed value and a missing-value indicator."""
    return {name: coalesce(value, lit(0)), f"{name}_unknown": value.isNull()}


def _schedule_slack_features() -> dict[str, Column]:
    """Build features for scheduled minutes beyond those needed at cruise speed. Implausible values count as missing."""
    slack = floor(col("crselapsedtime") - col("distance") / CRUISE_MILES_PER_MINUTE)
    return _impute_with_indicator("slack", when(slack.between(0, 90), slack))


def _fit_and_predict_holdout(
    df: DataFrame, label: Column, spec: ModelSpec, split_day: datetime.date
) -> DataFrame:
    is_train = col("flightdate") < split_day
    return fit(df.filter(is_train), label, spec).predict(df.filter(~is_train))


def predict_late_arrival(flights: DataFrame, split_day: datetime.date) -> DataFrame:
    """Predict the probability of arriving at least 15 minutes late, using only schedule features."""
    spec = ModelSpec(
        BinaryTarget(shrinkage=15),
        features=_schedule_slack_features()
        | _impute_with_indicator("hour", scheduled_hour()),
        groups={
            "by_time_of_week": [weekday("flightdate"), floor(scheduled_hour() / 3)],
            "by_airline": [AIRLINE],
            "by_origin": ["origin"],
            "by_dest": ["dest"],
            "by_flight_number": [AIRLINE, FLIGHT_NUMBER],
            "by_slot": [AIRLINE, *ROUTE, scheduled_hour()],
        },
    )
    scored = _fit_and_predict_holdout(
        flights.dropna(subset=["arrdelay"]), is_late(), spec, split_day
    )
    return scored.select(
        *FLIGHT_KEY,
        "crsdeptime",
        is_late().alias("is_late"),
        col("prediction").alias("late_probability"),
    )


def predict_arrival_delay(flights: DataFrame, split_day: datetime.date) -> DataFrame:
    """Predict arrival delay at take-off as the departure delay plus the estimated change in delay after departure."""
    spec = ModelSpec(
        NumericTarget(shrinkage=20),
        features={
            **_schedule_slack_features(),
            **_impute_with_indicator("taxi", clamp("taxiout", 0, 180)),
            "lateness": floor(clamp("depdelay", 0, 120) / 15),
        },
        groups={"by_route": ROUTE, "by_slot": [AIRLINE, *ROUTE, scheduled_hour()]},
    )
    # Clamp the label so that a few extreme outliers do not skew the means.
    delay_change = clamp(to_long("arrdelay") - col("depdelay"), -90, 180)
    scored = _fit_and_predict_holdout(
        flights.dropna(subset=["depdelay", "arrdelay"]), delay_change, spec, split_day
    )
    return scored.select(
        *FLIGHT_KEY,
        "depdelay",
        "arrdelay",
        (col("depdelay") + col("prediction")).alias("predicted_arr_delay"),
    )


def _with_previous_day_features(flights: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add previous-day disruption features for each flight's origin, dest and airline, and for the whole network.

    Each feature is the log ratio of a smoothed rate to its baseline, rounded to the nearest 0.25. Returns the
    DataFrame and the names of the new columns.
    """
    scopes = {
        "origin": col("origin"),
        "dest": col("dest"),
        "airline": col(AIRLINE),
        "network": lit(""),
    }
    exploded_scopes = explode_rows(
        {"scope": name, "code": code} for name, code in scopes.items()
    )
    disruption_counts = {
        "cancelled": cancelled_count(),
        "late": count_if(is_late("depdelay")),
    }

    def log_rate_ratio(metric: str) -> Column:
        baseline_rate = _BASELINE_RATES[metric]
        smoothed_rate = (disruption_counts[metric] + _PRIOR_FLIGHTS * baseline_rate) / (
            row_count() + _PRIOR_FLIGHTS
        )
        return (rint(log(smoothed_rate / baseline_rate) * 4) / 4).alias(metric)

    daily_features = materialize(
        flights.select("flightdate", "cancelled", "depdelay", exploded_scopes)
        .groupBy("scope", "code", date_add("flightdate", 1).alias("next_day"))
        .agg(*map(log_rate_ratio, disruption_counts))
    )
    feature_cols = []
    for name, code in scopes.items():
        scope_cols = [f"{name}_{metric}_before" for metric in disruption_counts]
        scope_features = (
            daily_features.filter(col("scope") == name)
            .drop("scope")
            .toDF("code", "next_day", *scope_cols)
        )
        join_condition = (col("code") == code) & (col("next_day") == col("flightdate"))
        flights = flights.join(scope_features, join_condition, "left").drop(
            "code", "next_day"
        )
        feature_cols += scope_cols
    return flights.fillna(0.0, feature_cols), feature_cols


def predict_cancellation(flights: DataFrame, split_day: datetime.date) -> DataFrame:
    """Predict cancellation probability as of the previous evening, from the schedule and that day's disruption."""
    features_df, disruption_cols = _with_previous_day_features(
        flights.filter(col("cancelled").isin(0, 1))
    )
    spec = ModelSpec(
        BinaryTarget(shrinkage=30),
        features={name: col(name) for name in disruption_cols},
        groups={
            "by_airline": [AIRLINE],
            "by_hour": [scheduled_hour()],
            "by_origin": ["origin"],
        },
    )
    scored = _fit_and_predict_holdout(features_df, is_cancelled(), spec, split_day)
    return scored.select(
        *FLIGHT_KEY,
        is_cancelled().alias("is_cancelled"),
        col("prediction").alias("cancel_probability"),
    )
