"""Query plans that fit and apply models to the flight data."""

from pyspark.sql import DataFrame, SparkSession

from gateclock.models import anomalies, clustering, effects, forecast, punctuality
from gateclock.plans.settings import FORECAST_START, HOLD_OUT_DAY
from gateclock.sources import tables


def predict_late_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late arrival for each flight in the holdout months.

    Uses only schedule features, so predictions can be shown at booking time.
    """
    return punctuality.predict_late_arrival(
        tables.flights(spark, data_dir), HOLD_OUT_DAY
    )


def predict_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the arrival delay for each flight in the holdout months, using features known at take-off.

    This is a better estimate for gate and connection planning than the departure delay alone.
    """
    return punctuality.predict_arrival_delay(
        tables.flights(spark, data_dir), HOLD_OUT_DAY
    )


def predict_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cancellation risk for each flight in the holdout months, as of the previous evening.

    Weather and airline disruptions span multiple days, which leaves time to warn passengers.
    """
    return punctuality.predict_cancellation(
        tables.flights(spark, data_dir), HOLD_OUT_DAY
    )


def forecast_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily departures per airport for the last four weeks of the year.

    The forecast uses only earlier dates, so comparing the two columns is an out-of-sample test.
    """
    return forecast.forecast_departures(
        tables.read_raw_flights(spark, data_dir), FORECAST_START
    )


def adjusted_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each airline, origin and destination on arrival delay, in minutes.

    Unlike a raw mean, an airline's effect controls for congestion at the airports it serves.
    """
    return effects.adjusted_delay_effects(tables.flights(spark, data_dir))


def cluster_airports_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-volume airports into four groups by their distribution of delay causes.

    Airports in the same cluster are likely to benefit from the same mitigations.
    """
    return clustering.cluster_airports_by_cause(tables.flights(spark, data_dir))


def score_unusual_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every flight by how anomalous its times are for its route.

    The top-ranked records are worth checking for data entry errors and real incidents.
    """
    return anomalies.score_flight_anomalies(tables.flights(spark, data_dir))
