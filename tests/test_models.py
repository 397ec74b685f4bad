"""Model tests: holdout accuracy, data leakage, and agreement with reference solutions."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit, when

from gateclock.models.anomalies import score_flight_anomalies
from gateclock.models.clustering import SHARE_COLUMNS, cluster_airports_by_cause
from gateclock.models.effects import FACTORS, adjusted_delay_effects
from gateclock.models.forecast import forecast_departures
from gateclock.models.positions import locate_missing_airports
from gateclock.models.punctuality import (
    predict_arrival_delay,
    predict_cancellation,
    predict_late_arrival,
)
from gateclock.plans.settings import FORECAST_START, HOLD_OUT_DAY
from gateclock.schema import CAUSES, FLIGHT_KEY
from gateclock.sources import tables
from tests.awkward import generate_edge_case_tables
from tests.builders import airport, day, make_flight, flights, make_dataframe
from tests.compare import assert_rows, collect_tuples

PREDICTORS = {
    "late_probability": predict_late_arrival,
    "predicted_arr_delay": predict_arrival_delay,
    "cancel_probability": predict_cancellation,
}


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return tables.flights(spark, sample_dir)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_pos = labels.sum()
    return (
        (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2)
        / num_pos
        / (~labels).sum()
    )


def test_late_arrival_model_beats_base_rate(sample):
    scored = predict_late_arrival(sample, HOLD_OUT_DAY).toPandas()
    is_train = col("flightdate") < HOLD_OUT_DAY
    base_rate = (
        sample.where(is_train).agg(avg((col("arrdelay") >= 15).cast("int"))).first()[0]
    )
    assert len(scored) == sample.where(~is_train & col("arrdelay").isNotNull()).count()
    assert area_under_roc(scored.is_late, scored.late_probability) > 0.63
    assert ((scored.late_probability - scored.is_late) ** 2).mean() < (
        (base_rate - scored.is_late) ** 2
    ).mean()


def test_arrival_delay_model_beats_departure_delay_baseline(sample):
    scored = predict_arrival_delay(sample, HOLD_OUT_DAY).toPandas()
    baseline_mae = (scored.depdelay - scored.arrdelay).abs().mean()
    assert (
        scored.predicted_arr_delay - scored.arrdelay
    ).abs().mean() < 0.75 * baseline_mae


def test_cancellation_model_beats_random_baseline(sample):
    scored = predict_cancellation(sample, HOLD_OUT_DAY).toPandas()
    assert area_under_roc(scored.is_cancelled, scored.cancel_probability) > 0.6


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic flights with a delay-prone origin, delays linear in taxi time, five-day storms and invalid rows."""
    rng = random.Random(6)
    rows = []
    for day_num, origin, _ in itertools.product(
        range(1, 101), ["AAA", "CCC", "SLOW", None], range(12)
    ):
        is_storm = origin == "AAA" and day_num % 20 < 5
        dep_delay = rng.choice([0, 0, 0, 40] if origin == "SLOW" else [0] * 30 + [40])
        taxi_out = rng.randrange(5, 25)
        times = {
            "depdelay": dep_delay,
            "taxiout": taxi_out,
            "arrdelay": dep_delay + taxi_out - 15,
        }
        rows.append(
            make_flight(
                origin,
                on=day_num,
                cancelled=int(rng.random() < (0.6 if is_storm else 0.01)),
                **times,
            )
        )
    rows += [
        make_flight(depdelay=0, arrdelay=delay, taxiout=-1)
        for delay in (2e9, float("nan"))
    ] + [make_flight(on=None)]
    return flights(spark, rows)


def test_late_arrival_model_learns_origin_effect(planted):
    probs_df = (
        predict_late_arrival(planted, day(71))
        .groupBy(col("origin").eqNullSafe("SLOW"))
        .avg("late_probability")
    )
    assert dict(probs_df.collect()) == pytest.approx(
        {True: 1 / 4, False: 1 / 31}, abs=0.04
    )


def test_arrival_delay_model_learns_taxi_time_despite_outlier(planted):
    scored = predict_arrival_delay(planted, day(71)).toPandas()
    assert (scored.predicted_arr_delay - scored.arrdelay).abs().max() < 1


def test_storm_raises_next_day_cancellation_probability(planted):
    scored = predict_cancellation(planted, day(71)).where("origin = 'AAA'")
    prob_by_date = dict(
        scored.groupBy("flightdate").avg("cancel_probability").collect()
    )
    assert prob_by_date[day(80)] < 0.1 and prob_by_date[day(82)] > 0.3


@pytest.mark.parametrize("prediction", PREDICTORS)
def test_predictions_are_finite_and_free_of_target_leakage(spark, prediction):
    rows = [
        row
        for row in generate_edge_case_tables()["flights"]
        if (row["flightdate"] or day(1)) <= day(60)
    ]
    rows.append(
        dict.fromkeys(make_flight())
        | {"flightdate": day(60), "depdelay": 0, "arrdelay": 0, "cancelled": 0}
    )
    flights_df = flights(spark, rows)
    altered_outcomes = {
        "arrdelay": col("arrdelay") + 77,
        "airtime": lit(1),
        "cancelled": 1 - col("cancelled"),
    }
    if prediction != "predicted_arr_delay":
        altered_outcomes |= {"depdelay": col("depdelay") + 77, "taxiout": lit(1)}
    is_held_out = col("flightdate") == day(60)
    altered_df = flights_df.withColumns(
        {
            name: when(is_held_out, expr).otherwise(col(name))
            for name, expr in altered_outcomes.items()
        }
    )

    result = collect_tuples(
        PREDICTORS[prediction](flights_df, day(60)).select(*FLIGHT_KEY, prediction)
    )
    assert (day(60), None, None, None, None) in [row[:-1] for row in result]
    assert all(
        np.isfinite(row[-1])
        and (prediction == "predicted_arr_delay" or 0 <= row[-1] <= 1)
        for row in result
    )
    assert_rows(
        PREDICTORS[prediction](altered_df, day(60)).select(*FLIGHT_KEY, prediction),
        result,
    )


@pytest.mark.parametrize(
    "history",
    [
        [],
        [make_flight(crsdeptime=hhmm, arrdelay=0) for hhmm in (600, 1800)],
        [
            make_flight(crsdeptime=600, arrdelay=0),
            make_flight(crsdeptime=1800, arrdelay=50),
        ]
        * 20,
    ],
    ids=["none", "one_outcome", "separable"],
)
def test_degenerate_training_data_yields_valid_probability(spark, history):
    (scored,) = predict_late_arrival(
        flights(spark, [*history, make_flight("NEW", on=9, arrdelay=0)]), day(9)
    ).collect()
    assert 0 < scored.late_probability < 1


def test_forecast_beats_seasonal_naive_baseline(sample):
    result = forecast_departures(sample, FORECAST_START).collect()
    counts = {
        (origin, date): n
        for origin, date, n in sample.groupBy("origin", "flightdate").count().collect()
    }
    train_origins = {
        origin
        for origin, date in counts
        if origin is not None and date and date < FORECAST_START
    }
    assert sorted(row[:2] for row in result) == sorted(
        itertools.product(train_origins, map(day, range(338, 366)))
    )
    assert all(
        row.actual_flights == counts.get((row.origin, row.flightdate), 0)
        for row in result
    )

    last_week = [
        counts.get(
            (row.origin, day(331 + (row.flightdate - FORECAST_START).days % 7)), 0
        )
        for row in result
    ]
    baseline_error = sum(
        abs(row.actual_flights - naive_forecast)
        for row, naive_forecast in zip(result, last_week)
    )
    assert (
        sum(abs(row.actual_flights - row.forecast_flights) for row in result)
        < 0.9 * baseline_error
    )


def test_forecast_models_weekdays_and_holidays_without_lookahead(spark):
    def daily_flight_count(day_num):
        return (
            5
            if day_num in (332, 358, 359)
            else 8 if day(day_num).weekday() == 5 else 10
        )

    history = [
        make_flight(on=day_num)
        for day_num in range(280, 338)
        for _ in range(daily_flight_count(day_num))
    ]
    edge_cases = [
        make_flight("CLOSED", on=1),
        make_flight(None, on=337),
        make_flight(on=None),
        make_flight("NEW", on=340),
    ]
    result = forecast_departures(
        flights(spark, [*history, *edge_cases, *[make_flight(on=338)] * 99]), day(338)
    )
    expected = [
        ("AAA", day(day_num), 99 * (day_num == 338), float(daily_flight_count(day_num)))
        for day_num in range(338, 366)
    ]
    assert_rows(
        result,
        expected + [("CLOSED", day(day_num), 0, 0.0) for day_num in range(338, 366)],
    )


@pytest.mark.parametrize("last_christmas", [1, 3])
def test_holiday_forecast_uses_same_holiday_in_prior_years(spark, last_christmas):
    def daily_flight_count(day_num):
        return (
            last_christmas if (day(day_num).month, day(day_num).day) == (12, 25) else 4
        )

    history = [
        make_flight(on=day_num)
        for day_num in range(-400, 338)
        for _ in range(daily_flight_count(day_num))
    ]
    result = forecast_departures(flights(spark, history), day(338)).select(
        "flightdate", "forecast_flights"
    )
    assert_rows(
        result,
        [(day(day_num), daily_flight_count(day_num)) for day_num in range(338, 366)],
    )


def test_forecast_includes_old_history(spark):
    history = [make_flight(on=day_num) for day_num in range(-900, -800)] * 3
    assert_rows(
        forecast_departures(flights(spark, history), day(338)).select(
            "forecast_flights"
        ),
        [(3.0,)] * 28,
    )


@pytest.mark.parametrize("case", ["sample", "one_airline", "no_variation"])
def test_effects_match_closed_form_ridge_solution(spark, sample, case):
    rows_by_case = {
        "one_airline": [make_flight(arrdelay=50)] * 300
        + [make_flight("", "AAA", arrdelay=-9.9), make_flight(None, arrdelay=1)] * 40,
        "no_variation": [
            make_flight(arrdelay=4),
            make_flight("CCC", arrdelay=4),
            make_flight(),
        ],
    }
    flights_df = sample if case == "sample" else flights(spark, rows_by_case[case])
    train_pdf = (
        flights_df.select("arrdelay", *FACTORS.values())
        .toDF("arrdelay", *FACTORS)
        .dropna()
        .toPandas()
    )
    design = pd.get_dummies(train_pdf[list(FACTORS)], prefix_sep="=").astype(float)
    x = design.to_numpy()
    y = train_pdf.arrdelay.to_numpy(float)
    exact_effects = np.linalg.solve(
        x.T @ x + 100 * np.eye(x.shape[1]), x.T @ (y - y.mean())
    )

    result = {
        f"{row.factor}={row.code}": row[2:]
        for row in adjusted_delay_effects(flights_df).collect()
    }
    expected = zip(x.sum(axis=0), x.T @ y / x.sum(axis=0), exact_effects)
    assert result == {
        term: pytest.approx(values, abs=1e-6)
        for term, values in zip(design.columns, expected)
    }


def test_effects_stay_accurate_above_exact_solver_feature_limit(spark):
    rng = np.random.default_rng(5)
    size = 20_000
    codes = np.column_stack(
        [
            rng.integers(0, 10, size),
            rng.integers(10, 4400, size),
            4400 + rng.zipf(2, size) % 99,
        ]
    )
    delays = (codes % 7).sum(axis=1) * 9 + rng.integers(-30, 30, len(codes))
    rows = [
        make_flight(str(o), str(d), airline=str(a), arrdelay=float(delay))
        for (a, o, d), delay in zip(codes, delays)
    ]
    effects = np.zeros(codes.max() + 1)
    for row in adjusted_delay_effects(flights(spark, rows)).collect():
        effects[int(row.code)] = row.effect_minutes

    # At the optimum, each code's residuals sum to 100 times its effect; any deviation bounds the coefficient error.
    residuals = delays - delays.mean() - effects[codes].sum(axis=1)
    optimality_error = np.bincount(codes.ravel(), residuals.repeat(3)) / 100 - effects
    assert len(np.unique(codes)) > 4096 and np.linalg.norm(optimality_error) < 0.001


def test_trilaterates_missing_airport_despite_invalid_distances(spark):
    def great_circle_miles(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = np.radians([a, b])
        cosine = np.sin(lat_a) * np.sin(lat_b) + np.cos(lat_a) * np.cos(lat_b) * np.cos(
            lon_a - lon_b
        )
        return round(3958.8 * np.arccos(cosine))

    known_positions = {
        "A": (10, 170),
        "B": (35, -170),
        "C": (-5, -160),
        "D": (0, 10),
        "E": (0, 20),
        "F": (0, 30),
    }
    missing_airports = {
        "LST": ((20, 179.5), "ABC"),
        "TWO": ((20, 160), "AB"),
        "MIR": ((9, 20), "DEF"),
    }
    rows = [
        make_flight(
            *route, distance=great_circle_miles(position, known_positions[neighbour])
        )
        for code, (position, neighbours) in missing_airports.items()
        for neighbour in neighbours
        for route in ((code, neighbour), (neighbour, code))
    ]
    rows += [
        make_flight("LST", "A", distance=distance) for distance in (9000, -5, None)
    ] + [make_flight(None, "A", distance=9)]
    lookup = [
        airport(code, *position) for code, position in known_positions.items()
    ] + [airport("LST", 179.5, 20)]
    (result,) = locate_missing_airports(
        flights(spark, rows), make_dataframe(spark, "airports", lookup)
    ).collect()
    assert (result.iata_code, result.num_neighbours) == (
        "LST",
        3,
    ) and result.misfit_miles < 1
    assert (result.latitude, result.longitude) == pytest.approx((20, 179.5), abs=0.02)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def make_delay_cause_flights(cause_profiles):
    """Build 101 flights per profile of delay minutes by cause, plus flights from origins ineligible for clustering."""
    rows = [make_flight(None, carrierdelay=5)] * 101 + [
        make_flight("QUIET", nasdelay=5)
    ] * 100
    rows += [make_flight("EARLY", nasdelay=-5)] * 101
    for i, profile in enumerate(cause_profiles):
        rows += [make_flight(f"A{i}", **dict(zip(CAUSES.values(), profile)))] + [
            make_flight(f"A{i}", nasdelay=-1)
        ] * 100
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_clustering_converges_to_near_optimal_solution(spark, seed):
    profiles = np.random.default_rng(seed).integers(0, 60, (8, 5))
    result = (
        cluster_airports_by_cause(
            flights(spark, make_delay_cause_flights(profiles.tolist()))
        )
        .toPandas()
        .sort_values("origin")
    )
    points = result[SHARE_COLUMNS].to_numpy()
    labels = result.cluster_id.to_numpy()
    assert points == pytest.approx(profiles / profiles.sum(axis=1, keepdims=True))
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()
    min_cost = min(
        within_cluster_sum_of_squares(points, np.array((0, *rest)))
        for rest in itertools.product(range(4), repeat=7)
    )
    assert within_cluster_sum_of_squares(points, labels) <= 1.25 * min_cost


def test_cluster_count_is_capped_by_distinct_cause_shares(spark):
    rows = make_delay_cause_flights([(1, 1, 0, 0, 0), (7, 7, 0, 0, 0), (0, 0, 0, 0, 3)])
    result = cluster_airports_by_cause(flights(spark, rows)).select(
        "origin", "cluster_id"
    )
    assert_rows(result, [("A0", 1), ("A1", 1), ("A2", 0)])


def test_injected_anomalies_rank_first_with_expected_signal(spark):
    rng = random.Random(4)

    def make_route_flight(dest, base_airtime, **overrides):
        dep_delay = int(rng.expovariate(1 / 20))
        taxi_out = rng.randrange(10, 20)
        airtime = base_airtime + rng.randrange(-5, 6)
        times = {
            "depdelay": dep_delay,
            "taxiout": taxi_out,
            "airtime": airtime,
            "arrdelay": dep_delay + taxi_out + airtime - base_airtime - 15,
        }
        return make_flight(
            dest=dest, crselapsedtime=base_airtime + 20, **times | overrides
        )

    rows = [
        make_route_flight(dest, minutes)
        for dest, minutes in (("NEAR", 50), ("FAR", 300))
        for _ in range(300)
    ]
    anomalies = [
        make_route_flight(
            "NEAR", 50, number=91, depdelay=0, taxiout=15, airtime=300, arrdelay=250
        ),
        make_route_flight(
            "FAR", 300, number=92, depdelay=0, taxiout=15, airtime=300, arrdelay=110
        ),
        make_flight(dest="RARE", number=93, taxiout=90),
    ]
    flights_df = flights(spark, [*rows, *anomalies, dict.fromkeys(make_flight())])
    result = score_flight_anomalies(flights_df).orderBy("anomaly_rank").collect()
    assert len(result) == 604
    assert [
        (row.anomaly_rank, row.flight_number_reporting_airline, row.oddest_signal)
        for row in result[:3]
    ] == [
        (1, 91, "airtime"),
        (2, 92, "taxi_in"),
        (3, 93, "taxiout"),
    ]
    scores = [row.anomaly_score for row in result]
    assert [row.anomaly_rank for row in result] == [
        1 + sum(other > score for other in scores) for score in scores
    ]


def test_locates_only_well_formed_airport_codes(spark):
    lookup = [airport("AAA", 1, 0), airport("BBB", 0, 1), airport("CCC", -1, 0)]
    rows = [
        make_flight(code, dest["iata_code"], distance=69)
        for code in ("NEW", "new", "", "NEW ")
        for dest in lookup
    ]
    result = locate_missing_airports(
        flights(spark, rows), make_dataframe(spark, "airports", lookup)
    )
    assert_rows(result.select("iata_code"), [("NEW",)])
