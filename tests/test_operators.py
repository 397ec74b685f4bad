"""Operator tests on small synthetic tables: exact thresholds, bucket boundaries, and results with no reference SQL."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from gateclock.functions.clock import flight_month
from gateclock.operators.airlines import (
    chronically_delayed_flights,
    delay_change_attribution,
    derive_timetable,
    most_reliable_flights,
)
from gateclock.operators.corrections import correction_history
from gateclock.operators.demand import suggest_airport_codes
from gateclock.operators.drift import measure_drift
from gateclock.operators.passengers import missed_connections, rebooking_waits
from gateclock.operators.quality import measure_profile
from gateclock.operators.rotations import aircraft_turnarounds
from gateclock.operators.traffic import airport_congestion, peak_flights_under_way
from gateclock.sources import tables
from tests.builders import (
    make_timestamp,
    make_correction,
    day,
    make_flight,
    flights,
    make_dataframe,
)
from tests.compare import assert_rows, collect_tuples


def test_congestion_window_extends_exactly_15_minutes_and_crosses_midnight(spark):
    rows = [
        make_flight(crsdeptime=2340, depdelay=10, taxiout=10),
        make_flight(on=2, crsdeptime=5, depdelay=0, taxiout=30),
        make_flight(on=2, crsdeptime=30, depdelay=-9),
    ]
    assert_rows(
        airport_congestion(flights(spark, rows)),
        [("AAA", 1, 2, 20.0), ("AAA", 0, 1, None)],
    )


def test_peak_concurrency_spans_days_without_departures_and_excludes_arrival_minute(
    spark,
):
    def make_on_time_flight(day_num, hhmm, minutes):
        return make_flight(
            on=day_num, crsdeptime=hhmm, crselapsedtime=minutes, depdelay=0, arrdelay=0
        )

    rows = [
        make_on_time_flight(1, 1200, 5 * 1440),
        make_on_time_flight(4, 800, 60),
        make_on_time_flight(4, 900, 60),
    ]
    peaks = peak_flights_under_way(flights(spark, rows))
    assert_rows(
        peaks,
        [
            ("XA", day(1), 1, make_timestamp(1, 12)),
            ("XA", day(4), 2, make_timestamp(4, 8)),
        ],
    )


def test_turnaround_spans_months_without_flights(spark):
    rows = [
        make_flight("AAA", "BBB", on=1, tail_number="T"),
        make_flight("BBB", "AAA", on=200, tail_number="T"),
    ]
    result = aircraft_turnarounds(flights(spark, rows))
    assert_rows(
        result,
        [("T", make_timestamp(200, 12), "BBB", None, None, 199 * 1440 - 60, None)],
    )


def test_rebooking_selects_strictly_later_flight_within_48_hours(spark):
    rows = [
        make_flight(cancelled=1),
        make_flight(),
        *(make_flight(on=3, airline=airline) for airline in (None, "XC", "XB")),
        make_flight(on=3, cancelled=1),
        make_flight(on=5, crsdeptime=1201),
    ]
    result = rebooking_waits(flights(spark, rows)).select(
        "dep_time", "next_airline", "wait_minutes"
    )
    assert_rows(
        result,
        [(make_timestamp(1, 12), "XB", 2880), (make_timestamp(3, 12), None, None)],
    )


def test_counts_ten_billion_connections_without_materializing_pairs(spark):
    inbound = make_flight("AAA", "HUB", crsdeptime=800, arrdelay=25)
    outbound = [
        make_flight("HUB", "BBB", crsdeptime=945, depdelay=delay)
        for delay in (9, 10, None)
    ]
    cancelled = [
        make_flight("HUB", "BBB", crsdeptime=hhmm, cancelled=1)
        for hhmm in (944, 1200, 1201)
    ]
    flights_df = flights(
        spark,
        [
            inbound,
            *outbound,
            *cancelled,
            make_flight("HUB", "AAA", crsdeptime=1000, depdelay=-60),
        ],
    )
    replicated_df = flights_df.withColumn(
        "copy", explode(sequence(lit(1), lit(50_000)))
    )
    assert_rows(
        missed_connections(replicated_df), [("XA", "HUB", 10**10, 5 * 10**9, 0.5)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_correction_history_numbers_versions_across_partitions(spark):
    timestamps = [make_timestamp(2)] * 300 + [
        make_timestamp(3, hour) for hour in range(20)
    ]
    corrections = [
        make_correction(i, issued_at) for i, issued_at in enumerate(timestamps, start=1)
    ]
    history = correction_history(
        make_dataframe(spark, "flight_corrections", corrections[::-1] * 2)
    )
    expected = [
        (i, i, valid_to) for i, valid_to in enumerate([*timestamps[1:], None], start=1)
    ]
    assert_rows(history.select("correction_id", "version_no", "valid_to"), expected)


def test_delay_streak_crosses_year_boundary_and_resets_after_non_chronic_month(spark):
    late_counts = {0: 6, 1: 10, 32: 5, 60: 6}
    rows = [
        make_flight(on=day_num, arrdelay=31 if n < num_late else 30)
        for day_num, num_late in late_counts.items()
        for n in range(10)
    ]
    result = chronically_delayed_flights(flights(spark, rows)).select(
        "flight_month", "streak_months"
    )
    assert_rows(result, [(day(-30), 1), (day(1), 2), (day(60), 1)])


def test_stddev_is_numerically_stable_for_large_values(spark):
    rows = [make_flight(distance=2**31 - offset) for offset in (1, 2, 3)]
    profile = measure_profile(make_dataframe(spark, "flights", rows)).filter(
        "column_name = 'distance'"
    )
    assert collect_tuples(profile.select("mean_value", "stddev_value")) == [
        (2**31 - 2, 1.0)
    ]


def test_timetable_period_ends_on_gap_or_departure_time_change(spark):
    rows = [make_flight(on=day_num) for day_num in (7, 11, 11, 14, 30)] + [
        make_flight(on=31, crsdeptime=900),
        make_flight(crsdeptime=1275),
    ]
    assert_rows(
        derive_timetable(flights(spark, rows)).select(
            "crsdeptime", "first_day", "last_day", "weekdays", "num_flights"
        ),
        [
            (1200, day(7), day(14), "1...5..", 4),
            (1200, day(30), day(30), "..3....", 1),
            (900, day(31), day(31), "...4...", 1),
        ],
    )


def test_delay_change_is_attributed_to_mix_or_performance(spark):
    delays_by_month = {
        1: {"XA": [0], None: [40]},
        32: {"XA": [0], None: [40] * 3},
        60: {"XA": [8], None: [40] * 3},
        121: {"XA": [1]},
    }
    rows = [
        make_flight(on=day_num, airline=airline, arrdelay=delay)
        for day_num, delays_by_airline in delays_by_month.items()
        for airline, delays in delays_by_airline.items()
        for delay in delays
    ]
    assert_rows(
        delay_change_attribution(
            flights(
                spark,
                [*rows, make_flight(on=None, arrdelay=9), make_flight(airline="XC")],
            )
        ),
        [
            (day(32), "XA", 10.0, 0.0, 6.25),
            (day(32), None, 10.0, 0.0, 3.75),
            (day(60), "XA", 2.0, 2.0, 0.0),
            (day(60), None, 2.0, 0.0, 0.0),
        ],
    )


def test_effects_sum_to_total_change_when_airlines_enter_or_exit(spark, sample_dir):
    flights_df = tables.flights(spark, sample_dir)
    means = sorted(
        flights_df.dropna(subset=["flightdate"])
        .groupBy(flight_month())
        .avg("arrdelay")
        .collect()
    )
    total_effect = F.sum(col("performance_effect") + col("mix_effect"))
    result = (
        delay_change_attribution(flights_df).groupBy("flight_month").agg(total_effect)
    )
    assert_rows(
        result,
        [
            (month, mean - prev_mean)
            for (_, prev_mean), (month, mean) in zip(means, means[1:])
        ],
    )


def test_drift_detects_file_with_delays_in_seconds(spark):
    rows = [
        make_flight(tail_number=f"file {i}", arrdelay=delay * (60 if i == 0 else 1))
        for i in range(11)
        for delay in (-9, 5, 20)
    ]
    result = measure_drift(flights(spark, rows), "tail_number", ["arrdelay"]).select(
        "tail_number", "drift"
    )
    assert_rows(result, [("file 0", 1.0)] + [(f"file {i}", 0.1) for i in range(1, 11)])


def test_reliability_ranking_accounts_for_sample_size(spark):
    rows = [make_flight(number=1, arrdelay=0)] * 3 + [
        make_flight(number=2, arrdelay=20 * (n < 10)) for n in range(100)
    ]
    result = most_reliable_flights(flights(spark, rows)).select(
        "flight_number_reporting_airline", "choice"
    )
    assert_rows(result, [(2, 1), (1, 2)])


def test_suggests_airport_codes_for_search_terms(spark):
    rows = [make_flight("ABC", origincityname="Île Verte, QR")] + [
        make_flight("ABD", origincityname="Abe, QS")
    ] * 2
    rows += (
        [make_flight("ABF")] * 3
        + [make_flight("ABC ")] * 9
        + [make_flight(None, origincityname="Nowhere")]
    )
    search_terms = [
        "abc",
        "",
        None,
        "abc ",
        "ABC ",
        "île verte",
        "abe",
        "abx",
        "xbc",
        "xxc",
        " ",
        "nowhere",
    ]
    requests = [
        {"request_id": i, "search_dest": term} for i, term in enumerate(search_terms)
    ]
    assert_rows(
        suggest_airport_codes(
            make_dataframe(spark, "search_requests", requests), flights(spark, rows)
        ),
        [
            ("ABC ", 2, "ABC", "spaces"),
            ("ÎLE VERTE", 1, "ABC", "city"),
            ("ABE", 1, "ABD", "city"),
            ("ABX", 1, "ABF", "typo"),
            ("XBC", 1, "ABC", "typo"),
            ("XXC", 1, None, None),
            (" ", 1, None, None),
            ("NOWHERE", 1, None, None),
        ],
    )
