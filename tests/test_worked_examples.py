"""Edge-case tests for named queries on small synthetic datasets. All expected rows are calculated by hand."""

import datetime
import math

import pytest

from gateclock.plans.catalog import all_plans
from tests.builders import (
    append_parquet_file,
    airport,
    make_timestamp,
    make_correction,
    day,
    make_flight,
)
from tests.compare import assert_rows

PLANS = all_plans()
JANUARY = day(1)
FEBRUARY = day(32)
MARCH = day(60)
APRIL = day(91)


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, flights=(), **tables):
        for table, rows in {"flights": flights, **tables}.items():
            append_parquet_file(tmp_path, table, rows)
        return PLANS[name].run(spark, str(tmp_path))

    return run_plan


def search(request_id, **criteria):
    return {
        "request_id": request_id,
        **{f"search_{name}": value for name, value in criteria.items()},
    }


def make_leg(tail, origin, dest, day_of_year, hhmm, **overrides):
    """Build a one-hour flight with no delays by default."""
    return make_flight(
        origin,
        dest,
        day_of_year,
        **{"tail_number": tail, "crsdeptime": hhmm, "depdelay": 0, "arrdelay": 0}
        | overrides,
    )


def test_aircraft_parked_overnight_are_counted_on_each_day(run):
    overnight = [
        row
        for tail in "ABC"
        for row in (
            make_leg(tail, "AAA", "HUB", 1, 2100),
            make_leg(tail, "HUB", "AAA", 2, 600),
        )
    ]
    midday = [
        make_leg("D", "AAA", "HUB", 2, 1200),
        make_leg("D", "HUB", "AAA", 2, 1400),
    ]
    until_midnight = [
        make_leg("E", "AAA", "FAR", 1, 800),
        make_leg("E", "FAR", "AAA", 4, 0),
    ]
    expected_hub = [
        ("HUB", day(1), 3, make_timestamp(1, 22)),
        ("HUB", day(2), 3, make_timestamp(2)),
    ]
    expected_far = [
        ("FAR", day(1), 1, make_timestamp(1, 9)),
        ("FAR", day(2), 1, make_timestamp(2)),
        ("FAR", day(3), 1, make_timestamp(3)),
    ]
    assert_rows(
        run("peak_aircraft_on_ground", overnight + midday + until_midnight),
        expected_hub + expected_far,
    )


def test_peak_concurrent_flights_is_measured_only_at_departures(run):
    rows = [make_leg(tail, "AAA", "BBB", 1, 2330) for tail in "AB"] + [
        make_leg("C", "AAA", "BBB", 2, 900)
    ]
    assert_rows(
        run("peak_flights_under_way", rows),
        [
            ("XA", day(1), 2, make_timestamp(1, 23, 30)),
            ("XA", day(2), 1, make_timestamp(2, 9)),
        ],
    )


def test_destination_only_airport_is_not_flagged_as_typo(run):
    rows = [
        make_flight("ZID", "ZII", origincityname="Zid, QR"),
        make_flight("ZID", "QQA"),
    ]
    result_df = run(
        "suggest_airport_codes",
        rows,
        search_requests=[search(1, dest="zii"), search(2, origin="qqb")],
    )
    assert_rows(result_df, [("QQB", 1, "QQA", "typo")])


def test_served_routes_and_connections_exclude_cancelled_flights(run):
    cancelled = [
        make_flight(*route, cancelled=1)
        for route in [("AAA", "BAD"), ("BAD", "ZZZ"), ("AAA", "ZZZ")] * 5
    ]
    operated = [make_flight("AAA", "HUB")] * 3 + [make_flight("HUB", "ZZZ")] * 2
    searched_routes = [
        ("aaa", "zzz"),
        ("AAA", "ZZZ"),
        ("bad", "zzz"),
        ("zzz", "aaa"),
        ("aaa", "hub"),
        ("aaa", "new"),
    ]
    requests = [
        search(n, origin=origin, dest=dest)
        for n, (origin, dest) in enumerate(searched_routes)
    ]
    assert_rows(
        run("unserved_route_demand", cancelled + operated, search_requests=requests),
        [
            ("AAA", "ZZZ", 2, "HUB", 2),
            ("BAD", "ZZZ", 1, None, None),
            ("ZZZ", "AAA", 1, None, None),
        ],
    )


def test_weather_event_extends_only_to_nearby_airports_on_consecutive_days(run):
    airports = [airport("AAA", 0, 0), airport("BBB", 0, 3), airport("CCC", 0, 7)]
    delayed = [
        make_flight(code, on=day_of_year, weatherdelay=9)
        for code, day_of_year in [("AAA", 1), ("CCC", 2), ("BBB", 4)] * 2
    ]
    cancelled = [make_flight("BBB", on=2, cancelled=1, cancellationcode="B")] * 2
    below_threshold = [make_flight("BBB", on=3, weatherdelay=9)] * 2 + [
        make_flight("BBB", on=3)
    ] * 9
    assert_rows(
        run("weather_events", delayed + cancelled + below_threshold, airports=airports),
        [
            ("2013-01-01 AAA", day(1), day(2), 2, 4, 2),
            ("2013-01-02 CCC", day(2), day(2), 1, 2, 0),
            ("2013-01-04 BBB", day(4), day(4), 1, 2, 0),
        ],
    )


def test_rotation_breaks_detect_time_overlap_and_airport_mismatch(run):
    legs = [
        ("AAA", "BBB", 800),
        ("BBB", "CCC", 900),
        ("CCC", "DDD", 959),
        ("EEE", "AAA", 1200),
    ]
    assert_rows(
        run(
            "rotation_breaks",
            [make_leg("T", origin, dest, 1, hhmm) for origin, dest, hhmm in legs],
        ),
        [
            ("T", make_timestamp(1, 9, 59), "overlap", "CCC", "CCC", -1),
            ("T", make_timestamp(1, 12), "elsewhere", "DDD", "EEE", 61),
        ],
    )


def test_turnaround_uses_deduplicated_previous_leg_across_months(run):
    duplicate_legs = [
        make_leg("N1", "AAA", "BBB", 1, 1000, arrdelay=delay)
        for delay in (None, 9, 5, 5)
    ]
    flights = [
        *duplicate_legs,
        make_leg("N1", "BBB", "CCC", 101, 1000),
        make_leg("N1", "CCC", "AAA", 301, 1000),
    ]
    expected = [
        ("N1", make_timestamp(101, 10), "BBB", 5, 0, 143_940, 143_935),
        ("N1", make_timestamp(301, 10), "CCC", 0, 0, 287_940, 287_940),
    ]
    assert_rows(run("aircraft_turnarounds", flights), expected)


def test_flight_number_search_matches_only_canonical_decimal_strings(run):
    match_counts = {"12": 2, "-3": 1, "0": 1} | dict.fromkeys(
        ["012", "+12", " 12", "12.0", "-0", " ", str(-(2**63))], 0
    )
    requests = [
        search(n, flight_num=text) for n, text in enumerate([*match_counts, ""])
    ]
    flights = [make_flight(number=number) for number in (12, 12, -3, 0, None)]
    expected = [(n, 1, count) for n, count in enumerate(match_counts.values())] + [
        (len(match_counts), 0, 5)
    ]
    assert_rows(run("search_match_counts", flights, search_requests=requests), expected)


def test_correction_bias_compares_flights_reclassified_as_on_time_and_late(run):
    delay_changes = [(15, 14), (30, 0), (20, 10), (14, 15), (40, 20)]
    flights = [
        make_flight(number=n, arrdelay=old) for n, (old, _) in enumerate(delay_changes)
    ]
    corrections = [
        make_correction(n, make_timestamp(3), number=n, arrdelay=new)
        for n, (_, new) in enumerate(delay_changes)
    ]
    stale_correction = make_correction(9, make_timestamp(2), number=0, arrdelay=500)
    assert_rows(
        run(
            "correction_bias",
            flights,
            flight_corrections=[*corrections, stale_correction],
        ),
        [("XA", 5, -12.0, 3, 1, 1.0)],
    )


def test_restatement_takes_effect_in_month_after_receipt(run):
    flights = [
        make_flight(arrdelay=10),
        make_flight(arrdelay=20),
        make_flight(number=2, cancelled=1),
    ]
    late_stale_correction = make_correction(3, make_timestamp(5), arrdelay=99) | {
        "received_at": make_timestamp(70)
    }
    corrections = [
        make_correction(1, make_timestamp(31, 23, 59), arrdelay=4),
        make_correction(2, make_timestamp(32), "delete", number=2),
        late_stale_correction,
    ]
    result_df = run("kpi_restatements", flights, flight_corrections=corrections).filter(
        "as_of <= '2013-04-01'"
    )
    assert_rows(
        result_df,
        [(FEBRUARY, 1, 2, 1, 4.0), (MARCH, 2, 1, 0, 4.0), (APRIL, 2, 1, 0, 4.0)],
    )


def test_search_preview_is_limited_to_100_rows_with_nulls_last(run):
    rows = [make_flight(number=12, depdelay=n) for n in [*range(99), 98, None]]
    rows += [make_flight("CCC", on=None), make_flight("CCC", on=9)]
    requests = [
        search(1, flight_num="12"),
        search(2, origin="ccc"),
        search(3, flight_num="012"),
        search(4),
    ]
    result_df = run("search_previews", rows, search_requests=requests)
    result_df = result_df.select("request_id", "row_no", "flightdate", "depdelay")
    expected_truncated = [
        (request_id, n + 1, day(1), min(n, 98))
        for request_id in (1, 4)
        for n in range(100)
    ]
    assert_rows(
        result_df, [*expected_truncated, (2, 1, day(9), None), (2, 2, None, None)]
    )


def test_search_with_no_matches_is_relaxed_one_criterion_at_a_time(run):
    requests = [
        search(1, origin="aaa", dest="ddd", airline=""),
        search(2, origin="aaa"),
        search(3, origin=" AAA"),
    ]
    result_df = run(
        "relax_empty_searches",
        [make_flight(), make_flight(), make_flight("CCC", "DDD")],
        search_requests=requests,
    )
    assert_rows(result_df, [(1, "origin", 1), (1, "dest", 2), (3, "origin", 3)])


def test_delay_chain_ends_at_airport_mismatch_or_day_boundary(run):
    legs = [
        ("AAA", "BBB", 1, 800, 0),
        ("BBB", "CCC", 1, 1000, 30),
        ("CCC", "DDD", 1, 1200, 20),
    ]
    legs += [("EEE", "FFF", 1, 2300, 10), ("FFF", "AAA", 2, 100, 5)]
    rows = [
        make_leg("T", *leg, arrdelay=40, lateaircraftdelay=propagated_delay)
        for *leg, propagated_delay in legs
    ]
    assert_rows(
        run("knock_on_delay_chains", rows),
        [("T", make_timestamp(1, 8), "AAA", 40, 2, 50)],
    )


def test_padding_is_measured_from_the_routes_tenth_percentile(run):
    rows = [make_flight(depdelay=5, arrdelay=minutes - 55) for minutes in range(53, 63)]
    rows += [
        make_flight(airline="XB", crselapsedtime=50, depdelay=0, arrdelay=2),
        make_flight(depdelay=60, arrdelay=0),
    ]
    expected = [
        ("AAA", "BBB", "XA", 10, 53, 7.0, 0.2),
        ("AAA", "BBB", "XB", 1, 53, -3.0, 1.0),
    ]
    assert_rows(run("schedule_padding", rows), expected)


def test_percentiles_use_nearest_rank_without_interpolation(run):
    rows = [make_flight(arrdelay=n) for n in range(1, 102)] + [
        make_flight(None, arrdelay=n) for n in (-3.9, 8, None)
    ]
    expected = [("AAA", "BBB", 101, 51, 91, 100, 101), (None, "BBB", 2, -3, 8, 8, 8)]
    assert_rows(run("route_delay_percentiles", rows), expected)


def test_disrupted_day_requires_rate_strictly_above_twice_four_week_baseline(run):
    def make_airport_flights(code, baseline_day, on_time_count):
        baseline = [
            make_flight(code, on=baseline_day, arrdelay=15 * (n < 5)) for n in range(20)
        ]
        return (
            baseline
            + [make_flight(code, on=30, cancelled=1)] * 3
            + [make_flight(code, on=30, arrdelay=14)] * on_time_count
        )

    rows = (
        make_airport_flights("YES", 2, on_time_count=2)
        + make_airport_flights("TIE", 2, on_time_count=3)
        + make_airport_flights("OLD", 1, on_time_count=2)
    )
    assert_rows(run("disrupted_airport_days", rows), [("YES", day(30), 5, 3, 20, 0.25)])


def test_alternate_airports_are_within_100_miles_and_have_departures(run):
    airports = [
        airport("AAA", 0, 179.5),
        airport("BBB", 0, -179.5),
        airport("CCC", 0, 178),
        airport("NIL", 0, 179.6),
    ]
    rows = [
        make_flight("AAA", "ZZZ", depdelay=4),
        make_flight("AAA", None),
        make_flight("BBB", "ZZZ"),
        make_flight("BBB", None),
    ]
    rows.append(make_flight("CCC"))
    miles_per_degree = 3958.8 * math.pi / 180
    expected = [
        ("AAA", "BBB", miles_per_degree, 1, 4.0, None),
        ("BBB", "AAA", miles_per_degree, 1, None, 4.0),
    ]
    assert_rows(run("alternate_airports", rows, airports=airports), expected)


def test_kpi_trend_uses_seven_day_window_and_resets_running_total_each_year(run):
    rows = [
        make_flight(on=0, cancelled=1, arrdelay=30),
        *[make_flight(on=6, arrdelay=0)] * 2,
        make_flight(on=7, cancelled=1),
    ]
    expected = [
        (day(0), 1, 1, 30.0, 1, 30.0, 1),
        (day(6), 2, 0, 0.0, 3, 10.0, 0),
        (day(7), 1, 1, None, 3, 0.0, 1),
    ]
    assert_rows(run("daily_kpi_trend", rows), [("XA", *row) for row in expected])


def test_subtotals_distinguish_null_origin_from_all_origins(run):
    result_df = run(
        "kpi_subtotals",
        [make_flight(arrdelay=6), make_flight(None, cancelled=1, arrdelay=2)],
    )
    groups = [(0, JANUARY, "XA"), (2, JANUARY, None), (4, None, "XA"), (6, None, None)]
    origin_metrics = [(0, "AAA", 1, 0, 6.0), (0, None, 1, 1, 2.0), (1, None, 2, 1, 4.0)]
    assert_rows(
        result_df,
        [
            (grouping_id + origin_bit, *group, *rest)
            for grouping_id, *group in groups
            for origin_bit, *rest in origin_metrics
        ],
    )


def test_route_can_be_dropped_and_relaunched(run):
    rows = [
        make_flight(on=31),
        make_flight(on=31),
        make_flight(on=60, cancelled=1),
        make_flight(on=365),
    ]
    expected = [
        (FEBRUARY, "drop", 2),
        (MARCH, "launch", 1),
        (APRIL, "drop", 1),
        (day(335), "launch", 1),
    ]
    assert_rows(
        run("route_launches_and_drops", rows),
        [("XA", "AAA", "BBB", *row) for row in expected],
    )


def test_lookup_coverage_assigns_first_matching_status_to_each_code(run):
    airports = [
        airport("AAA", 90, -180),
        airport("BAD", 91, 0),
        *[airport("TWO", None, 0), airport("NIL", 0, 0)] * 2,
    ]
    assert_rows(
        run(
            "lookup_coverage",
            [
                make_flight("AAA", " aaa"),
                make_flight("BAD", "TWO"),
                make_flight("", None),
            ],
            airports=airports,
        ),
        [
            ("AAA", 1, 0, 1, "ok", None),
            (" aaa", 0, 1, 0, "missing", "AAA"),
            ("", 1, 0, 0, "missing", None),
            ("BAD", 1, 0, 1, "no_position", None),
            ("TWO", 0, 1, 2, "repeated", None),
            ("NIL", 0, 0, 2, "unused", None),
        ],
    )


def test_each_data_quality_rule_flags_one_invalid_row(run):
    invalid_cases = [
        {"number": None},
        {"dest": "bbb"},
        {"dest": "AAA"},
        {"on": 0},
        {"cancelled": 2},
        {"cancelled": 1.5},
    ]
    invalid_cases += [
        {"arrdelay": None},
        {"arrdelay": 15, "nasdelay": 14},
        {"distance": 0.9},
    ]
    valid_cases = [
        {"arrdelay": 15, "nasdelay": 15},
        {"cancelled": 0.9, "on": 365},
        {"arrdelay": None, "diverted": 1},
    ]
    result_df = run(
        "flight_quality_report",
        [
            make_flight(**{"arrdelay": 14} | overrides)
            for overrides in invalid_cases + valid_cases
        ],
    )
    assert_rows(result_df.drop("rule_name"), [("XA", 1, 12)] * 9)


def test_corrected_kpis_drop_airline_when_its_last_flight_is_deleted(run):
    flights = [
        make_flight(arrdelay=10),
        make_flight(arrdelay=50),
        make_flight(number=2, arrdelay=8),
    ]
    flights += [make_flight(airline="XB"), make_flight(airline=None)]
    corrections = [
        make_correction(1, make_timestamp(2), arrdelay=90),
        make_correction(2, make_timestamp(2), arrdelay=2, cancelled=1),
    ]
    corrections += [
        make_correction(4, make_timestamp(3), "delete", airline="XB"),
        make_correction(5, make_timestamp(2), airline="XB"),
    ]
    result_df = run("stream_corrected_kpis", flights, flight_corrections=corrections)
    assert_rows(result_df, [("XA", 2, 1, 5.0), (None, 1, 0, None)])


def test_correction_is_late_only_when_lag_exceeds_one_day(run):
    microsecond = datetime.timedelta(microseconds=1)
    valid = [
        make_correction(n, make_timestamp(1)) | {"received_at": received_at}
        for n, received_at in enumerate(
            [
                make_timestamp(2),
                make_timestamp(2) + microsecond,
                make_timestamp(1) - microsecond,
            ]
        )
    ]
    invalid = [
        make_correction(3, None, "x", dest=None),
        make_correction(4, None, "x"),
        make_correction(5, make_timestamp(1), "UPSERT"),
    ]
    assert_rows(
        run("stream_correction_intake", flight_corrections=valid * 2 + invalid),
        [(0, "accepted", 86400), (1, "late", 86400), (2, "accepted", -1)]
        + [(3, "bad_key", None), (4, "no_time", None), (5, "bad_kind", 0)],
    )


def test_aircraft_status_uses_latest_leg_values_including_nulls(run):
    rows = [
        make_leg("T", "AAA", "ZZZ", 1, 900, airtime=40),
        make_leg("T", "AAA", "BBB", 2, 900, airtime=5),
    ]
    rows += [
        make_leg("T", "AAA", "CCC", 2, 900, arrdelay=None),
        make_leg("T", "AAA", "DDD", 3, 900, cancelled=1),
    ]
    assert_rows(
        run("stream_aircraft_status", rows),
        [("T", 3, 45, make_timestamp(2, 9), "CCC", None)],
    )


def test_only_flight_number_searches_trigger_notifications(run):
    rows = [
        make_flight(arrdelay=14),
        make_flight(arrdelay=15),
        make_flight(arrdelay=15),
        make_flight(on=2, arrdelay=20, cancelled=1),
    ]
    requests = [
        search(1, flight_num="1"),
        search(2, flight_num="1", date=day(2)),
        search(3, origin="aaa"),
    ]
    result_df = run("stream_watched_flights", rows, search_requests=requests).select(
        "request_id", "arrdelay", "notice"
    )
    assert_rows(
        result_df,
        [(1, 15, "late"), (1, 15, "late"), (1, 20, "cancelled"), (2, 20, "cancelled")],
    )


def test_departure_map_emits_one_row_per_duplicate_airport_entry(run):
    rows = [
        make_flight(),
        make_flight(cancelled=1),
        make_flight(on=None),
        make_flight("CCC"),
        make_flight(None),
    ]
    airports = [airport("AAA", 1, 2), airport("AAA", None, 3), airport(None, 0, 0)]
    expected = [(day(1), "AAA", 1.0, 2.0, 2, 1), (day(1), "AAA", None, 3.0, 2, 1)]
    assert_rows(run("stream_daily_departure_map", rows, airports=airports), expected)


def test_streaming_route_ranking_requires_more_than_100_flights(run):
    rows = [
        make_flight(code, arrdelay=delay)
        for code, delay in [("NIL", None), (None, 5), ("ZZZ", 5)]
    ] * 101
    expected = [
        (1, "ZZZ", "BBB", 5.0, 101),
        (2, None, "BBB", 5.0, 101),
        (3, "NIL", "BBB", None, 101),
    ]
    assert_rows(
        run("stream_top_delayed_routes", rows + [make_flight(arrdelay=99)] * 100),
        expected,
    )


SAMPLE_FLIGHTS = [
    make_flight(depdelay=15, arrdelay=14.9),
    make_flight(on=32, depdelay=-5, arrdelay=30, diverted=1, cancellationcode="A"),
    make_flight(on=32, airline="XB", arrdelay=-1, crsdeptime=1259),
    make_flight("BBB", "AAA", on=91, airline="XB", cancelled=1, cancellationcode="b"),
]
EXPECTED_AGGREGATES = {
    "route_stats": [
        ("AAA", "BBB", 3, 0, 5.0, 43 / 3),
        ("BBB", "AAA", 1, 1, None, None),
    ],
    "airline_scorecard": [
        ("XA", 2, 0, 1, 5.0, 22.0, 0.5, 1),
        ("XB", 2, 1, 0, None, -1.0, 0.5, 1),
    ],
    "route_competition": [
        ("AAA", "BBB", "XA", 2, 2 / 3, 5 / 9, 22.0, -1.0),
        ("AAA", "BBB", "XB", 1, 1 / 3, 5 / 9, -1.0, 22.0),
        ("BBB", "AAA", "XB", 1, 1.0, 1.0, None, None),
    ],
    "route_monthly_change": [
        ("AAA", "BBB", JANUARY, 1, 14.0, 0, None, None),
        ("AAA", "BBB", FEBRUARY, 2, 14.5, 1, 14.0, 0.5),
        ("BBB", "AAA", APRIL, 1, None, 0, None, None),
    ],
    "airport_traffic": [
        ("AAA", 3, 1, 1, 2, 5.0, None),
        ("BBB", 1, 3, 1, 1, None, 43 / 3),
    ],
    "cancellation_reasons": [
        ("AAA", JANUARY, 1, 0, 0.0, 0, 0, 0, 0, 0),
        ("AAA", FEBRUARY, 2, 0, 0.0, 0, 0, 0, 0, 0),
        ("BBB", APRIL, 1, 1, 1.0, 0, 0, 0, 0, 1),
    ],
    "hourly_delay_profile": [
        ("AAA", 2, 12, 1, 15.0, 1.0),
        ("AAA", 5, 12, 2, -5.0, 0.0),
        ("BBB", 1, 12, 1, None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_AGGREGATES)
def test_aggregates_on_sample_flights(run, name):
    assert_rows(run(name, SAMPLE_FLIGHTS), EXPECTED_AGGREGATES[name])


def test_pattern_requires_higher_late_rate_than_each_subpattern(run):
    def make_flights(airline, origin, late_count, count=101):
        return [
            make_flight(origin, airline=airline, arrdelay=15 * (n < late_count))
            for n in range(count)
        ]

    rows = (
        make_flights("XA", "AAA", 101)
        + make_flights("XA", "CCC", 0)
        + make_flights("XB", "AAA", 0)
        + make_flights("XC", "DDD", 100, 100)
    )
    assert_rows(
        run("late_flight_patterns", rows),
        [("XA", "AAA", None, None, None, None, 101, 101, 403 / 201)],
    )


def test_orphan_correction_links_to_fuzzy_match_with_closest_delay(run):
    flights = [
        make_flight(on=4, arrdelay=13),
        make_flight(on=4, arrdelay=50),
        make_flight(on=7, arrdelay=10),
        make_flight(on=None),
    ]
    flights += [
        make_flight(on=5, airline=None, arrdelay=7),
        make_flight("CCC", "DDD", on=5, arrdelay=10),
    ]
    corrections = [
        make_correction(1, make_timestamp(9), "delete", on=5, arrdelay=10),
        make_correction(2, make_timestamp(9), on=4),
    ]
    corrections += [
        make_correction(3, make_timestamp(9), on=20, number=9),
        make_correction(4, None, on=5),
    ]
    assert_rows(
        run("link_orphan_corrections", flights, flight_corrections=corrections * 2),
        [(1, 3, day(4), "XA", 1, "AAA", "BBB", "flightdate", 3), (3, 0, *[None] * 7)],
    )


def test_repairs_are_applied_sequentially(run):
    rows = [
        make_flight(" aaa", airline="xb", number=1, tail_number="T", distance=500.9),
        make_flight(number=2, distance=510),
    ]
    rows += [
        make_flight(airline=" ", number=3, tail_number="T", distance=511),
        make_flight("é", airline=None, number=4),
    ]
    assert_rows(
        run("repair_flights", rows).drop("flightdate", "tail_number"),
        [(1, "origin", " aaa", "AAA"), (1, "reporting_airline", "xb", "XB")]
        + [(3, "reporting_airline", " ", "XB"), (3, "distance", "511", "500")],
    )
