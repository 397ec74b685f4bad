"""Check that linking legs takes one shuffle and that a skewed tail number does not overload a single task."""

import pytest
from pyspark.sql.functions import explode, lit, sequence

from gateclock.operators.rotations import aircraft_turnarounds, knock_on_delay_chains
from gateclock.operators.sequences import with_previous
from gateclock.plans.catalog import all_plans
from gateclock.sources import tables
from tests.builders import append_parquet_file, make_timestamp, make_flight, flights
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    physical_plan,
    rows_shuffled,
    count_file_scans,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_shuttle_legs(tail_number, days):
    """Build ten legs per day between two airports. Each day's second leg has a late-aircraft delay."""
    routes = [("AAA", "BBB"), ("BBB", "AAA")] * 5
    return [
        make_flight(
            *route,
            on=day_num,
            tail_number=tail_number,
            crsdeptime=200 * n,
            lateaircraftdelay=7 if n == 1 else None,
        )
        for day_num in days
        for n, route in enumerate(routes)
    ]


def make_leg_versions(spark, leg, count):
    """Build `count` versions of one leg, with arrival delays descending from `count` to 1."""
    return flights(spark, [leg]).withColumn(
        "arrdelay", explode(sequence(lit(count), lit(1)))
    )


def make_edge_case_legs():
    """Build duplicate, conflicting and incomplete leg records, with multi-month gaps between dates."""
    rows = [
        row
        for tail_number in ("T", "t", "", None)
        for row in make_shuttle_legs(tail_number, [-16_000, 1, 2, 100, None])
    ]
    overrides = [
        {"arrdelay": 3, "dest": None},
        {"origin": None},
        {"arrdelay": 3, "depdelay": 1, "lateaircraftdelay": 2},
        {"crsdeptime": 2400},
        {"cancelled": 1, "arrdelay": -9},
        {"cancelled": None, "crselapsedtime": None},
        {"lateaircraftdelay": 0, "dest": "AA"},
    ]
    return [
        *rows,
        *rows,
        *(row | overrides[n % len(overrides)] for n, row in enumerate(rows)),
        {},
    ]


def test_turnarounds_shuffle_each_leg_once(spark, written):
    turnarounds = aircraft_turnarounds(
        flights(spark, make_shuttle_legs("T", range(1, 101)))
    )
    assert sum(map(rows_shuffled, [*written, turnarounds])) < 1100
    assert turnarounds.count() == 999


def test_skewed_month_is_deduplicated_before_linking_legs(spark, written):
    adjacent_legs = [
        make_flight("BBB", "AAA", on=day_num, tail_number="T") for day_num in (1, 200)
    ]
    skewed_df = make_leg_versions(
        spark, make_flight(on=100, tail_number="T"), 50_000
    ).unionByName(flights(spark, adjacent_legs))
    turnarounds = aircraft_turnarounds(skewed_df)
    assert sum(map(rows_shuffled, [*written, turnarounds])) < 100
    assert_rows(
        turnarounds.select("dep_time", "inbound_arr_delay"),
        [(make_timestamp(100, 12), None), (make_timestamp(200, 12), 1)],
    )


def test_with_previous_does_not_link_rows_with_null_minute_or_group_key(spark):
    rows = [
        ("a", None, 1),
        ("a", 5, None),
        ("a", 5, 2),
        ("a", 10**6, 3),
        (None, 5, 4),
        (None, 10**6, 5),
    ]
    df = spark.createDataFrame(rows, "name string, minute long, value int")
    linked_df = with_previous(df, ["name"], "minute", ["value"])
    assert_rows(
        linked_df.selectExpr("value", "previous.value AS before"),
        [(2, None), (3, 2), (4, None), (5, None)],
    )


def test_delay_chains_use_one_scan_one_shuffle_and_two_sorts(spark, tmp_path, written):
    append_parquet_file(tmp_path, "flights", make_shuttle_legs("T", range(1, 101)))
    chains = knock_on_delay_chains(tables.flights(spark, str(tmp_path)))
    dfs = [*written, chains]
    plan_text = "".join(map(physical_plan, dfs))
    assert count_file_scans("flights.parquet", dfs) == 1 and "Join" not in plan_text
    assert sum(map(rows_shuffled, dfs)) <= 1100 and plan_text.count(") Sort\n") == 2
    assert_rows(
        chains,
        [
            ("T", make_timestamp(day_num), "AAA", None, 1, 7)
            for day_num in range(1, 101)
        ],
    )


def test_skewed_day_is_deduplicated_before_building_delay_chains(spark, written):
    versions = make_leg_versions(
        spark, make_flight(tail_number="T", crsdeptime=0), 50_000
    )
    chains = knock_on_delay_chains(
        versions.unionByName(flights(spark, make_shuttle_legs("T", [1, 2])))
    )
    assert sum(map(rows_shuffled, [*written, chains])) < 1100
    assert_rows(
        chains,
        [
            ("T", make_timestamp(1), "AAA", 1, 1, 7),
            ("T", make_timestamp(2), "AAA", None, 1, 7),
        ],
    )


def test_delay_chain_is_complete_regardless_of_daily_leg_count(spark):
    leg_counts = {1: 999, 2: 1000, 3: 1001, 4: 1440}
    rows = [
        make_flight(
            "AAA",
            "AAA",
            on=day_num,
            tail_number="T",
            crsdeptime=n // 60 * 100 + n % 60,
            lateaircraftdelay=2,
        )
        for day_num, count in leg_counts.items()
        for n in range(count)
    ]
    expected = [
        ("T", make_timestamp(day_num), "AAA", None, count - 1, 2 * (count - 1))
        for day_num, count in leg_counts.items()
    ]
    assert_rows(knock_on_delay_chains(flights(spark, rows)), expected)
    assert_rows(knock_on_delay_chains(flights(spark, [])), [])


def test_prefilter_false_positives_are_not_double_counted(spark, monkeypatch):
    monkeypatch.setattr("gateclock.operators.rotations.sieved", lambda df, *_: df)
    chains = knock_on_delay_chains(
        flights(spark, make_shuttle_legs("T", [1] * 150 + [2]))
    )
    assert_rows(
        chains,
        [("T", make_timestamp(day_num), "AAA", None, 1, 7) for day_num in (1, 2)],
    )


@pytest.mark.parametrize(
    "name", ["aircraft_turnarounds", "rotation_breaks", "knock_on_delay_chains"]
)
def test_rotation_plans_match_reference_sql_on_edge_case_legs(spark, tmp_path, name):
    for file_index in range(3):
        append_parquet_file(tmp_path, "flights", make_edge_case_legs()[file_index::3])
    plan = all_plans()[name]
    assert_matches_sql(plan.run(spark, str(tmp_path)), plan.sql, str(tmp_path))
