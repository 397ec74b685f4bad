"""Tests comparing approximations, confidence intervals and samples with exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gateclock.functions.clock import flight_month
from gateclock.operators.correlation import airport_delay_correlation
from gateclock.operators.distributions import route_delay_intervals
from gateclock.operators.estimates import (
    approx_active_aircraft,
    approx_delay_percentiles,
)
from gateclock.operators.sampling import (
    with_duplicate_index,
    stratified_flight_sample,
    stratified_sample,
)
from gateclock.operators.search import select_search_columns
from gateclock.sources import tables
from tests.awkward import generate_edge_case_tables
from tests.builders import day, make_flight, flights
from tests.compare import assert_rows, collect_tuples


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark):
    rng = np.random.default_rng(1)
    delays = {
        ("AAA", 1): rng.exponential(900, 30_000),
        (None, 32): rng.normal(0, 9, 50),
        ("BBB", None): np.array([7]),
    }
    rows = [
        make_flight(origin, on=day_num, arrdelay=delay)
        for (origin, day_num), values in delays.items()
        for delay in values
    ]
    actual = approx_delay_percentiles(
        flights(spark, [*rows, make_flight("CCC", arrdelay=float("nan"))])
    ).collect()
    assert {(row.origin, row.flight_month) for row in actual} == {
        ("AAA", day(1)),
        (None, day(32)),
        ("BBB", None),
    }
    for row in actual:
        values = np.sort(
            np.trunc(
                next(
                    values
                    for (origin, _), values in delays.items()
                    if origin == row.origin
                )
            )
        )
        assert row.num_values == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.002 * len(values) + 1
            )


def test_overall_aircraft_count_deduplicates_across_months(spark):
    fleets = {1: range(9000), 40: range(6000, 12_000), 70: [1, 1, 2]}
    rows = [
        make_flight(on=day_num, tail_number=f"T{number}")
        for day_num, fleet in fleets.items()
        for number in fleet
    ]
    ignored_rows = [
        make_flight(tail_number=""),
        make_flight(),
        make_flight(None, tail_number="T"),
        make_flight(on=None, tail_number="T"),
    ]
    actual = {
        row.flight_month: row[2:]
        for row in approx_active_aircraft(flights(spark, rows + ignored_rows)).collect()
    }
    expected = {
        day(1): (9000, 9000),
        day(32): (6000, 6000),
        day(60): (3, 2),
        None: (15_003, 12_000),
    }
    assert actual == {
        month: (num_flights, pytest.approx(num_aircraft, rel=0.04))
        for month, (num_flights, num_aircraft) in expected.items()
    }


def test_confidence_intervals_match_simulated_bootstrap(spark):
    rng = np.random.default_rng(2)
    delays = {
        "normal": rng.normal(5, 20, 400).astype(int),
        "long_tail": rng.lognormal(2, 1.5, 150).astype(int),
        "one_outlier": np.append(rng.integers(-9, 9, 120), 2_000_000_000),
        "fewest_values": -rng.exponential(30, 30).astype(int),
        None: np.full(101, 7),
    }
    rows = [
        make_flight(origin, arrdelay=float(delay))
        for origin, values in delays.items()
        for delay in values
    ]
    rows += [make_flight("fewest_values")] * 71 + [
        make_flight("quiet", arrdelay=1)
    ] * 100
    rows += [make_flight("untimed", arrdelay=1)] * 29 + [make_flight("untimed")] * 99
    actual = route_delay_intervals(flights(spark, rows)).collect()
    assert {row.origin for row in actual} == set(delays)
    for row in actual:
        values = delays[row.origin]
        expected_ci = np.percentile(
            rng.choice(values, (20_000, len(values))).mean(axis=1), [2.5, 97.5]
        )
        standard_error = values.std(ddof=1) / math.sqrt(len(values))
        assert (row.num_values, row.avg_arr_delay) == (
            len(values),
            pytest.approx(values.mean()),
        )
        tolerance = standard_error * (0.5 if row.origin == "one_outlier" else 0.2)
        assert [row.ci_low, row.ci_high] == pytest.approx(expected_ci, abs=tolerance)
    assert set(
        route_delay_intervals(flights(spark, rows[::-1]).repartition(3)).collect()
    ) == set(actual)


def test_correlations_are_independent_of_tile_size(spark):
    rng = np.random.default_rng(3)
    delays = np.where(
        rng.random((12, 45)) < 0.8, rng.integers(-20, 90, (12, 45)), np.nan
    )
    delays[0] = 7
    delays[1] = np.where(np.isnan(delays[2]), 50, 3)
    rows = [
        make_flight(f"A{a:02d}", on=day_index + 1, depdelay=delay)
        for (a, day_index), delay in np.ndenumerate(delays)
    ]
    expected = []
    for a, b in zip(*np.triu_indices(len(delays), 1)):
        x, y = delays[[a, b]][:, ~np.isnan(delays[a] + delays[b])]
        if len(x) >= 30:
            correlation = (
                float(np.corrcoef(x, y)[0, 1]) if np.ptp(x) and np.ptp(y) else None
            )
            expected.append((f"A{a:02d}", f"A{b:02d}", len(x), correlation))
    for tile_size in (1, 5, 48):
        assert_rows(
            airport_delay_correlation(flights(spark, rows), tile_size=tile_size),
            expected,
        )


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_sample_has_exact_stratum_sizes_and_is_subset_of_input(
    spark, sample_dir, source
):
    flights_df = (
        tables.flights(spark, sample_dir)
        if source == "sample"
        else flights(spark, generate_edge_case_tables()["flights"])
    )
    sample_df = stratified_flight_sample(flights_df)
    stratum_cols = ["reporting_airline", flight_month()]
    stratum_sizes = collect_tuples(flights_df.groupBy(*stratum_cols).count())
    assert_rows(
        sample_df.groupBy(*stratum_cols, "sample_weight").count(),
        [
            (airline, month, n / math.ceil(n / 100), math.ceil(n / 100))
            for airline, month, n in stratum_sizes
        ],
    )
    sampled_rows = collect_tuples(sample_df)
    assert Counter(row[:-1] for row in sampled_rows) <= Counter(
        collect_tuples(select_search_columns(flights_df))
    )
    assert_rows(stratified_flight_sample(flights_df.repartition(7)), sampled_rows)

    is_late = col("arrdelay") >= 15
    estimate = (
        sample_df.filter(is_late).agg(F.sum("sample_weight")).first()[0]
        / flights_df.count()
    )
    assert estimate == pytest.approx(
        flights_df.filter(is_late).count() / flights_df.count(),
        abs=1.5 / math.sqrt(len(sampled_rows)),
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    df = spark.range(20_000).selectExpr("id DIV 10 AS group", "least(id % 10, 4) AS x")
    sample_counts = Counter(
        row.x for row in stratified_sample(df, ["group"], one_in=5).collect()
    )
    assert sample_counts.total() == 4000
    assert [sample_counts[x] for x in range(5)] == pytest.approx(
        [400, 400, 400, 400, 2400], abs=80
    )


def test_sampling_materializes_only_candidates_and_is_independent_of_margin(spark):
    df = spark.range(40_000).selectExpr("id % 8 AS group", "id")
    sample_df = stratified_sample(df, ["group"], one_in=100)
    assert spark.read.parquet(*sample_df.inputFiles()).count() < 2000
    assert_rows(
        stratified_sample(df, ["group"], one_in=100, margin=0),
        collect_tuples(sample_df),
    )


def test_duplicate_index_is_contiguous_across_chunks(spark):
    value_counts = {"a": 1, "b": 10, "c": 11, None: 35}
    df = spark.createDataFrame(
        [(x,) for x, n in value_counts.items() for _ in range(n)], "x string"
    )
    assert_rows(
        with_duplicate_index(df, chunk=10),
        [(x, index) for x, n in value_counts.items() for index in range(n)],
    )
