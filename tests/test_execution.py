"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from gateclock.operators.passengers import rebooking_waits
from gateclock.operators.quality import with_version_counts
from gateclock.operators.search_log import search_match_counts, search_previews
from gateclock.plans.catalog import all_plans
from gateclock.sources import tables
from tests.builders import day, make_flight, make_dataframe
from tests.compare import physical_plan


@pytest.fixture
def explain(spark, sample_dir):
    return lambda name: physical_plan(all_plans()[name].run(spark, sample_dir))


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("kpi_summary", "arrdelay:double,cancelled:double"),
        ("top_delayed_routes", "origin:string,dest:string,arrdelay:double"),
        ("count_by_origin", "origin:string"),
    ],
)
def test_dashboard_metrics_use_one_column_pruned_scan_and_one_shuffle(
    explain, name, columns
):
    plan = explain(name)
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        1,
    )
    assert f"ReadSchema: struct<{columns}>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "kpi_subtotals",
        "measure_profile",
        "flight_quality_report",
        "airport_traffic",
        "schedule_padding",
        "route_delay_intervals",
        "airport_congestion",
        "peak_flights_under_way",
        "knock_on_delay_chains",
    ],
)
def test_flights_are_scanned_once_without_joins(explain, name):
    plan = explain(name)
    assert count_plan_nodes(plan, "Scan parquet") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    ("name", "conditions"),
    [
        ("search_flights", ["EqualTo(flightdate,2013-01-01)"]),
        (
            "export_search_matches",
            ["EqualTo(origin,QHB)", "EqualTo(flight_number_reporting_airline,1125)"],
        ),
        ("list_cancelled_flights", ["GreaterThanOrEqual(cancelled,1.0)"]),
    ],
)
def test_filters_are_pushed_down_to_scan(explain, name, conditions):
    pushed_filters = re.search(r"PushedFilters: .*", explain(name))[0]
    assert all(condition in pushed_filters for condition in conditions)


@pytest.mark.parametrize(
    "name", ["top_delayed_routes", "search_flights", "popular_searches"]
)
def test_top_n_queries_avoid_global_sort(explain, name):
    plan = explain(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["worst_routes_per_airline", "aircraft_turnarounds"])
def test_window_group_limits_apply_before_shuffle(explain, name):
    assert re.search(r"row_number\(\), \d+, Partial", explain(name))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    ["departure_map", "route_map_arcs", "search_match_counts", "rebooking_waits"],
)
def test_joins_do_not_force_broadcast(explain, name):
    assert "Broadcast" not in explain(name)


def test_aircraft_turnarounds_use_single_lag_window(explain):
    assert explain("aircraft_turnarounds").count("[lag(") == 1


def with_skewed_keys(df, hot_values):
    """Simulate key skew by setting a third of the rows to `hot_values`, then repartition."""
    is_hot = monotonically_increasing_id() % 3 == 0
    skewed_df = df.withColumn("is_hot", is_hot).withColumns(
        {
            name: when(col("is_hot"), value).otherwise(col(name))
            for name, value in hot_values.items()
        }
    )
    return skewed_df.drop("is_hot").repartition(8)


@pytest.mark.parametrize("name", ["rebooking", "versions", "searches"])
def test_joins_support_aqe_skew_optimization(spark, sample_dir, configure, name):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    flights_df = with_skewed_keys(
        tables.flights(spark, sample_dir), make_flight(cancelled=1)
    )
    empty_filters = dict.fromkeys(
        ["search_origin", "search_dest", "search_airline", "search_flight_num"], ""
    )
    requests_df = with_skewed_keys(
        tables.search_requests(spark, sample_dir),
        empty_filters | {"search_date": day(1)},
    )
    result_df = {
        "rebooking": lambda: rebooking_waits(
            flights_df.withColumn("flight_number_reporting_airline", F.hash("*"))
        ),
        "versions": lambda: with_version_counts(flights_df),
        "searches": lambda: search_match_counts(requests_df, flights_df),
    }[name]()
    result_df.collect()
    assert "skew=true" in physical_plan(result_df)


@pytest.mark.usefixtures("as_if_large")
def test_previews_for_hot_search_key_are_spread_across_partitions(spark):
    requests_df = make_dataframe(
        spark,
        "search_requests",
        [{"request_id": n, "search_date": day(1)} for n in range(400)],
    )
    previews_df = search_previews(
        requests_df,
        make_dataframe(spark, "flights", [make_flight(number=n) for n in range(150)]),
    )
    partition_counts_df = (
        previews_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    partition_sizes = [count for _, count in partition_counts_df.collect()]
    assert (
        sum(partition_sizes) == 40_000
        and len(partition_sizes) > 2
        and max(partition_sizes) < 20_000
    )
