"""Tests for the dashboard panels, using eight synthetic flights with hand-computed expected values."""

import itertools

import pytest

from gateclock.errors import MissingInputError
from gateclock.jobs.dashboard import dashboard_report, dashboard_session
from gateclock.operators.cleaning import cast_measures
from gateclock.operators.headline import delay_causes, kpi_summary
from gateclock.operators.maps import departure_map
from gateclock.operators.routes import top_delayed_routes
from gateclock.operators.search import count_matches, search_flights
from gateclock.operators.search_log import search_match_counts
from tests.builders import day, make_flight, flights, write_files
from tests.compare import assert_rows, collect_tuples

HEADER = (
    "FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,Origin,Dest,DepDelay,ArrDelay,Cancelled,"
    "CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay"
)
RECORDS = [
    "2013-01-01,XA,1125,AAA,BBB,25.00,30.00,0.00,20.00,0.00,10.00,0.00,0.00",
    "2013-01-01,XA,0012,AAA,BBB,-2.00,-3.90,0.00,,,,,",
    "2013-01-01,XB,1125,AAA,CCC,,,1.00,,,,,",
    "2013-01-02,XA,1125,BBB,AAA,55.00,60.00,0.00,0.00,15.00,0.00,0.00,45.00",
    "2013-01-02,XB,7,CCC,AAA,5.00,,0.00,,,,,",
    "2013-12-31,XB,8,ZZZ,CCC,0.00,3.00,0.00,,,,,",
    "2013-12-31,XB,9,,CCC,0.00,0.00,,,,,,",
    "2013-01-01,XA,10,aaa,BBB,1.00,6.00,0.00,,,,,",
]
LOOKUP = [
    "IATA_CODE,LATITUDE,LONGITUDE",
    "AAA,40.5,-73.5",
    "BBB,34,-118.5",
    "BBB,34,-118.5",
    "DDD,47.5,-122.5",
    ",1,1",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    files = {
        "1.csv": [HEADER, *RECORDS[:3]],
        "2.csv": [HEADER, *RECORDS[3:]],
        "lookup": LOOKUP,
        "bad": ["code,x,y"],
    }
    return write_files(tmp_path_factory.mktemp("delivery"), files)


def test_top_routes_require_over_100_flights_and_sort_by_delay_descending(spark):
    delays = {
        ("AAA", "BBB"): [999] * 100,
        ("EEE", "CCC"): [None] * 101,
        ("CCC", None): [10] * 101,
        ("CCC", "DDD"): [10] * 101,
        ("DDD", "CCC"): [-5] * 101,
        ("BBB", "AAA"): [50] + [None] * 100,
    }
    rows = [
        make_flight(*route, arrdelay=delay)
        for route, values in delays.items()
        for delay in values
    ]
    assert collect_tuples(top_delayed_routes(flights(spark, rows))) == [
        ("BBB", "AAA", 50.0, 101),
        ("CCC", "DDD", 10.0, 101),
        ("CCC", None, 10.0, 101),
        ("DDD", "CCC", -5.0, 101),
        ("EEE", "CCC", None, 101),
    ]


@pytest.mark.parametrize(
    ("lookup", "points"), [("lookup", [("map", 3)]), ("absent", []), ("bad", [])]
)
def test_report_omits_only_map_when_lookup_is_missing_or_invalid(
    spark, folder, caplog, lookup, points
):
    report_df = dashboard_report(spark, folder, f"{folder}/{lookup}", day=day(1))
    assert_rows(
        report_df.groupBy("panel").count(),
        [("kpi", 3), ("cause", 5), ("search", 1), *points],
    )
    assert ("The map is left out" in caplog.text) == (not points)


def test_session_serves_panels_and_searches_without_rereading_csv_files(spark, folder):
    session = dashboard_session(
        spark, folder, f"{folder}/lookup", [{}, {"flight_number": "none"}]
    )
    assert not any(path.endswith(".csv") for df in session for path in df.inputFiles())
    assert_rows(
        session.panels.groupBy("panel").count(), [("kpi", 3), ("cause", 5), ("map", 3)]
    )
    assert_rows(
        session.search_rows.groupBy("search_no").count(), [(1, len(RECORDS)), (2, 1)]
    )
    assert_rows(dashboard_session(spark, folder, None, []).search_rows, [])


def test_report_handles_string_coordinates_in_lookup(spark, folder):
    lookup_df = spark.createDataFrame(
        [("AAA", "40.5", "NA")], ["IATA_CODE", "LATITUDE", "LONGITUDE"]
    )
    points_df = dashboard_report(spark, folder, lookup_df).filter("panel = 'map'")
    assert_rows(
        points_df.select("origin", "latitude", "longitude"), [("AAA", 40.5, None)]
    )


def test_report_raises_when_input_folder_is_missing(spark, folder):
    with pytest.raises(MissingInputError):
        dashboard_report(spark, f"{folder}/nowhere", None)
