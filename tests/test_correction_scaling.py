"""Test that unaffected flights are not shuffled, even when the corrections are too large to broadcast."""

import pytest

from gateclock.jobs import corrections as jobs
from tests.builders import (
    make_timestamp,
    make_correction,
    make_flight,
    flights,
    make_dataframe,
)
from tests.compare import assert_rows, rows_shuffled

BASE_FLIGHTS = [
    *(make_flight(number=n, arrdelay=0) for n in range(1000)),
    make_flight(number=None, arrdelay=0),
]
CORRECTIONS = [
    make_correction(1, make_timestamp(2), number=0, arrdelay=9),
    make_correction(2, make_timestamp(2), "delete", number=1),
]


@pytest.mark.usefixtures("as_if_large")
def test_reading_corrected_table_shuffles_only_affected_flights(spark, store):
    corrected_df = jobs.apply_corrections(
        flights(spark, BASE_FLIGHTS),
        make_dataframe(spark, "flight_corrections", CORRECTIONS),
        store,
    )
    assert rows_shuffled(corrected_df) < 20
    expected = [(0, 9), (None, 0), *((n, 0) for n in range(2, 1000))]
    assert_rows(
        corrected_df.select("flight_number_reporting_airline", "arrdelay"), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_batch_merge_shuffles_only_affected_flights(spark, store):
    with store.commit() as version:
        jobs.write_filed_flights(flights(spark, BASE_FLIGHTS), version)
    with store.commit() as version:
        before_df, after_df = jobs.merge_into_flights(
            make_dataframe(spark, "flight_corrections", CORRECTIONS), store, version
        )
        assert rows_shuffled(before_df) < 20
        assert_rows(
            before_df.select("flight_number_reporting_airline", "arrdelay"),
            [(0, 0), (1, 0)],
        )
        assert_rows(
            after_df.select("flight_number_reporting_airline", "arrdelay"), [(0, 9)]
        )
