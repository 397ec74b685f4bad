"""Tests for streaming jobs across micro-batches, including recovery from failures around commits."""

from pathlib import Path

import pytest

from gateclock.plans import streams
from gateclock.plans.catalog import all_plans
from gateclock.sources import tables
from gateclock.streaming import dashboard, ingest
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    append_parquet_file,
    make_timestamp,
    make_correction,
    day,
    make_flight,
    write_files,
)
from tests.compare import assert_matches_sql, assert_rows, count_rows_written

STREAMS = {name: plan for name, plan in all_plans().items() if plan.topic == "streams"}


def remove_last_checkpoint_commit(store):
    """Simulate a crash between the store commit and Spark's checkpoint commit, so the last batch is replayed."""
    commits_dir = Path(store.root, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_independent_of_batching_and_restarts(
    spark, tmp_path, store, stop_before_commit, name
):
    rows_by_table = generate_edge_case_tables()
    streamed_tables = (
        ["flight_corrections"]
        if name == "stream_corrected_kpis"
        else ["flight_corrections", "flights"]
    )
    for table in rows_by_table.keys() - streamed_tables:
        append_parquet_file(tmp_path, table, rows_by_table[table])

    def append_and_run(batch_index):
        for table in streamed_tables:
            append_parquet_file(tmp_path, table, rows_by_table[table][batch_index::3])
        return STREAMS[name].run(spark, str(tmp_path), store.root)

    assert_matches_sql(append_and_run(0), STREAMS[name].sql, str(tmp_path))
    remove_last_checkpoint_commit(store)
    with stop_before_commit():
        append_and_run(1)
    assert_matches_sql(append_and_run(2), STREAMS[name].sql, str(tmp_path))
    assert store.versions()[-1] == 3


@pytest.fixture
def after(spark, tmp_path, store):
    """Provide a function that appends input rows, runs a streaming job and returns its output table."""

    def append_and_run(plan, flights=(), corrections=()):
        append_parquet_file(tmp_path, "flights", flights)
        append_parquet_file(tmp_path, "flight_corrections", corrections)
        return plan(spark, str(tmp_path), store.root)

    return append_and_run


def test_on_time_flights_retract_delay_alert(after):
    delayed = [
        make_flight(on=31, crsdeptime=2100, depdelay=15),
        make_flight(on=32, crsdeptime=259, depdelay=40),
    ]
    assert_rows(
        after(streams.stream_delay_alerts, delayed),
        [("AAA", make_timestamp(31, 21), make_timestamp(32, 3), 2, 2, 40)],
    )
    assert_rows(
        after(
            streams.stream_delay_alerts,
            [make_flight(on=32, crsdeptime=0, depdelay=0)] * 3,
        ),
        [],
    )


def test_late_arriving_row_merges_cancellation_waves(after):
    def make_cancellations(*dep_times):
        return [
            make_flight(crsdeptime=hhmm, cancelled=1, cancellationcode="B")
            for hhmm in dep_times
        ]

    separate_waves = [
        ("AAA", make_timestamp(1, 0), make_timestamp(1, 1), 2, 2),
        ("AAA", make_timestamp(1, 13), make_timestamp(1, 14), 2, 2),
    ]
    assert_rows(
        after(
            streams.stream_cancellation_waves,
            make_cancellations(0, 100, 1300, 1400, 2001),
        ),
        separate_waves,
    )
    assert_rows(
        after(streams.stream_cancellation_waves, make_cancellations(700)),
        [("AAA", make_timestamp(1, 0), make_timestamp(1, 14), 5, 5)],
    )


def test_correction_is_unmatched_until_its_flight_is_ingested(after):
    correction = make_correction(1, make_timestamp(2), arrdelay=5)
    plan = streams.stream_correction_matches
    assert_rows(after(plan, corrections=[correction]), [(1, False, None, 5, None)])
    assert_rows(
        after(plan, [make_flight(arrdelay=20)] * 2, [correction]),
        [(1, True, 20, 5, -15)] * 2,
    )


@pytest.mark.parametrize(
    ("name", "most_rows"),
    [
        ("stream_corrected_kpis", 3),
        ("stream_correction_matches", 3),
        ("stream_cancellation_waves", 1),
    ],
)
def test_incremental_batch_writes_only_affected_rows(after, store, name, most_rows):
    initial_flights = [
        make_flight(f"A{n}", on=n % 30 + 1, number=n, cancelled=1) for n in range(200)
    ]
    after(
        STREAMS[name].run,
        initial_flights,
        [
            make_correction(
                n, make_timestamp(31), origin=f"A{n}", on=n % 30 + 1, number=n
            )
            for n in range(99)
        ],
    )
    after(
        STREAMS[name].run,
        [make_flight("A5", on=40, cancelled=1)],
        [make_correction(500, make_timestamp(32), origin="A5", on=6, number=5)],
    )
    assert 0 < count_rows_written(store, 2) <= most_rows


def test_kpis_are_published_before_any_file_arrives(spark, tmp_path):
    (tmp_path / "flights.parquet").mkdir()
    assert_rows(streams.stream_kpi_summary(spark, str(tmp_path)), [(0, 0, *[None] * 6)])


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path, store):
    for delay in (10, 20, 60):
        append_parquet_file(tmp_path, "flights", [make_flight(arrdelay=delay)])
    dashboard.track_kpis(
        tables.read_flight_stream(spark, str(tmp_path), batch_bytes=1), store
    ).awaitTermination()
    assert store.versions() == [0, 1, 2, 3]
    assert_rows(
        store.read(dashboard.KPIS), [(3, 0, 30.0, None, None, None, None, None)]
    )


def test_ingest_folder_processes_each_file_exactly_once(tmp_path, store):
    # The file contents are synthetic.
    lines = ["ArrDelay,FlightDate", "5,2013-01-01"]
    folder = write_files(tmp_path / "in", {"a.csv": lines, "b.csv.tmp": lines})
    ingest.ingest_folder(folder, store).awaitTermination()
    remove_last_checkpoint_commit(store)

    query = ingest.ingest_folder(folder, store, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(ingest.daily_totals(store), [(day(1), 1, 0, 5)])
        Path(folder, "b.csv.tmp").rename(Path(folder, "b.csv"))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(ingest.daily_totals(store), [(day(1), 2, 0, 10)])
