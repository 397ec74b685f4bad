"""Tests for batch job output, failure recovery and idempotency. All file contents are synthetic."""

from pathlib import Path

import pytest

from gateclock.errors import IntegrityError
from gateclock.jobs import corrections, incremental, mart, publish, quarantine
from gateclock.schema import FLIGHTS
from tests.builders import (
    airport,
    make_timestamp,
    make_correction,
    day,
    make_flight,
    flights,
    make_dataframe,
    write_files,
)
from tests.compare import assert_rows, count_rows_written, collect_tuples


def test_every_record_is_either_loaded_or_quarantined(store, tmp_path):
    lines = [
        "",
        "Origin,ArrDelay,Distance",
        "AAA,1.5,",
        'BBB,NA,"1,250.00"',
        "",
        "CCC, 3e10 ,7",
        "DDD",
    ]
    invalid_values_df = quarantine.load_folder_strict(
        write_files(tmp_path / "in", {"a.csv": lines}), store
    )
    assert_rows(
        invalid_values_df,
        [
            ("a.csv", 4, "arrdelay", "NA", "not_a_number"),
            ("a.csv", 4, "distance", "1,250.00", "not_a_number"),
            ("a.csv", 6, "arrdelay", " 3e10 ", "out_of_range"),
        ],
    )
    assert_rows(
        quarantine.read_quarantined_lines(store),
        [("a.csv", 4, lines[3]), ("a.csv", 6, lines[5])],
    )
    assert_rows(
        quarantine.read_loaded_flights(store).select("origin", "arrdelay"),
        [("AAA", 1), ("DDD", None)],
    )


def test_incremental_load_recovers_from_failure_and_skips_duplicate_files(
    store, tmp_path, stop_before_commit
):
    original_lines = ["Origin", "AAA", "BBB"]
    reordered_lines = ["Origin", "BBB", "AAA"]
    folder = write_files(tmp_path / "in", {"m.csv": original_lines})
    assert incremental.load_new_files(folder, store) == 1

    write_files(
        tmp_path / "in",
        {"a.csv": original_lines, "n.csv": reordered_lines, "x.tmp": original_lines},
    )
    with stop_before_commit():
        incremental.load_new_files(folder, store)
    write_files(tmp_path / "in", {"o.csv": reordered_lines, "zero.csv": []})
    assert incremental.load_new_files(folder, store) == 4
    assert incremental.load_new_files(folder, store) == 0

    assert_rows(
        store.read(incremental.LEDGER).drop("fingerprint"),
        [
            ("m.csv", 1, None, 2),
            ("a.csv", 2, "m.csv", 0),
            ("n.csv", 2, None, 2),
            ("o.csv", 2, "n.csv", 0),
            ("zero.csv", 2, None, 0),
        ],
    )
    assert_rows(
        store.read(incremental.LOADED_FLIGHTS).select("origin"),
        [("AAA",), ("BBB",)] * 2,
    )


def test_file_backlog_is_loaded_in_bounded_batches(store, tmp_path):
    folder = write_files(
        tmp_path / "in",
        {name: ["Origin", "AAA"] for name in ("a*.csv", "ab.csv", "{c}.csv")},
    )
    assert incremental.load_new_files(folder, store, files_per_run=2) == 3
    ledger_df = store.read(incremental.LEDGER).drop("fingerprint")
    assert_rows(
        ledger_df,
        [
            ("a*.csv", 1, None, 1),
            ("ab.csv", 1, "a*.csv", 0),
            ("{c}.csv", 2, "a*.csv", 0),
        ],
    )


def test_percent_signs_in_file_names_are_preserved(store, tmp_path):
    names = ["a b.csv", "a%20b.csv", "50% a%20b+c.csv"]
    incremental.load_new_files(
        write_files(tmp_path / "in", {name: ["Origin", name] for name in names}), store
    )
    assert_rows(
        store.read(incremental.LOADED_FLIGHTS).select("file_name", "origin"),
        zip(names, names),
    )


def test_duplicate_file_detection_is_independent_of_input_splits(
    store, tmp_path, configure
):
    lines = ["ArrDelay", *map(str, range(500))]
    incremental.load_new_files(write_files(tmp_path / "in", {"a.csv": lines}), store)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    incremental.load_new_files(
        write_files(tmp_path / "in", {"b.csv": lines, "c.csv": [*lines, ""]}), store
    )
    ledger_df = store.read(incremental.LEDGER).select("file_name", "duplicate_of")
    assert_rows(ledger_df, [("a.csv", None), ("b.csv", "a.csv"), ("c.csv", None)])


def test_republishing_month_overwrites_only_its_partition(spark, store):
    def read_published():
        return publish.read_months(store).select("flightdate", "arrdelay")

    def publish_delay(minutes, days, months=None):
        publish.publish_months(
            flights(
                spark, [make_flight(on=day_num, arrdelay=minutes) for day_num in days]
            ),
            store,
            months,
        )

    publish_delay(1, [1, 40, 70, None])
    january_files = publish.read_months(store, [day(15)]).inputFiles()
    publish_delay(2, [1, 40, None], months=[day(40), day(70)])
    assert_rows(read_published(), [(day(1), 1), (day(40), 2), (None, 1)])
    assert publish.read_months(store, [day(1)]).inputFiles() == january_files

    publish_delay(3, [40])
    assert_rows(read_published(), [(day(40), 3)])
    assert_rows(publish.control_totals(store), [(day(32), 1, 0, 1, 3, None)])


def test_deduplication_stores_distinct_rows_with_all_columns(spark, store):
    rows = [
        make_flight(arrdelay=1.2),
        make_flight(arrdelay=1.9),
        make_flight(arrdelay=1, taxiout=5),
        make_flight(None),
        make_flight(None),
    ]
    report_df = publish.deduplicate_flights(flights(spark, rows), store)
    assert_rows(
        report_df.select("origin", "num_copies", "num_versions"),
        [("AAA", 2, 2), ("AAA", 1, 2), (None, 2, None)],
    )
    assert_rows(
        store.read(publish.DISTINCT_FLIGHTS).select(*FLIGHTS.names),
        set(collect_tuples(flights(spark, rows))),
    )


BASE_FLIGHTS = [
    make_flight(number=1, arrdelay=10),
    make_flight(number=1, arrdelay=20),
    make_flight(dest="CCC", number=2, arrdelay=30),
    make_flight(number=3, on=40, arrdelay=40, tail_number="T1"),
]
NEWER_CORRECTIONS = [
    make_correction(5, make_timestamp(3), number=1, arrdelay=1.9),
    make_correction(6, make_timestamp(3), "delete", dest="CCC", number=2, arrdelay=5),
    make_correction(7, make_timestamp(3), dest="DDD", number=9, arrdelay=None),
    make_correction(8, None, number=3, on=40),
]
OLDER_CORRECTIONS = [
    make_correction(4, make_timestamp(3), number=1, arrdelay=99),
    make_correction(9, make_timestamp(2), dest="CCC", number=2, arrdelay=99),
]


def test_corrections_merge_is_unaffected_by_failures_replays_and_stale_updates(
    spark, store, stop_before_commit
):
    def apply_batch(batch):
        corrections_df = make_dataframe(spark, "flight_corrections", batch)
        merged_df = corrections.apply_corrections(
            flights(spark, BASE_FLIGHTS), corrections_df, store
        )
        return merged_df.select(
            "flight_number_reporting_airline",
            "arrdelay",
            "tail_number",
            "correction_id",
        )

    apply_batch([])
    with stop_before_commit():
        apply_batch(NEWER_CORRECTIONS)
    for batch in (NEWER_CORRECTIONS, OLDER_CORRECTIONS, NEWER_CORRECTIONS * 2):
        assert_rows(
            apply_batch(batch),
            [(1, 1, None, 5), (3, 40, "T1", None), (9, None, None, 7)],
        )
    assert_rows(
        store.read(corrections.REJECTED).select("correction_id", "reason"),
        [(8, "no_time")],
    )
    assert (
        len(list(Path(store.root).glob("version-*/*/part=2013-02-01"))) == 1
    ), "an untouched month was rewritten"
    assert [count_rows_written(store, version) for version in store.versions()] == [
        4,
        0,
        4,
        0,
        0,
    ]


def test_mart_publish_is_idempotent_and_validates_foreign_keys(spark, store):
    rows = [
        make_flight(on=90, origincityname="Port A, Isle, QR ", arrdelay=4),
        make_flight(on=1, origincityname="Z, QS"),
    ]
    rows += [
        make_flight(
            "BBB", None, on=None, airline=None, origincityname="No comma", cancelled=1
        )
    ]
    lookup_df = make_dataframe(
        spark,
        "airports",
        [airport("AAA", 5, 6), airport("AAA", 1, 2), airport("BBB", 0, 0)],
    )
    snapshots = []
    for _ in range(2):
        mart.publish_mart(flights(spark, rows), lookup_df, store)
        snapshots.append(
            [
                set(collect_tuples(store.read(table)))
                for table in (mart.FACT_FLIGHT, mart.DIM_AIRPORT, mart.DIM_DATE)
            ]
        )
    assert snapshots[0] == snapshots[1]
    assert_rows(
        store.read(mart.DIM_AIRPORT).filter("code = 'AAA'").drop("key"),
        [("AAA", "Port A, Isle, QR ", "QR", 1, 2)],
    )
    expected = [
        (day(1), "QR", "unknown", 2, 0, 2, 4.0),
        (None, "unknown", "unknown", 1, 1, 0, None),
    ]
    assert_rows(mart.regional_traffic(store), expected)

    dimensions = {
        table.name: store.read(table)
        for table in (mart.DIM_AIRPORT, mart.DIM_AIRLINE, mart.DIM_DATE)
    }
    airlines_df = dimensions["dim_airline"]
    for invalid_df in (airlines_df.dropna(), airlines_df.union(airlines_df)):
        with pytest.raises(IntegrityError, match="entries in dim_airline"):
            mart.validate_foreign_keys(
                store.read(mart.FACT_FLIGHT), dimensions | {"dim_airline": invalid_df}
            )


def test_refresh_route_stats_is_idempotent(spark, store):
    for _ in range(2):
        corrections_df = make_dataframe(
            spark, "flight_corrections", NEWER_CORRECTIONS + OLDER_CORRECTIONS
        )
        assert_rows(
            corrections.refresh_route_stats(
                flights(spark, BASE_FLIGHTS), corrections_df, store
            ),
            [
                ("AAA", "BBB", 3, 2, 70 / 3, 20.5),
                ("AAA", "CCC", 1, 0, 30.0, None),
                ("AAA", "DDD", 0, 1, None, None),
            ],
        )
        assert_rows(
            store.read(corrections.CURRENT_ROUTES),
            [("AAA", "BBB", 2, 2, 41), ("AAA", "DDD", 1, 0, 0)],
        )
    assert_rows(
        store.read(corrections.FILED_ROUTES),
        [("AAA", "BBB", 3, 3, 70), ("AAA", "CCC", 1, 1, 30)],
    )
