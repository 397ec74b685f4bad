"""Tests for reading input folders and the lookup table. All files are synthetic, some deliberately corrupted."""

import gzip
import re

import pyarrow.parquet as pq
import pytest
from gateclock.jobs.audit import audit_folder
from gateclock.schema import FLIGHTS
from tests.builders import day, write_files
from tests.compare import assert_rows

INPUT_FILES = {
    "a.csv": [
        "FlightDate,Origin,ArrDelay,Gate.No",
        '2013-01-01,"A ""1"", x",-3.90,0012',
        "",
        "2013-01-02,BBB",
    ],
    "b.csv": ["", "ARRDELAY,origin,", "NaN, ccc,,surplus", "ARRDELAY,origin,"],
    "c.csv.tmp": ["Origin", "half a file"],
    "readme.html": ["<html>"],
}


@pytest.fixture
def delivery(tmp_path):
    return write_files(tmp_path / "in box", INPUT_FILES)


def test_audit_handles_empty_and_binary_files(spark, tmp_path):
    header = ",".join(FLIGHTS.names)
    folder = write_files(
        tmp_path,
        {
            "zero.csv": [],
            "good.csv": [header, "1,2", "," * 22, "," * 21],
            "_SUCCESS": [],
        },
    )
    (tmp_path / "binary.csv").write_bytes(b'\xff\xfe\x00"\n\x80')
    (tmp_path / "broken.gz").write_bytes(b"not packed")
    assert_rows(
        audit_folder(spark, folder),
        [
            ("zero.csv", "empty", None, None, None, None),
            ("good.csv", "ok", "", 3, 1, 1),
            ("binary.csv", "missing_columns", header, 1, 0, 0),
            ("broken.gz", "stray", None, None, None, None),
        ],
    )
