"""Builders for small synthetic tables. Defaults let each test specify only the relevant values."""

import datetime
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gateclock import schema
from gateclock.operators.cleaning import cast_measures

SCHEMAS = {
    "flights": schema.RAW_FLIGHTS,
    "flight_lines": schema.FILE_LINES,
    "flight_corrections": schema.RAW_CORRECTIONS,
    "search_requests": schema.SEARCH_REQUESTS,
    "airports": schema.AIRPORTS,
    "airport_lines": schema.LINES,
}


def day(number: int) -> datetime.date:
    """Return the date for a day number, where day 1 is 2013-01-01."""
    return datetime.date(2012, 12, 31) + datetime.timedelta(number)


def make_timestamp(
    day_number: int, hour: int = 0, minute: int = 0
) -> datetime.datetime:
    """Build a timezone-naive UTC datetime on `day(day_number)`."""
    return datetime.datetime.combine(day(day_number), datetime.time(hour, minute))


def make_flight(
    origin="AAA", dest="BBB", on=1, airline="XA", number=1, **overrides
) -> dict:
    """Build a flight record for `day(on)`. By default, the flight operated at noon."""
    flight_key = dict(
        zip(
            schema.FLIGHT_KEY,
            (None if on is None else day(on), airline, number, origin, dest),
        )
    )
    return (
        flight_key
        | {"crsdeptime": 1200, "crselapsedtime": 60, "cancelled": 0, "diverted": 0}
        | overrides
    )


def make_correction(
    correction_id: int, issued: datetime.datetime | None, kind="upsert", **overrides
) -> dict:
    """Build a correction message for a `make_flight` record, received at the time it was issued."""
    metadata = {
        "correction_id": correction_id,
        "issued_at": issued,
        "received_at": issued or make_timestamp(1),
        "change_kind": kind,
    }
    return metadata | make_flight(**overrides)


def airport(code: str | None, latitude: float | None, longitude: float | None) -> dict:
    return {"iata_code": code, "latitude": latitude, "longitude": longitude}


def make_file_lines(lines_by_file: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build archive rows, one per line, from a mapping of file names to lines."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _to_arrow_table(rows: Iterable[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame with the schema of a standard table. Omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(rows, SCHEMAS[table_name]))


def flights(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a flights DataFrame with measures cast to integers, as the operators expect."""
    return cast_measures(make_dataframe(spark, "flights", rows))


def append_parquet_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table in a data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"{len(list(table_dir.iterdir())):05d}.parquet",
    )


def write_files(output_dir: Path, lines_by_file: Mapping[str, Iterable[str]]) -> str:
    """Write text files from a mapping of file names to lines, and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in lines_by_file.items():
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)
