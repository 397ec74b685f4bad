"""Readers for the Parquet tables in a data directory. Each table is a file or directory named `<table>.parquet`.

Large tables use explicit schemas, so no files are read for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gateclock import schema
from gateclock.operators.cleaning import cast_measures
from gateclock.sources import files

# Input bytes per micro-batch. A backlog is processed in batches of this size, each committed separately.
BATCH_BYTES = 64 * 2**30


def _path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, table_name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(_path(data_dir, table_name))


def _read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    table_schema: StructType,
    batch_bytes: int,
) -> DataFrame:
    # A streaming source rejects a single file path but accepts a glob. This glob matches a file or a directory.
    pattern = f"{data_dir}/{{{table_name}.parquet}}"
    return (
        spark.readStream.schema(table_schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )


def read_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights as reported, with decimal measures."""
    return _read(spark, data_dir, "flights", schema.RAW_FLIGHTS)


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flights with measures cast to integers, as the operators expect."""
    return cast_measures(read_raw_flights(spark, data_dir))


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airlines' raw correction messages, which update, insert or delete a flight."""
    return _read(spark, data_dir, "flight_corrections", schema.RAW_CORRECTIONS)


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of submitted search forms."""
    return _read(spark, data_dir, "search_requests", schema.SEARCH_REQUESTS)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the coordinate lookup. It is maintained manually, so its schema is inferred for operators to validate."""
    return spark.read.parquet(_path(data_dir, "airports"))


def read_optional_airports(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the `airports` lookup, or return None if it does not exist."""
    return (
        airports(spark, data_dir)
        if files.exists(spark, _path(data_dir, "airports"))
        else None
    )


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered files, one row per line of text."""
    return _read(spark, data_dir, "flight_lines", schema.FILE_LINES)


def airport_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived coordinate file, one row per line of text."""
    return _read(spark, data_dir, "airport_lines", schema.LINES)


def read_flight_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read `flights` as a stream that picks up every file added to the table."""
    return cast_measures(
        _read_stream(spark, data_dir, "flights", schema.RAW_FLIGHTS, batch_bytes)
    )


def read_correction_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read raw corrections as a stream that picks up every file added to the table."""
    return _read_stream(
        spark, data_dir, "flight_corrections", schema.RAW_CORRECTIONS, batch_bytes
    )
