"""Validate input files against the declared schema before loading them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    col,
    lit,
    lower,
    size,
    transform,
    when,
)

from gateclock.functions.measures import total
from gateclock.schema import FLIGHTS
from gateclock.sources.csv import read_records
from gateclock.sources.lines import is_csv, list_files


def audit_folder(
    spark: SparkSession,
    folder: str,
    expected_columns: Sequence[str] = tuple(FLIGHTS.names),
) -> DataFrame:
    """Return one row per file with its status, missing columns, and counts of records with too few or too many fields.

    The status is 'stray' (not a CSV file), 'empty', 'missing_columns', 'different' (reordered or extra columns) or
    'ok'. Non-CSV files are never opened and the rest are read as plain text, so malformed content cannot fail the job.
    """
    records = read_records(spark, folder)
    line_count = col("count")
    field_count_diff = col("width") - size("names")
    counts = {
        "num_records": F.sum(line_count) - 1,
        "short_records": total(when(field_count_diff < 0, line_count)),
        "long_records": total(when(field_count_diff > 0, line_count)),
    }
    file_stats = (
        records.headers.join(records.widths(), "file_name")
        .groupBy("file_name", "names")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )

    expected_names = lit([name.lower() for name in expected_columns])
    actual_names = transform(array_compact("names"), lambda name: lower(name))
    missing_names = array_except(expected_names, actual_names)
    status = (
        when(~is_csv(), "stray")
        .when(col("names").isNull(), "empty")
        .when(size(missing_names) > 0, "missing_columns")
        .when(actual_names != expected_names, "different")
        .otherwise("ok")
    )
    return (
        list_files(spark, folder)
        .join(file_stats, "file_name", "left")
        .select(
            "file_name",
            status.alias("status"),
            array_join(missing_names, ",").alias("missing_columns"),
            *counts
        )
    )
