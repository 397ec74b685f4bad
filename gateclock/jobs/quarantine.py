"""Strict loading: quarantine any record with an unparseable measure instead of loading it with a null.

Every record is parsed once and written once, to the `CHECKED_FLIGHTS` partition for its load status.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from gateclock.functions.fields import is_decimal, parse_whole_number
from gateclock.schema import FILE_LINES, FLIGHTS, MEASURES, struct_of, types_of
from gateclock.sources.csv import type_flights
from gateclock.sources.lines import Delivery, is_csv
from gateclock.sources.records import Records
from gateclock.sources.store import Store, Table

_FIELD_ERROR_SCHEMA = struct_of(
    column_name=StringType(), raw_value=StringType(), reason=StringType()
)


def _load_status() -> Column:
    return when(size("faults") > 0, "quarantined").otherwise("loaded")


CHECKED_FLIGHTS = Table(
    "checked_flights",
    struct_of(
        **types_of(FILE_LINES),
        **types_of(FLIGHTS),
        faults=ArrayType(_FIELD_ERROR_SCHEMA)
    ),
    divided_by=_load_status,
)


def _field_error(name: str) -> Column:
    field = col(name)
    reason = when(is_decimal(field), "out_of_range").otherwise("not_a_number")
    return when(
        (field != "") & parse_whole_number(field).isNull(),
        struct(lit(name), field, reason).cast(_FIELD_ERROR_SCHEMA),
    )


def read_loaded_flights(store: Store) -> DataFrame:
    """Read the flights whose measures all passed validation."""
    return store.read(CHECKED_FLIGHTS, ["loaded"]).select(*FLIGHTS.names)


def read_quarantined_lines(store: Store) -> DataFrame:
    """Read the raw input lines of the quarantined records."""
    return store.read(CHECKED_FLIGHTS, ["quarantined"]).select(*FILE_LINES.names)


def read_invalid_fields(store: Store) -> DataFrame:
    """Return one row per invalid measure: either 'not_a_number', or 'out_of_range' for a 32-bit integer."""
    return store.read(CHECKED_FLIGHTS, ["quarantined"]).select(
        "file_name", "line_no", inline("faults")
    )


def load_lines_strict(lines: DataFrame, store: Store) -> DataFrame:
    """Load or quarantine each record in numbered `lines`, overwriting any earlier load. Return the invalid fields."""
    fields = Records.of_numbered(lines.filter(is_csv())).by_name(
        FLIGHTS.names, keep=FILE_LINES.names
    )
    with_errors = fields.withColumn(
        "faults", array_compact(array(*map(_field_error, MEASURES)))
    )
    checked = type_flights(with_errors).withColumn(
        "line_text", when(size("faults") > 0, col("line_text"))
    )
    with store.commit() as version:
        version.write(CHECKED_FLIGHTS, checked, parts=["loaded", "quarantined"])
    return read_invalid_fields(store)


def load_folder_strict(folder: str, store: Store) -> DataFrame:
    """Run `load_lines_strict` on a delivery folder."""
    return load_lines_strict(
        Delivery.in_folder(store.spark, folder).numbered_lines(), store
    )
