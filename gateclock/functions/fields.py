"""Split CSV lines into fields and parse them into typed values.

Spark's casts accept values that are invalid in an input file (`1d`, `0x1p3`, `2013-1-5 x`), so every field is
validated against a regex first. This also avoids throwing and catching an exception for each malformed row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract_all,
    replace,
    trim,
    when,
)

from gateclock.functions.measures import as_column, truncate_to_int

# Matches a comma followed by an RFC 4180 field. Group 1 captures the field without its enclosing quotes.
_FIELD = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)[^,]*+'
_INTEGER = r"\A *+[+-]?+\d++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def quoted_col(name: str) -> Column:
    """Reference a column by its header name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into an array of all its fields. Embedded quotes stay doubled until `unescape` is applied."""
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)


def unescape(field: Column) -> Column:
    """Unescape the doubled quotes in a field from `split_fields`."""
    return replace(field, lit('""'), lit('"'))


def parse_text(field: Column) -> Column:
    """Return the text of a field, or null if it is empty."""
    return when(field != "", field)


def is_decimal(field: Column | str) -> Column:
    """Check whether a field is a decimal number, allowing an exponent and surrounding spaces."""
    return as_column(field).rlike(_DECIMAL)


def parse_decimal(field: Column) -> Column:
    """Parse a decimal number as a double, or return null if it is invalid."""
    return when(is_decimal(field), field.cast("double"))


def parse_double(field: Column) -> Column:
    """Parse a field like `parse_decimal`, but also accept NaN."""
    return when(trim(field) == "NaN", float("nan")).otherwise(parse_decimal(field))


def parse_whole_number(field: Column) -> Column:
    """Parse a decimal number and truncate it toward zero, or return null if it is invalid or overflows 32 bits."""
    return parse_decimal(field).try_cast("int")


def parse_integer(field: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer, or return null if the field is invalid."""
    return when(field.rlike(_INTEGER), field.try_cast("long"))


def parse_date(field: Column) -> Column:
    """Parse a yyyy-MM-dd date, or return null if it is invalid."""
    return when(field.rlike(_DATE), field.try_cast("date"))


def narrowest_type(field: Column) -> Column:
    """Infer a field's type as the first match among int, bigint, double, date and string."""
    integer = parse_integer(field)
    return (
        when(
            integer.isNotNull(),
            when(truncate_to_int(integer).isNull(), "bigint").otherwise("int"),
        )
        .when(parse_double(field).isNotNull(), "double")
        .when(parse_date(trim(field)).isNotNull(), "date")
        .otherwise("string")
    )
