"""Cast raw measures to the integers that all downstream metrics are computed from."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField

from gateclock.functions.fields import parse_whole_number
from gateclock.functions.measures import truncate_to_int
from gateclock.schema import MEASURES


def _cast(field: StructField, strict: bool) -> Column:
    raw_value = col(field.name)
    int_value = (
        parse_whole_number(raw_value)
        if isinstance(field.dataType, StringType)
        else truncate_to_int(raw_value)
    )
    if not strict:
        return int_value
    raw_text = raw_value.cast("string")
    cast_error = raise_error(
        concat(lit(f"{field.name} cannot be read as a 32-bit number: "), raw_text)
    )
    return when(int_value.isNull() & (raw_text != ""), cast_error).otherwise(int_value)


def cast_measures(
    df: DataFrame, columns: Iterable[str] = MEASURES, strict: bool = False
) -> DataFrame:
    """Cast numeric or string measure columns to integers, truncating toward zero. Missing columns are skipped.

    Values that are non-numeric or overflow 32 bits become null, or fail the job if `strict` is set.
    """
    target_cols = {name.lower() for name in columns}
    return df.withColumns(
        {
            field.name: _cast(field, strict)
            for field in df.schema
            if field.name.lower() in target_cols
        }
    )


def cache_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cache a DataFrame, or only the given columns, in executor memory and on disk until the caller unpersists it."""
    return (df.select(*columns) if columns else df).cache()
