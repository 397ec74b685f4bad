"""Infer CSV column types from all input values, without sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    inline,
    lit,
    lower,
    size,
    when,
)

from gateclock.functions.fields import narrowest_type
from gateclock.sources.records import Records

# Candidate column types, narrowest first, mapped to the value types each can represent.
_COMPATIBLE_TYPES = {
    "int": ["int"],
    "bigint": ["int", "bigint"],
    "double": ["int", "bigint", "double"],
    "date": ["date"],
}


def infer_column_types(records: Records, ignore_case: bool = False) -> DataFrame:
    """Return each column's narrowest compatible type, file count and non-empty value count.

    A column falls back to string if it has no values or no other type fits all of them. With `ignore_case`,
    names that differ only by case are merged into one lowercase column.
    """
    column_name = (lower("name") if ignore_case else col("name")).alias("column_name")
    observed_types_df = (
        records.as_delivered()
        .select(inline(arrays_zip("names", "fields")).alias("name", "field"))
        .filter(col("field") != "")
        .groupBy(column_name, narrowest_type(col("field")).alias("type"))
        .count()
        .groupBy("column_name")
        .agg(collect_set("type").alias("types"), F.sum("count").alias("num_values"))
    )
    file_counts_df = (
        records.headers.select(
            "file_name", explode(array_compact("names")).alias("name")
        )
        .groupBy(column_name)
        .agg(count_distinct("file_name").alias("num_files"))
    )
    candidate_types = [
        when(size(array_except("types", lit(value_types))) == 0, type_name)
        for type_name, value_types in _COMPATIBLE_TYPES.items()
    ]
    return file_counts_df.join(observed_types_df, "column_name", "left").select(
        "column_name",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        "num_files",
        coalesce("num_values", lit(0)).alias("num_values"),
    )
