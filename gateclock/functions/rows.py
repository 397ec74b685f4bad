"""Hash a row, or explode it into several rows in a single scan (a union would read the input once per branch)."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, isnull, lit, struct, xxhash64


def array_of_structs(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array with one struct per mapping of field names to columns or literals."""
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a select expression that emits one row per mapping of column names to columns or literals."""
    return inline(array_of_structs(rows))


def content_hash(*values: Column | str) -> Column:
    """Compute a 64-bit hash of several values that, unlike plain xxhash64, also encodes which of them are null."""
    return xxhash64(*(part for value in values for part in (value, isnull(value))))
