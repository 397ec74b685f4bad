"""Compare a DataFrame with expected rows or with the result of a DuckDB query."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "flights",
    "flight_lines",
    "flight_corrections",
    "search_requests",
    "airports",
    "airport_lines",
)

# Disable automatic broadcast joins and partition coalescing so Spark plans small inputs like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def _column_to_list(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    ).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*map(_column_to_list, table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared with a tolerance."""
    actual_counts = Counter(collect_tuples(result))
    expected_counts = Counter(expected)
    unexpected, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(unexpected) == len(
        missing
    ), f"surplus rows {unexpected[:5]}, missing rows {missing[:5]}"
    for left, right in zip(unexpected, missing):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"found {left}, expected {right}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    types = [
        "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)
        for dtype in table.schema.types
    ]
    return list(zip(table.schema.names, types))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"found {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_rows(actual, collect_tuples(expected))


def physical_plan(result: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def count_file_scans(directory: str, results: Iterable[DataFrame]) -> int:
    """Count the file scans that read from `directory` across the plans of all `results`."""
    leaves_by_plan = [
        result._jdf.queryExecution().sparkPlan().collectLeaves() for result in results
    ]
    nodes = [leaves.apply(i) for leaves in leaves_by_plan for i in range(leaves.size())]
    scans = [
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    return sum(
        any(directory in path for path in scan.relation().inputFiles())
        for scan in scans
    )


def rows_shuffled(result: DataFrame) -> int:
    """Execute the query and return the number of shuffle records written by its own plan."""

    def count_shuffle_records(node) -> int:
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    result.collect()
    return count_shuffle_records(result._jdf.queryExecution().executedPlan())


def count_rows_written(store, version: int) -> int:
    """Count the rows in all Parquet files of the given store version."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(store.root, f"version-{version:08d}").rglob("*.parquet")
    )
