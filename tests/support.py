"""Test helpers for building small inputs, running SQL over a directory of tables, and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from ridgecast.schemas import TABLE_SCHEMAS
from ridgecast.sources.stored_table import StoredTable

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = datetime.fromisoformat


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table for a DDL schema or known table name. Rows are tuples, or mappings that may omit columns."""
    fields = dict(
        field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(", ")
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from the same inputs as ``create_arrow_table``."""
    table = create_arrow_table(schema, rows)
    ddl = TABLE_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(table if table.num_rows else [], ddl)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    column_names = list(columns) or df.columns
    return [
        tuple(row) for row in df.select(column_names).orderBy(column_names).collect()
    ]


def count_written_rows(directory: Path) -> int:
    """Count the rows in all Parquet files under a directory, including superseded rows."""
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def count_operator_output_rows(df: DataFrame, operator: str) -> int:
    """Run a query and count the output rows of one physical operator type. Adaptive execution must be disabled."""
    df.collect()
    metric = "shuffleRecordsWritten" if operator == "Exchange" else "numOutputRows"
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == operator
    )


def evaluate(
    spark: SparkSession, function: Callable[..., Column], schema: str, inputs: Iterable
) -> list:
    """Evaluate a column function on each input, given as a single value or a tuple of arguments."""
    input_df = create_df(
        spark, schema, [args if isinstance(args, tuple) else (args,) for args in inputs]
    )
    return [
        row[0]
        for row in input_df.select(function(*map(col, input_df.columns))).collect()
    ]


def fail_before_publish(table_name: str) -> AbstractContextManager:
    """Return a context manager that interrupts a job between writing and publishing a load of the named table."""
    original_publish = StoredTable._publish

    def publish_or_fail(table: StoredTable, manifest: object) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise InterruptedError
        original_publish(table, manifest)

    return patch.object(StoredTable, "_publish", publish_or_fail)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance, as summation order varies."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for left, right in zip(actual.schema, expected.schema, strict=True):
        assert _type_name(left.type) == _type_name(right.type), f"{left} != {right}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected), strict=False):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"


def _type_name(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _is_close(own: object, other: object) -> bool:
    if isinstance(own, float) and isinstance(other, float):
        return math.isclose(own, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(own) and math.isnan(other)
        )
    return own == other
