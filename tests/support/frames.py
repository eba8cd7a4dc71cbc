"""Helpers to build, collect and compare rows. Timestamps are UTC datetimes regardless of the session time zone."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema.toNullable())


def collect_rows(rows):
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def collect_sorted_tuples(rows, *columns):
    """Collect the given columns (all columns by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in collect_rows(rows)),
        key=_sort_key,
    )


def read_input_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_duckdb(data_dir, query):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows are equal ignoring order, with a float tolerance for rounding error in sums."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_key), sorted(expected, key=_row_key), strict=True
    ):
        assert is_same(
            actual_row, expected_row
        ), f"\ngot    {actual_row}\nwanted {expected_row}"


def is_same(left, right):
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            is_same(value, right[key]) for key, value in left.items()
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(is_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _row_key(row):
    values = [row[name] for name in sorted(row)]
    return _sort_key(
        [None if isinstance(value, float | list) else value for value in values]
    ), _sort_key(values)


def _sort_key(value):
    if isinstance(value, dict):
        value = [value[name] for name in sorted(value)]
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)
