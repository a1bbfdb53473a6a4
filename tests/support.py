"""Helpers for building test tables and comparing results."""

import math
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from footcast.schemas import TABLES

FIRST_MONDAY = date(2023, 1, 2)
_visit_id_counter = count()


def monday(week):
    return FIRST_MONDAY + timedelta(weeks=week)


def make_visit(timestamp="2023-01-02 10:00", **columns):
    """Build a visit row from default values and the given column overrides."""
    return {
        "visit_id": f"v{next(_visit_id_counter):07d}",
        "user_id": 1,
        "city": "Avon",
        "landmark_id": "mill",
        "visit_timestamp": timestamp and datetime.fromisoformat(str(timestamp)),
        "party_size": 2,
        "device": "web",
        "referral_source": "organic",
        "session_duration_sec": 600,
        "is_returning_user": False,
        "user_segment": "budget",
        **columns,
    }


def make_weekly_visits(counts, first_week=0, **columns):
    """Build visit rows for one landmark with the given counts in consecutive weeks."""
    weekly_counts = enumerate(counts, first_week)
    return [
        make_visit(monday(week), **columns)
        for week, n in weekly_counts
        for _ in range(n)
    ]


def make_arrow_table(name, rows):
    """Build an Arrow input table from dicts or full tuples. Missing dict keys become nulls."""
    schema = TABLES[name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark, name, rows=()):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_data_dir(data_dir, **tables):
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def to_sorted_tuples(result):
    """Convert a DataFrame, Arrow table or list of rows to tuples in a canonical sort order."""
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    elif not isinstance(result, list):
        result = result.collect()
    return sorted(map(tuple, result), key=_sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_matches_sql(result_df, data_dir, sql):
    expected = run_sql(data_dir, sql)
    actual_schema = to_arrow_schema(result_df.schema)
    assert actual_schema.names == expected.schema.names
    assert actual_schema.types == expected.schema.types, (
        actual_schema.types,
        expected.schema.types,
    )
    assert_same_rows(result_df, expected)
