"""Helpers for comparing tables regardless of row order, with a floating-point tolerance."""

import math

import duckdb
from pyspark.sql import DataFrame

from linkwalk.sources.tables import SCHEMAS


def collect_rows(df):
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def as_dict(df):
    """Collect a DataFrame into a dict mapping the first column to the second."""
    return {row[0]: row[1] for row in collect_rows(df)}


def assert_rows(actual, expected, rel=1e-9, tiny=1e-14):
    """Assert that rows match after sorting by non-float fields, then by floats from left to right."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            use_tolerance = isinstance(a, float) and b is not None
            matches = (
                math.isclose(a, b, rel_tol=rel, abs_tol=tiny)
                if use_tolerance
                else a == b
            )
            assert matches, f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, folder, **tolerances):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        cursor = conn.execute(sql)
        assert df.columns == [column[0] for column in cursor.description]
        assert_rows(df, cursor.fetchall(), **tolerances)


def _row_sort_key(row):
    floats = [value for value in row if isinstance(value, float)]
    return [str(value) for value in row if not isinstance(value, float)], floats
