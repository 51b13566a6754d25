"""Order-independent assertions for comparing job output with expected rows."""

import math
from pathlib import Path

import duckdb

from basketwatch.schemas import INPUT_TABLE_SCHEMAS


def run_sql(query, input_dir):
    """Run a DuckDB query over the tables in ``input_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLE_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df, query, input_dir):
    expected = run_sql(query, input_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, [row.values() for row in expected.to_pylist()])


def assert_rows_equal(df, expected):
    """Assert that ``df`` contains exactly the ``expected`` tuples, comparing floats to nine significant digits.

    ``expected`` must not be empty, because two empty results would match even if either side were broken.
    """
    actual = sorted(
        (tuple(row.values()) for row in df.toArrow().to_pylist()), key=_row_sort_key
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert expected
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _rows_match(got, wanted)
    ]
    assert not mismatches[:3]
    assert len(actual) == len(expected)


def _row_sort_key(row):
    return [repr(value) for value in row if not _is_float(value)], [
        f"{value + 0.0:.7g}" for value in row if _is_float(value)
    ]


def _is_float(value):
    return isinstance(value, float)


def _rows_match(got, wanted):
    return len(got) == len(wanted) and all(map(_values_match, got, wanted))


def _values_match(got, wanted):
    if _is_float(got) and _is_float(wanted):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
