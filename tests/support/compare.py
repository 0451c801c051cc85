"""Order-independent table comparison and helpers for lists of rows."""

import csv
from collections import defaultdict
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def assert_rows_equal(actual, expected, tolerance=1e-9, ignore=()):
    """Assert equal schemas and rows in any order, comparing floats within an absolute or relative ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual = actual.drop_columns(list(ignore))
    if isinstance(expected, list):
        assert all(row.keys() == set(actual.column_names) for row in expected[:1])
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_columns + float_columns])
        for table in (actual, expected)
    )
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(pair for pair in pairs if pair[0][name] != pair[1][name])
            )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        np.testing.assert_allclose(
            actual_values, expected_values, tolerance, tolerance, err_msg=name
        )


def group_by_key(rows, *key_columns):
    """Group rows by ``key_columns``. Keys are tuples for multiple columns and scalars for a single column."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*key_columns)(row)].append(row)
    return groups


def index_by_key(rows, *key_columns):
    """Index rows by ``key_columns``, keeping the last row for each key."""
    return {itemgetter(*key_columns)(row): row for row in rows}


def select_fields(row, *names):
    return {name: row[name] for name in names}


def tuples(df: DataFrame, *columns):
    """Collect the given columns of a small DataFrame as sorted tuples."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def read_csv_rows(folder):
    """Yield the data rows of all CSV files in ``folder``, in filename order."""
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            yield from csv.DictReader(file)
