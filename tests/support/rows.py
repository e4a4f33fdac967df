"""Order-independent comparison of query results as multisets of rows."""

import math

from pyspark.sql import DataFrame


def _normalize_value(value):
    """Recursively convert structs and lists to tuples for comparison across engines."""
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _non_float_sort_key(row):
    return repr([None if isinstance(value, float) else value for value in row])


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual, expected):
    """Assert that rows and duplicate counts match in any order, with a tolerance for floats."""
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_non_float_sort_key,
        )
        for rows in (actual, expected)
    )
    actual_keys, expected_keys = (
        {_non_float_sort_key(row) for row in rows} for rows in (actual, expected)
    )
    extra = sorted(actual_keys - expected_keys)
    missing = sorted(expected_keys - actual_keys)
    assert not (extra or missing), f"surplus: {extra[:3]}\nmissing: {missing[:3]}"
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
