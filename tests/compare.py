"""Helpers for comparing results with each other or with DuckDB reference results."""

from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barloom.operators.features import gold_features, silver_bars
from barloom.sources.warehouse import Warehouse
from tests.builders import SNAPSHOT_SCHEMAS

# Doubles near a tie can round either way, so they may differ by one in the last decimal place.
ROUNDING_TOLERANCES = {"vol_20d": 1e-6, "vol_zscore": 1e-4, "rsi_14": 1e-2}


def run_sql(sql: str, snapshot_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with the snapshot tables registered as views."""
    with duckdb.connect() as connection:
        for table in SNAPSHOT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{snapshot_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_close(actual: Sequence, expected: Sequence, tolerance: float) -> None:
    """Assert that values match within a relative tolerance and null positions are the same."""
    actual = np.array(actual, dtype=float)
    expected = np.array(expected, dtype=float)
    np.testing.assert_allclose(actual, expected, rtol=tolerance, atol=1e-12)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        mismatches = np.flatnonzero(
            ~_compare_column_values(
                field.name, actual[field.name], expected[field.name]
            )
        )
        assert not len(mismatches), (
            f"{field.name} differs in {len(mismatches)} rows:"
            f" {actual.take(mismatches[:1]).to_pylist()}"
            f" instead of {expected.take(mismatches[:1]).to_pylist()}"
        )


def assert_features_are_current(warehouse: Warehouse) -> None:
    """Assert that the stored features match a full recompute."""
    assert_same_rows(
        warehouse.stored_features.read(), gold_features(silver_bars(warehouse.bars()))
    )


def _compare_column_values(
    column: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if not pa.types.is_floating(actual.type):
        return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
    left = actual.to_numpy()
    right = expected.to_numpy()
    is_close = np.isclose(left, right, rtol=1e-9, atol=1e-9, equal_nan=True)
    if column in ROUNDING_TOLERANCES and (~is_close).sum() <= 1 + len(is_close) // 5000:
        is_close |= np.isclose(
            np.abs(left - right), ROUNDING_TOLERANCES[column], rtol=1e-3, atol=0
        )
    return nulls_match & is_close
