from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tests.odd_tables import TABLE_MUTATORS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_MUTATORS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    """Read a table into pandas, replacing non-finite floats with NaN."""
    pdf = pd.read_parquet(Path(data_dir) / f"{table}.parquet")
    floats = pdf.select_dtypes("float")
    return pd.concat(
        [pdf.drop(columns=floats.columns), floats.where(np.isfinite(floats))], axis=1
    )[pdf.columns]


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows in any order. Null is distinct from NaN; floats use `tolerance`."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        if pa.types.is_list(actual_col.type):
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        assert actual_col.type.id == expected_col.type.id, name
        assert (
            actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
        ), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


def assert_rows(actual, expected: list[tuple], tolerance: float = 1e-9) -> None:
    """Assert that a Spark DataFrame contains exactly the expected tuples, in any order."""
    table = actual.toArrow()
    rows = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_same_rows(table, pa.Table.from_pylist(rows, table.schema), tolerance)


def macro_f1(actual, predicted) -> float:
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    class_masks = [
        (actual == label, predicted == label) for label in set(actual) | set(predicted)
    ]
    return np.mean(
        [
            2 * np.sum(is_true & is_predicted) / (is_true.sum() + is_predicted.sum())
            for is_true, is_predicted in class_masks
        ]
    )


def r_squared(actual, predicted) -> float:
    return 1 - np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2) / np.var(
        np.asarray(actual)
    )
