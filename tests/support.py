"""Shared test helpers."""

from __future__ import annotations

import importlib
import math
import pkgutil
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

import densefit.plans


class DataFolder:
    """A directory of Parquet tables exposed as DuckDB views."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._database = duckdb.connect()
        for table_path in path.glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            self._database.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )

    def sql(self, statement: str):
        return self._database.sql(statement)

    def rows(self, statement: str) -> list[tuple]:
        return self.sql(statement).fetchall()

    def valid(
        self, table: str, dim: int, where: str = "true", vector: str = "features"
    ):
        """Return the non-vector columns and vector matrix of rows with ``dim`` finite values, ordered by ID."""
        relation = self.sql(
            f"SELECT * FROM {table} WHERE len({vector}) = {dim} AND {where} ORDER BY 1"
        )
        rows = pd.DataFrame(relation.fetchall(), columns=relation.columns)
        matrix = np.array(rows.pop(vector).tolist(), dtype=float).reshape(-1, dim)
        is_finite = np.isfinite(matrix).all(axis=1)
        return rows[is_finite].reset_index(drop=True), matrix[is_finite]

    def points(self):
        return self.valid("points", 16)

    def samples(self):
        rows, features = self.valid("labeled_points", 10, "isfinite(label)")
        return rows, features, rows.label.to_numpy()

    def centers(self, center_set: str) -> np.ndarray:
        rows = self.rows(
            f"SELECT center FROM centers WHERE center_set = '{center_set}' ORDER BY cluster_no"
        )
        return np.array([center for (center,) in rows])


def assert_rows(actual, expected, rel: float = 1e-8, absolute: float = 1e-10) -> None:
    """Assert that rows match in any order, with a tolerance for floats. An expected NaN is treated as null."""
    actual = [
        tuple(row)
        for row in (actual.collect() if isinstance(actual, DataFrame) else actual)
    ]
    expected = [tuple(map(_normalize_value, row)) for row in expected]
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_order), sorted(expected, key=_order)
    ):
        assert _is_close(
            actual_row, expected_row, rel, absolute
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, data: DataFolder, statement: str) -> None:
    expected = data.sql(statement)
    assert result_df.columns == list(expected.columns)
    assert_rows(result_df, expected.fetchall(), rel=1e-7, absolute=1e-9)


def find_query(name: str):
    modules = pkgutil.walk_packages(densefit.plans.__path__, "densefit.plans.")
    candidates = {
        getattr(importlib.import_module(module.name), name, None) for module in modules
    }
    (query,) = [
        function
        for function in candidates
        if function and function.__module__.startswith("densefit.plans")
    ]
    return query


def create_points_df(spark: SparkSession, vectors, ids=None) -> DataFrame:
    vectors = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    ids = range(len(vectors)) if ids is None else map(int, ids)
    return spark.createDataFrame(
        list(zip(ids, vectors)), "id long, features array<double>"
    )


def create_samples_df(spark: SparkSession, features, labels, groups=None) -> DataFrame:
    groups = [0] * len(labels) if groups is None else list(groups)
    rows = zip(
        range(len(labels)),
        groups,
        np.asarray(features, float).tolist(),
        map(float, labels),
    )
    return spark.createDataFrame(
        list(rows), "id long, g long, features array<double>, label double"
    )


def to_center_matrix(rows, k: int) -> np.ndarray:
    """Pivot ``coordinate`` values into a matrix indexed by ``cluster_no`` and ``dim``."""
    sorted_rows = sorted(rows, key=lambda row: (row.cluster_no, row.dim))
    return np.array([row.coordinate for row in sorted_rows], dtype=float).reshape(k, -1)


def read_folder_bytes(folder: Path) -> bytes:
    """Concatenate the contents of a directory's non-hidden files in filename order."""
    return b"".join(
        file.read_bytes()
        for file in sorted(folder.iterdir())
        if file.name[0] not in "._"
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    value = value.tolist() if isinstance(value, (np.generic, np.ndarray)) else value
    return None if isinstance(value, float) and math.isnan(value) else value


def _order(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _is_close(actual, expected, rel: float, absolute: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, absolute) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=absolute)
    return actual == expected
