"""Helpers for comparing Spark results with reference SQL run on DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.crosscheck import sql_for
from duebook.sources.schemas import EXTRACTS


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run ``query`` on DuckDB against the extracts in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in EXTRACTS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(name)
        return connection.sql(query).to_arrow_table()


def _normalize_schema(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    """Return column names and types, treating both naive and timezone-aware timestamps as UTC."""
    return [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows of ``table`` as tuples, sorted by the non-float columns with nulls last."""

    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]

    table = table.cast(pa.schema(_normalize_schema(table)))
    float_mask = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _normalize_schema(actual) == _normalize_schema(expected)
    for left, right in zip(sorted_rows(actual), sorted_rows(expected)):
        assert left == right or all(map(_same_value, left, right)), f"{left} != {right}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(
    result: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> None:
    """Assert that ``result`` matches the output of the reference query ``name`` on ``data_dir``."""
    expected = run_sql(data_dir, sql_for(name))
    assert expected.num_rows, "these books give the job nothing to find"
    assert_same_table(
        result if isinstance(result, pa.Table) else result.toArrow(), expected
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns of ``df`` (all by default) as sorted tuples with nulls last."""
    return sorted_rows(df.select(*(columns or df.columns)).toArrow())
