"""Helpers for writing small test tables and comparing job output with expected rows."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamlens import definitions
from streamlens.sources.tables import SCHEMAS


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write tuples to a single Parquet file using the named source table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def get_batch_bytes(data_dir: str, table_name: str, n_batches: int) -> int:
    return Path(data_dir, f"{table_name}.parquet").stat().st_size // n_batches + 1


def read_text_lines(directory: Path) -> list[str]:
    """Return the sorted lines of all text part files under ``directory``."""
    texts = (file.read_bytes().decode() for file in directory.rglob("part-*"))
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return pa.table(conn.sql(sql))


def run_sql_definition(data_dir: str | Path, name: str) -> pa.Table:
    """Run the library's named ``.sql`` definition in DuckDB and return the result."""
    return query(data_dir, definitions.sql(name))


def to_sorted_rows(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples. Floats go last in the sort key as they may differ slightly."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        is_match = actual_row == expected_row or all(
            _is_close(*pair, tolerance) for pair in pairs
        )
        assert is_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(
    result_df: DataFrame, data_dir: str | Path, name: str
) -> None:
    actual = result_df.toArrow()
    expected = run_sql_definition(data_dir, name)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_ranks_within(
    values: Sequence[int], estimates: dict[float, int], rank_error: float
) -> None:
    """Assert quantile estimates are sorted, in range and within ``rank_error`` of the true rank."""
    sorted_values = sorted(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert sorted_values[0] <= estimate <= sorted_values[-1]
        assert (
            bisect_left(sorted_values, estimate)
            <= (quantile + rank_error) * len(sorted_values) + 1
        )
        assert (
            bisect_right(sorted_values, estimate)
            >= (quantile - rank_error) * len(sorted_values) - 1
        )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
