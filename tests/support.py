"""Test helpers for building small tables and comparing results regardless of row order."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentscope.plans.reference_sql import load_reference_sql
from rentscope.sources import files, schemas
from rentscope.sources.store import COPIED_LABEL, Store
from rentscope.sources.tables import create_literal_df


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted fields are null."""
    return create_literal_df(spark, rows, schemas.TABLE_SCHEMAS[table_name])


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def query_duckdb(input_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(input_dir).glob("*.parquet"):
            if path.stem in schemas.TABLE_SCHEMAS:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def run_reference_query(input_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``input_dir``."""
    return query_duckdb(input_dir, load_reference_sql(query_name))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    for name, actual_col, expected_col in zip(
        actual.column_names,
        _sort_rows(actual).columns,
        _sort_rows(expected).columns,
        strict=True,
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(
                    actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                )
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, first {mismatches[0]}"


def rmse(predicted: ArrayLike, actual: ArrayLike) -> float:
    return float(np.sqrt(np.mean(np.square(np.subtract(predicted, actual)))))


def read_logged_runs(spark: SparkSession, output_dir: str) -> list[Row]:
    """Return the runs that jobs appended to the experiment log in ``output_dir``."""
    return (
        Store(spark, output_dir, "model_runs")
        .read_labelled()
        .where(f"label != '{COPIED_LABEL}'")
        .collect()
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, including adaptive query execution (AQE) changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_before_publishing(*fragments: str) -> Iterator[None]:
    """Inject a failure just before the enclosed job commits the first path containing all ``fragments``, and expect it to raise."""
    original_rename = files.rename

    def failing_rename(spark: SparkSession, source: str, target: str) -> None:
        if all(fragment in target for fragment in fragments):
            raise OSError("stopped on purpose")
        original_rename(spark, source, target)

    with patch.object(files, "rename", failing_rename), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def _sort_rows(arrow_table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot misalign the rows being compared."""
    scalar_columns = [
        column for column in arrow_table.columns if not pa.types.is_nested(column.type)
    ]
    sort_keys = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    sort_keys += [
        pc.round(column, 5)
        for column in scalar_columns
        if pa.types.is_floating(column.type)
    ]
    key_table = pa.table({str(index): key for index, key in enumerate(sort_keys)})
    return arrow_table.take(
        pc.sort_indices(
            key_table, [(name, "ascending") for name in key_table.column_names]
        )
    )
