"""Helpers for building test tables and comparing results."""

import contextlib
import io
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marquee.sources.tables import Table

# Engines may round the same score differently at the ninth decimal, and blended scores are rounded twice.
TOLERANCE = 3e-9


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_rows(data_dir: Path, table: Table, rows: Iterable[tuple] | pa.Table) -> None:
    """Append rows to a plain Parquet table in `data_dir` as a new part file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    # Write to a hidden file, which Spark ignores, so a running stream never reads a partial file.
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table.schema, rows),
        table_dir / f".{name}",
    )
    (table_dir / f".{name}").rename(table_dir / name)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan, including AQE changes if the DataFrame has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@contextlib.contextmanager
def recording_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        n_executions = status_store.executionsCount()
        return (
            status_store.executionsList(n_executions - 1, 1).head().executionId()
            if n_executions
            else -1
        )

    previous_id = get_last_execution_id()
    yield plans
    executions = map(
        status_store.execution, range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


@contextlib.contextmanager
def counting_rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows each stage in the block read from files."""
    sc, counts = spark._jsc.sc(), []

    def get_stage_ids() -> set[int]:
        sc.listenerBus().waitUntilEmpty()
        jobs = sc.statusStore().jobsList(None)
        stage_ids = {
            int(id_)
            for i in range(jobs.size())
            for id_ in jobs.apply(i).stageIds().mkString(" ").split()
        }
        # Spark evicts skipped stages from the status store early, so some IDs may have no record.
        return set(filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids))

    previous_ids = get_stage_ids()
    yield counts
    counts += [
        sc.statusStore().lastStageAttempt(id_).inputRecords()
        for id_ in get_stage_ids() - previous_ids
    ]


@contextlib.contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a `with` block."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each plain Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(
    actual: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that `actual` has the same schema and rows as the result of the SQL query."""
    assert_same_rows(actual, connection.sql(sql).to_arrow_table())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, including duplicates, ignoring row order and floating-point rounding."""
    actual, expected = _normalize_for_comparison(actual), _normalize_for_comparison(
        expected
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    mismatches = np.zeros(actual.num_rows, bool)
    for left, right in zip(actual.columns, expected.columns):
        mismatches |= left.is_null().to_numpy() != right.is_null().to_numpy()
        if pa.types.is_floating(left.type):
            mismatches |= ~np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-10,
                atol=TOLERANCE,
                equal_nan=True,
            )
        else:
            mismatches |= pc.not_equal(left, right).fill_null(False).to_numpy()
    examples = [
        table.filter(mismatches).slice(0, 3).to_pylist() for table in (actual, expected)
    ]
    assert (
        not mismatches.any()
    ), f"{mismatches.sum()} rows differ: {examples[0]} instead of {examples[1]}"


def _normalize_for_comparison(result: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow, stringify nested values and sort by all columns, floating-point columns last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = {
        name: (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_nested(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])
