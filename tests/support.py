"""Test helpers for building small input tables and comparing results."""

import inspect
import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecast.sources import folders
from closecast.sources.tables import SCHEMAS, table_path

FETCHED_AT = datetime(2024, 12, 31, 22)


def create_local_session() -> SparkSession:
    """Create a local SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("closecast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def to_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def add_rows(data_dir: str, name: str, rows: Iterable[dict]) -> None:
    """Append rows to an input table as one Parquet file. Missing columns default to null."""
    table_dir = table_path(data_dir, name)
    os.makedirs(table_dir, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    # Write to a hidden file and rename it atomically so a running stream never reads a partial file.
    pq.write_table(to_arrow_table(rows, SCHEMAS[name]), f"{table_dir}/.{file_name}")
    os.rename(f"{table_dir}/.{file_name}", f"{table_dir}/{file_name}")


def overwrite_table(data_dir: str, name: str, rows: Iterable[dict]) -> None:
    """Overwrite an input table created by ``add_rows`` with the given rows."""
    for path in Path(table_path(data_dir, name)).iterdir():
        pq.write_table(to_arrow_table([], SCHEMAS[name]), path)
    add_rows(data_dir, name, rows)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def weekdays(count: int, last: date = date(2024, 12, 30)) -> list[date]:
    """Return the latest ``count`` weekdays on or before ``last``, in ascending order."""
    days = (last - timedelta(offset) for offset in range(2 * count + 7))
    return [day for day in days if day.weekday() < 5][:count][::-1]


def make_bar(symbol: str, day: date, close: float | None, **overrides) -> dict:
    """Build a daily bar with open, high, low and volume derived from the close price."""
    base_price = 100.0 if close is None or not math.isfinite(close) else close
    prices = {
        "open_price": base_price - 0.5,
        "high_price": base_price * 1.01,
        "low_price": base_price - 1,
        "close_price": close,
    }
    volume = 1000 + int(7 * base_price)
    return {
        "symbol": symbol,
        "trade_date": day,
        **prices,
        "volume": volume,
        "fetched_at": FETCHED_AT,
        **overrides,
    }


def make_wave_bars(
    symbol: str, count: int, last: date = date(2024, 12, 30), seed: int = 0
) -> list[dict]:
    """Build bars whose close follows a noisy sine wave around 100, giving the model a learnable signal."""
    noise = np.random.default_rng(seed).normal(0, 0.3, count)
    closes = 100 + 20 * np.sin(np.arange(count) / 9 + seed) + noise
    return [
        make_bar(symbol, day, round(float(close), 2))
        for day, close in zip(weekdays(count, last), closes)
    ]


def run_job(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Run a job, passing ``out_dir`` if it writes files."""
    return (
        job(spark, data_dir, out_dir)
        if "out_dir" in inspect.signature(job).parameters
        else job(spark, data_dir)
    )


@contextmanager
def stopped_at(folder_suffix: str) -> Iterator[None]:
    """Inject and expect a failure after the matching folder is written but before it is marked as finished."""
    mark_finished = folders.mark_finished

    def fail_or_mark_finished(spark: SparkSession, folder: str) -> None:
        if folder.endswith(folder_suffix):
            raise RuntimeError("stopped by the test")
        mark_finished(spark, folder)

    with (
        mock.patch.object(folders, "mark_finished", fail_or_mark_finished),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def iter_executed_nodes(df: DataFrame) -> Iterator[tuple[str, str, dict[str, int]]]:
    """Run the query and yield the name, output columns and metrics of each node in the executed plan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, metrics, children = (
            node.nodeName().strip(),
            node.metrics(),
            node.children(),
        )
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            stack.append(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        stack += [children.apply(index) for index in range(children.size())]
        metric_names = (
            "numFiles",
            "numOutputRows",
            "shuffleRecordsWritten",
            "pythonNumRowsReceived",
        )
        available_names = filter(metrics.contains, metric_names)
        yield name, node.output().toString(), {
            key: metrics.apply(key).value() for key in available_names
        }


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def index_by_key(result: DataFrame | Iterable[dict], *keys: str) -> dict:
    """Index rows by key and assert that the key is unique. Single-column keys are scalars, not tuples."""
    rows = collect_rows(result)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    keys: Sequence[str],
):
    """Assert that both inputs have the same unique keys, columns and values, within floating-point tolerance."""
    actual_by_key = index_by_key(actual, *keys)
    expected_by_key = index_by_key(expected, *keys)
    assert actual_by_key.keys() == expected_by_key.keys()
    for key, row in actual_by_key.items():
        assert row.keys() == expected_by_key[key].keys()
        differences = {
            name: (row[name], value)
            for name, value in expected_by_key[key].items()
            if not _values_match(row[name], value)
        }
        assert not differences, f"{key}: {differences}"
