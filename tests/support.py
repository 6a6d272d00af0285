"""Test helpers for building small DataFrames and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory
from typing import Any, NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.session import build_session
from slotcast.sources.schemas import TABLE_SCHEMAS

Record = dict[str, Any]


def start_session() -> SparkSession:
    """Start a local SparkSession.

    Small memory pages and a small JVM young generation suit thousands of tiny tasks.
    """
    java_options = "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m"
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": java_options,
    }
    return build_session("local[*]", settings)


def parse_time(text: str) -> datetime:
    """Parse ``MM-DD HH:MM`` as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def _to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple] = ()
) -> DataFrame:
    """Create a DataFrame given a DDL schema or a source table name. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def collect_records(df: DataFrame) -> list[Record]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_records(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class ShuffleMetrics(NamedTuple):
    """Total shuffle records and bytes written, and the maximum shuffle records read by one task."""

    rows: int
    size: int
    rows_of_a_task: int


def measure_shuffle(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, ShuffleMetrics]:
    """Run ``action`` and return its result and shuffle metrics, read from a temporary event log."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with TemporaryDirectory() as log_dir:
        uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), uri, conf, context.hadoopConfiguration()
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            result = action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open(encoding="utf-8") as log_file:
            task_metrics = [
                metrics
                for line in log_file
                if (metrics := json.loads(line).get("Task Metrics"))
            ]
    write_metrics = [metrics["Shuffle Write Metrics"] for metrics in task_metrics]
    return result, ShuffleMetrics(
        sum(metrics["Shuffle Records Written"] for metrics in write_metrics),
        sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics),
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        ),
    )


def assert_same_rows(actual: list[Record], expected: list[Record]) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point summation error."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        if actual_row != expected_row and not all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ):
            raise AssertionError(
                f"{len(actual)} rows for {len(expected)}; got\n{actual_row}\nfor\n{expected_row}"
            )
    assert len(actual) == len(expected)


def _sort_key(row: Record) -> str:
    return repr(
        [
            round(value, 3) if isinstance(value, float) else value
            for value in row.values()
        ]
    )


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected
