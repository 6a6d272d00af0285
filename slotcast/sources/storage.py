"""Utilities for writing tables and materializing intermediate results that survive executor loss."""

import logging
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from slotcast.sources.files import Folder, ScratchFolder

T = TypeVar("T")

_REPLACED = "_replaced"
# IDs are random hex strings: zstd halves their size, while Spark's default codec saves nothing.
_CODEC = "zstd"

_log = logging.getLogger(__name__)
_scratch_in_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return this library's subdirectory of the cluster's ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="slotcast-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/slotcast"


def output_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return a job's output path: ``out_dir`` if given, else a new path in the shared folder."""
    folder = out_dir or f"{shared_folder(spark)}/{job_name}-{uuid4().hex}"
    _log.info("Writing to %s", folder)
    return folder


@contextmanager
def staged_replace(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to. Its contents end up at ``path`` if the block succeeds.

    Existing data is never deleted. It stays in place while the new data is staged, so a failed
    write leaves it intact, and is then archived to ``_replaced/<name>/<version>`` in the parent
    directory, which readers ignore. Assumes a single writer.
    """
    target = Folder(spark, path)
    if not target.exists():
        yield path
        return
    parent, _, name = target.uri().rpartition("/")
    archive = f"{parent}/{_REPLACED}/{name}"
    staging = ScratchFolder(spark, f"{parent}/{_REPLACED}")
    try:
        yield f"{staging.path}/{name}"
        version = (
            max(
                map(int, filter(str.isdecimal, Folder(spark, archive).names())),
                default=0,
            )
            + 1
        )
        target.move_to(f"{archive}/{version}")
        Folder(spark, f"{staging.path}/{name}").move_to(path)
        _log.info("The earlier %s is kept in %s/%d", name, archive, version)
    finally:
        staging.discard()


def write_files(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a Parquet table to ``path``, replacing any existing one via :func:`staged_replace`."""
    with staged_replace(rows.sparkSession, path) as write_path:
        rows.write.partitionBy(*partition_by).parquet(write_path, compression=_CODEC)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the Parquet table at ``path`` and return a DataFrame that reads from it."""
    write_files(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to ``<folder>/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, in_parallel(spark, writes), strict=True))


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table in the shared folder and read it back.

    This truncates the lineage like ``checkpoint()``, but the copy is columnar and has a known
    size, so downstream steps can prune columns and choose join strategies from accurate statistics.
    """
    spark = rows.sparkSession
    scratch = ScratchFolder(spark, shared_folder(spark))
    if (scope := _scratch_in_scope.get()) is not None:
        scope.append(scratch)
    rows.write.mode("append").parquet(scratch.path, compression=_CODEC)
    return spark.read.schema(rows.schema).parquet(scratch.path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return in_parallel(dfs[0].sparkSession, [partial(materialize, df) for df in dfs])


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch tables created inside the block on exit. Required for long-running jobs."""
    scratch_folders: list[ScratchFolder] = []
    token = _scratch_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for scratch in scratch_folders:
            scratch.discard()


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_df())


def in_parallel(spark: SparkSession, actions: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not idle the cluster."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
