"""Tests for scratch tables and KeyedTable."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from slotcast.sources.keyed_table import KeyedTable
from slotcast.sources.storage import (
    materialize_all,
    scratch_scope,
    shared_folder,
    write_table,
)
from slotcast.sources.tables import save_snapshot
from tests.support import table, collect_tuples

SCHEMA = "key string, value int"


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in materialize_all(spark.range(1))
        ]
        assert all(file.exists() for file in files)
    assert all(
        file.is_relative_to(urlparse(shared_folder(spark)).path) for file in files
    )
    assert not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared/slotcast"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_snapshot_cannot_overwrite_source(spark, tmp_path):
    with pytest.raises(ValueError, match="never overwritten"):
        save_snapshot(spark, str(tmp_path), f"file:{tmp_path}/", folders=spark.range(1))


def test_overwrite_archives_previous_files(spark, tmp_path):
    (tmp_path / "run_id=1").mkdir()
    (tmp_path / "run_id=1" / "notes.txt").write_text("someone else's")

    first_df = write_table(spark.range(2), f"{tmp_path}/run_id=1")
    second_df = write_table(
        first_df.selectExpr("id + 10 AS id"), f"{tmp_path}/run_id=1/"
    )

    assert collect_tuples(second_df) == [(10,), (11,)]
    assert collect_tuples(spark.read.parquet(str(tmp_path))) == [(10, 1), (11, 1)]
    (archive_dir,) = (tmp_path / "_replaced").iterdir()
    assert (archive_dir / "1" / "notes.txt").read_text() == "someone else's"
    assert sorted(pq.read_table(archive_dir / "2")["id"].to_pylist()) == [0, 1]


def test_failed_write_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(2), f"{tmp_path}/numbers")
    failing_df = spark.range(4).selectExpr("IF(id = 3, raise_error('lost'), id) AS id")
    with pytest.raises(PySparkException):
        write_table(failing_df, f"{tmp_path}/numbers")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/numbers")) == [(0,), (1,)]
    assert not any((tmp_path / "_replaced").iterdir())


def test_merge_upserts_deletes_and_compacts(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_parts=2)
    assert collect_tuples(keyed_table.read()) == []

    keyed_table.replace(
        table(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)])
    )
    keyed_table.merge(
        table(spark, SCHEMA, [("a", 6), (None, 7)]),
        cleared=table(spark, SCHEMA, [("b",)]),
    )
    assert collect_tuples(keyed_table.read()) == [(None, 7), ("a", 6), ("c", 5)]

    keyed_table.merge(table(spark, SCHEMA, [("b", 8)]))
    assert collect_tuples(keyed_table.read()) == [
        (None, 7),
        ("a", 6),
        ("b", 8),
        ("c", 5),
    ]
    assert len({Path(file).parent for file in keyed_table.read().inputFiles()}) == 1
    assert len(keyed_table.unused_parts()) == 3


def test_read_matching_prunes_unrelated_buckets(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], bucket_by=["key"], bucket_rows=10
    )
    keyed_table.merge(table(spark, SCHEMA, [(f"k{n}", n) for n in range(100)]))
    keyed_table.merge(table(spark, SCHEMA, [(f"k{n}", -n) for n in range(30)]))
    lookup_keys = [("k7",), ("k70",)]
    files = list(tmp_path.rglob("*.parquet"))
    unrelated_files = [
        f for f in files if not {"k7", "k70"} & set(pq.read_table(f)["key"].to_pylist())
    ]
    # Corrupt the larger part's unrelated buckets so the read fails unless they are pruned.
    corrupted_files = [
        file for file in unrelated_files if file.parents[1].name.endswith("-16")
    ]
    for file in corrupted_files:
        file.write_bytes(b"not Parquet")

    assert len(corrupted_files) >= 12
    assert collect_tuples(
        keyed_table.read_matching(table(spark, "key string", lookup_keys))
    ) == [("k7", -7), ("k70", 70)]


def test_merge_is_idempotent_per_version_and_atomic(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    keyed_table.merge(
        table(spark, SCHEMA, [("a", 1)]), version=4, notes={"mark": "first"}
    )
    keyed_table.merge(
        table(spark, SCHEMA, [("a", 2)]), version=4, notes={"mark": "repeated"}
    )
    failing_df = spark.range(4).selectExpr(
        "'a' AS key", "IF(id = 3, raise_error('lost'), 3) AS value"
    )
    with pytest.raises(PySparkException):
        keyed_table.merge(failing_df, notes={"mark": "failed"})
    assert (collect_tuples(keyed_table.read()), keyed_table.notes()) == (
        [("a", 1)],
        {"mark": "first"},
    )
