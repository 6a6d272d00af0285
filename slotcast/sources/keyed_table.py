"""Upserts and deletes on Parquet, which has no ``MERGE``."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct
from pyspark.sql.types import StructType

from slotcast.operators.joins import lookup_join, sparse_lookup_join
from slotcast.sources.files import Folder
from slotcast.sources.storage import materialize, write_files
from slotcast.sources.tables import empty_table


@dataclass(frozen=True)
class _Commit:
    version: int = -1
    parts: list[str] = field(default_factory=list)
    notes: dict[str, str] = field(default_factory=dict)


class KeyedTable:
    """A merge-on-read table whose upsert cost scales with the change, not the table size.

    Each write adds a Parquet folder under ``parts/`` and then lists the live parts in a manifest
    under ``commits/``. A key's rows come from the latest part that contains it. Partial writes are
    never visible, and once there are ``max_parts`` parts the next merge compacts them into one.
    Files are never deleted; see :meth:`unused_parts`. Assumes a single writer at a time.

    ``bucket_by`` columns must be functionally dependent on the key. If set, each part is
    hash-bucketed into enough folders to keep them within ``bucket_rows``. :meth:`read_matching`
    then reads at most one bucket per part for each lookup value, regardless of table size.

    ``gather_by`` is an SQL expression over ``partition_by``. Partitions with the same value are
    written by the same tasks, so similar rows stay co-located and compress well in the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        max_parts: int = 16,
        bucket_by: Sequence[str] = (),
        bucket_rows: int = 250_000,
        gather_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._partition_by = partition_by
        self._max_parts = max_parts
        self._bucket_by = bucket_by
        self._bucket_rows = bucket_rows
        self._gather_by = gather_by
        self._commits = Folder(spark, f"{path}/commits")

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""
        return self._live_rows(self._head().parts)

    def read_matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the rows that match the distinct ``lookup_keys`` on the ``bucket_by`` columns."""
        parts = self._head().parts
        bucket_expr = self._bucket(max(map(_count_buckets, parts), default=1))
        buckets = [
            bucket for (bucket,) in lookup_keys.select(bucket_expr).distinct().collect()
        ]
        return lookup_join(
            self._live_rows(parts, buckets), lookup_keys, self._bucket_by, "semi"
        )

    def notes(self) -> dict[str, str]:
        """Return the metadata stored with the latest commit."""
        return self._head().notes

    def annotate(self, notes: Mapping[str, str]) -> None:
        """Commit additional metadata without changing any rows."""
        head = self._head()
        self._commit(_Commit(head.version + 1, head.parts, {**head.notes, **notes}))

    def unused_parts(self) -> list[str]:
        """List the folders that a retention job may delete once no reader or writer is active."""
        unused = set(Folder(self._spark, f"{self._path}/parts").names()) - set(
            self._head().parts
        )
        return [f"{self._path}/parts/{part}" for part in sorted(unused)]

    def replace(self, df: DataFrame, notes: Mapping[str, str] | None = None) -> None:
        """Overwrite the table with ``df``."""
        part = self._write_part(df, partition_by=self._partition_by)
        self._commit(_Commit(self._head().version + 1, [part], dict(notes or {})))

    def merge(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        version: int | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows for its keys, and return the written rows.

        Args:
            df: The rows to upsert; a key may have multiple rows.
            cleared: Additional keys whose stored rows are deleted, even if absent from ``df``.
            version: The commit version, such as a streaming batch id. Replaying an already
                committed version leaves the table unchanged.
            notes: Metadata to commit atomically with the rows.
        """
        head = self._head()
        version = head.version + 1 if version is None else version
        # Write even for a replayed version: a stream saves its state only if its batch is consumed.
        part = self._write_part(df, cleared)
        if version > head.version:
            parts = [*head.parts, part]
            if len(parts) > self._max_parts:
                parts = [
                    self._write_part(
                        self._live_rows(parts), partition_by=self._partition_by
                    )
                ]
            self._commit(_Commit(version, parts, {**head.notes, **(notes or {})}))
        return self._live_rows([part])

    def _head(self) -> _Commit:
        names = self._commits.names()
        return (
            _Commit(**json.loads(self._commits.read(names[-1]))) if names else _Commit()
        )

    def _commit(self, commit: _Commit) -> None:
        content = json.dumps(asdict(commit)).encode()
        if not self._commits.publish(f"{commit.version:012d}.json", content):
            raise RuntimeError(
                f"Another writer committed version {commit.version} of {self._path}"
            )

    def _write_part(
        self,
        df: DataFrame,
        cleared: DataFrame | None = None,
        partition_by: Sequence[str] = (),
    ) -> str:
        part_df = df.to(StructType.fromDDL(self._schema)).withColumn("_live", lit(True))
        if cleared is not None:
            tombstones = cleared.select(*self._key, lit(False).alias("_live"))
            part_df = part_df.unionByName(tombstones, allowMissingColumns=True)
        part = uuid4().hex
        if self._bucket_by:
            part_df = materialize(part_df)
            n_buckets = 1 << (part_df.count() // self._bucket_rows).bit_length()
            part_df = part_df.withColumn("_bucket", self._bucket(n_buckets))
            part = f"{part}-{n_buckets}"
            partition_by = ["_bucket", *partition_by]
        # Rebalance to avoid small files while still splitting oversized partitions.
        if partition_by and self._gather_by:
            with_rebalance_key = part_df.withColumn("_gather", expr(self._gather_by))
            part_df = with_rebalance_key.hint("rebalance", "_gather").drop("_gather")
        elif partition_by:
            part_df = part_df.hint("rebalance", *partition_by)
        write_files(part_df, f"{self._path}/parts/{part}", partition_by)
        return part

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(F.hash(*self._bucket_by), lit(n_buckets))

    def _read_part(
        self, part: str, part_index: int, buckets: Sequence[int] | None
    ) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, _live boolean, _bucket int")
        df = reader.parquet(f"{self._path}/parts/{part}")
        if buckets is not None:
            n_buckets = _count_buckets(part)
            df = df.filter(
                col("_bucket").isin({bucket % n_buckets for bucket in buckets})
            )
        # Wrap the key columns in a struct for null-safe equality.
        return df.withColumns({"_key": struct(*self._key), "_part": lit(part_index)})

    def _live_rows(
        self, parts: Sequence[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        empty_df = empty_table(self._spark, self._schema)
        if not parts:
            return empty_df
        part_dfs = [
            self._read_part(part, index, buckets) for index, part in enumerate(parts)
        ]
        df = reduce(DataFrame.unionByName, part_dfs).filter("_live")
        if len(part_dfs) > 1:
            changes = reduce(DataFrame.unionByName, part_dfs[1:])
            latest_parts = changes.groupBy("_key").agg(F.max("_part").alias("_newest"))
            df = sparse_lookup_join(df, latest_parts, "_key").filter(
                "_newest IS NULL OR _part = _newest"
            )
        return df.select(*empty_df.columns)


def _count_buckets(part: str) -> int:
    return int(part.rpartition("-")[2])
