"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotcast.sources.keyed_table import KeyedTable
from slotcast.sources.storage import materialize, scratch_scope


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in one directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformation. Each micro-batch contains only the changed rows."""
        return source

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark may replay it after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"1 minute"``) or ``availableNow``."""

        def store_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.store(batch, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(store_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: DataFrame) -> DataFrame:
        """Process all new data since the last checkpoint and return the :meth:`result`."""
        self.start(source).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """Upserts a streaming aggregate's changed rows into a table with this schema and key."""

    schema: str
    key: Sequence[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = KeyedTable(spark, f"{path}/table", self.schema, self.key)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._table.merge(batch, version=batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class HistoryJob(StreamJob):
    """Stores facts per ``subject`` key and recomputes a key's output whenever it gets a new fact.

    Use this when a late row can split or merge earlier results. Facts are stored in a table rather
    than in one state value per key, so a key's history does not have to fit in a single task.
    Each micro-batch reads only the buckets that contain its keys.
    """

    subject: Sequence[str]
    fact_key: Sequence[str]
    fact_schema: str
    schema: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._facts = KeyedTable(
            spark,
            f"{path}/facts",
            self.fact_schema,
            self.fact_key,
            bucket_by=self.subject,
        )
        self._table = KeyedTable(spark, f"{path}/table", self.schema, self.subject)

    @abstractmethod
    def derive(self, facts: DataFrame) -> DataFrame:
        """Compute the output rows from the full fact history of a set of ``subject`` keys."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_facts = self._facts.merge(batch, version=batch_id)
        affected_keys = materialize(new_facts.select(*self.subject).distinct())
        history = materialize(self._facts.read_matching(affected_keys))
        self._table.merge(self.derive(history), cleared=affected_keys, version=batch_id)

    def result(self) -> DataFrame:
        return self._table.read()
