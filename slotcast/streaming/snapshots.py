"""Incremental import of event feed snapshots, regardless of how they are split across files."""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from slotcast.catalog.model import Catalog
from slotcast.functions.times import timestamp_literal
from slotcast.operators.intervals import UTC_SPAN
from slotcast.plans.importer import ImportRun
from slotcast.plans.store import ImportStore
from slotcast.plans.submit import Submission
from slotcast.settings import DEFAULT_SETTINGS, ImportSettings
from slotcast.sources.files import Folder
from slotcast.sources.schemas import EVENT_KEY, TABLE_SCHEMAS
from slotcast.sources.storage import write_table
from slotcast.streaming.base import StreamJob

_log = logging.getLogger(__name__)

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"
_MAX_SNAPSHOTS_PER_RUN = 500


class SnapshotImport(StreamJob):
    """Books each event once and never withdraws a booking.

    Micro-batches are staged first. A snapshot is imported once no unread file contains rows for it
    or for an earlier snapshot, so results do not depend on batch size. A run imports the ready
    snapshots together and is labelled with the last one, so replaying a batch is a no-op even if
    other jobs write to the store.

    Rows that arrive after their snapshot was imported cause the runs from that snapshot onward to
    be reprocessed. If submission of those runs has begun or another job depends on them, a warning
    is logged and the rows are skipped until a later snapshot includes them.
    """

    label = "snapshots-"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        read_feed: Callable[[], DataFrame],
        catalog: Catalog,
        settings: ImportSettings = DEFAULT_SETTINGS,
    ) -> None:
        """``read_feed`` returns all feed rows landed so far; only ``as_of_utc`` is read."""
        super().__init__(spark, f"{path}/{self.label}stream")
        self._runs = ImportStore(spark, path)
        self._batches = Folder(spark, f"{self.path}/batches")
        self._list_landed = read_feed
        self._catalog = catalog
        self._settings = settings

    def store(self, batch: DataFrame, batch_id: int) -> None:
        staged = write_table(batch, f"{self.path}/staged/{batch_id}")
        min_as_of, max_as_of = staged.agg(
            F.min("as_of_utc"), F.max("as_of_utc")
        ).first()
        if min_as_of is not None:
            # Write the marker after the rewind, so a crash in between retries the rewind.
            marker = f"{batch_id}.{max_as_of:{_TIMESTAMP_FORMAT}}"
            if marker not in self._batches.names():
                self._rewind(min_as_of)
                self._batches.publish(marker)
        while ready := self._ready_snapshots():
            feed, snapshot_times = ready
            label = f"{self.label}{snapshot_times[-1]:{_TIMESTAMP_FORMAT}}"
            run = ImportRun(self._runs, self._catalog, self._settings, label=label)
            self._import(run, feed, snapshot_times)

    def result(self) -> DataFrame:
        return self._runs.read("outcomes", [*self._own_runs()]).drop("run_id")

    def _import(
        self, run: ImportRun, feed: DataFrame, snapshot_times: list[datetime]
    ) -> None:
        run.import_snapshots(feed)

    def _own_runs(self) -> dict[int, datetime]:
        """Map each of this stream's run IDs to the timestamp of its last snapshot."""
        timestamps = self._runs.labelled(self.label)
        return {
            run_id: datetime.strptime(ts, _TIMESTAMP_FORMAT)
            for run_id, ts in timestamps.items()
        }

    def _rewind(self, as_of: datetime) -> None:
        stale_runs = [
            run_id
            for run_id, max_as_of in self._own_runs().items()
            if max_as_of >= as_of
        ]
        if not stale_runs:
            return
        has_dependent_runs = stale_runs != self._runs.runs()[-len(stale_runs) :]
        if has_dependent_runs or Submission(self.spark, self._runs).has_begun(
            stale_runs[0]
        ):
            _log.warning(
                "Rows of the snapshot of %s landed too late to be imported", as_of
            )
            return
        for run_id in reversed(stale_runs):
            self._runs.reopen(run_id)

    def _ready_snapshots(self) -> tuple[DataFrame, list[datetime]] | None:
        """Return the rows and timestamps of the next fully staged snapshots, or ``None``."""
        last_imported = max(self._own_runs().values(), default=datetime.min)
        markers = (name.split(".") for name in self._batches.names())
        batch_ids = [
            b
            for b, ts in markers
            if datetime.strptime(ts, _TIMESTAMP_FORMAT) > last_imported
        ]
        if not batch_ids:
            return None
        as_of = col("as_of_utc")
        is_pending = as_of > timestamp_literal(last_imported)
        reader = self.spark.read.schema(TABLE_SCHEMAS["event_feed"])
        staged = reader.parquet(*(f"{self.path}/staged/{b}" for b in batch_ids)).filter(
            is_pending
        )
        landed = (
            self._list_landed().filter(is_pending).select(as_of, lit(1).alias("unread"))
        )
        unread_counts = (
            landed.union(staged.select(as_of, lit(-1))).groupBy(as_of).sum("unread")
        )
        candidates = (
            unread_counts.orderBy(as_of).limit(_MAX_SNAPSHOTS_PER_RUN).collect()
        )
        ready = [ts for ts, _ in takewhile(lambda row: row[1] <= 0, candidates)]
        return (
            (staged.filter(as_of <= timestamp_literal(ready[-1])), ready)
            if ready
            else None
        )


class BookingSync(SnapshotImport):
    """Also withdraws an upcoming booking when its event is removed or changes room or duration.

    The freed time is available to any event, so changed, reinstated and previously blocked events
    are all considered for it.
    """

    label = "sync-"

    def result(self) -> DataFrame:
        """Return the full booking history, with each withdrawal's snapshot time and ``reason``."""
        bookings = super().result().filter("status = 'scheduled'")
        withdrawals = self._runs.read("withdrawals", [*self._own_runs()])
        booking_key = [*EVENT_KEY, "booked_as_of"]
        bookings = bookings.withColumnRenamed("as_of_utc", "booked_as_of")
        bookings = bookings.join(withdrawals, booking_key, "left")
        return bookings.select(
            *booking_key, "recorder_id", *UTC_SPAN, "withdrawn_as_of", "reason"
        )

    def _import(
        self, run: ImportRun, feed: DataFrame, snapshot_times: list[datetime]
    ) -> None:
        # Bookings made more than one look-ahead window ago have started and cannot be withdrawn.
        hours = self._settings.lookahead_hours
        cutoff = (
            datetime.min
            if hours is None
            else snapshot_times[0] - timedelta(hours=hours)
        )
        recent_runs = [
            run_id
            for run_id, max_as_of in self._own_runs().items()
            if max_as_of >= cutoff
        ]
        run.sync_snapshots(feed, snapshot_times, recent_runs)
