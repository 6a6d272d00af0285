"""Persistent table of teaching events, refreshed incrementally from the edit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, isnull, lit, xxhash64

from slotcast.functions.times import timestamp_literal
from slotcast.settings import TIME_ZONE
from slotcast.sources.keyed_table import KeyedTable
from slotcast.sources.schemas import SLOT_KEY
from slotcast.sources.storage import materialize, scratch_scope
from slotcast.sources.tables import empty_table
from slotcast.timetable.changes import distinct_changes
from slotcast.timetable.events import build_teaching_events
from slotcast.timetable.model import Timetable, normalize_slot_rows, filter_by_slots

_SCHEMA = """
    set_id string, slot_id bigint, start_time timestamp_ntz, duration int,
    finish_time timestamp_ntz, start_utc timestamp_ntz, finish_utc timestamp_ntz, room_id string,
    class_id string, classification_name string, mod_grp_code string, module_ids string,
    dept_id string, lecturer_ids string, refreshed boolean, event_date date"""
_APPLIED_EDITS_SCHEMA = "set_id string, slot_id bigint, n_edits bigint, digest bigint"


class EventStore:
    """Stores teaching events, partitioned by local ``event_date``, and tracks applied edits.

    ``refreshed`` is true for rows written by a refresh and false for rows from the last rebuild.
    Progress through the log is tracked by a digest of each slot's applied edits, not by timestamp,
    so late-arriving edits are always applied and future-dated edits do not block others.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        # Cluster by weekday: a weekly slot's events share one and differ only in their timestamps.
        self._table = KeyedTable(
            spark,
            path,
            _SCHEMA,
            SLOT_KEY,
            ["event_date"],
            gather_by="weekday(event_date)",
        )
        self._applied = KeyedTable(
            spark, f"{path}/applied_edits", _APPLIED_EDITS_SCHEMA, SLOT_KEY
        )

    def read(self) -> DataFrame:
        """Return the stored events. Filtering on ``event_date`` enables partition pruning."""
        return self._table.read()

    def applied_edits(self) -> DataFrame:
        """Return the count (``n_edits``) and digest of the distinct edits applied to each slot."""
        return self._applied.read()

    def rebuild(
        self, events: DataFrame, applied_edits: DataFrame | None = None
    ) -> None:
        """Overwrite the table with ``events``. Later refreshes skip the ``applied_edits``."""
        self._table.replace(_add_storage_columns(events, refreshed=False))
        empty = empty_table(self._spark, _APPLIED_EDITS_SCHEMA)
        self._applied.replace(
            empty if applied_edits is None else _compute_edit_digests(applied_edits)
        )

    def refresh(
        self, timetable: Timetable, changes: DataFrame, time_zone: str = TIME_ZONE
    ) -> None:
        """Recompute and replace events only for slots with unapplied edits.

        Events are committed before digests, so a refresh interrupted between the two commits can
        safely be rerun.
        """
        with scratch_scope():
            digests = _compute_edit_digests(changes)
            edited_slots = materialize(
                digests.join(self._applied.read(), digests.columns, "anti")
            )
            if not edited_slots.isEmpty():
                events = build_teaching_events(
                    filter_by_slots(timetable, edited_slots), time_zone
                )
                self._table.merge(
                    _add_storage_columns(events, refreshed=True), cleared=edited_slots
                )
                self._applied.merge(edited_slots)


def filter_edits_before(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return edits whose ``changed_on`` is null or before the wall-clock time ``cutoff``."""
    return changes.filter(
        isnull("changed_on") | (col("changed_on") < timestamp_literal(cutoff))
    )


def _compute_edit_digests(changes: DataFrame) -> DataFrame:
    edits = normalize_slot_rows(distinct_changes(changes))
    digest = bit_xor(xxhash64(*edits.columns)).alias("digest")
    return edits.groupBy(*SLOT_KEY).agg(count("*").alias("n_edits"), digest)


def _add_storage_columns(events: DataFrame, refreshed: bool) -> DataFrame:
    return events.withColumns(
        {"refreshed": lit(refreshed), "event_date": col("start_time").cast("date")}
    )
