"""Streaming jobs over the timetable's edit log. Redelivered edits are deduplicated."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lag,
    lit,
    sort_array,
    timestamp_add,
)

from slotcast.functions.arrays import sorted_set
from slotcast.functions.times import add_hours, floor_to_minutes, seconds_between
from slotcast.operators.intervals import explode_by_day
from slotcast.operators.joins import lookup_join
from slotcast.settings import LOOKAHEAD_HOURS
from slotcast.sources.keyed_table import KeyedTable
from slotcast.sources.schemas import EVENT_KEY, SLOT_KEY
from slotcast.sources.storage import materialize
from slotcast.streaming.base import HistoryJob, StreamJob, UpsertJob
from slotcast.timetable.changes import distinct_changes, normalise_changes

# A gap longer than this between consecutive edits starts a new burst.
BURST_GAP_MINUTES = 30


class ChangeRates(UpsertJob):
    """Maintains exact counts of edits and distinct edited slots per clock hour, set and type."""

    key = ("window_start", "set_id", "change_data_type")
    schema = """
        window_start timestamp_ntz, set_id string, change_data_type string,
        n_changes bigint, n_slots bigint"""

    def transform(self, source: DataFrame) -> DataFrame:
        changes = normalise_changes(source.dropna(subset=["set_id", "changed_on"]))
        changes = changes.withColumn("window_start", floor_to_minutes("changed_on", 60))
        # Streaming does not support distinct counts, so deduplicate slots per hour and count rows.
        edits = changes.dropDuplicates().select(*self.key, lit(True).alias("is_edit"))
        slots = (
            changes.filter("slot_id IS NOT NULL")
            .select(*self.key, "slot_id")
            .dropDuplicates()
        )
        return (
            edits.union(slots.select(*self.key, lit(False)))
            .groupBy(*self.key)
            .agg(
                count_if("is_edit").alias("n_changes"),
                count_if(~col("is_edit")).alias("n_slots"),
            )
        )


class EditBursts(HistoryJob):
    """Sessionizes each slot's edits into bursts, so the slot is rebooked once per burst.

    Edits in the same tumbling window of ``BURST_GAP_MINUTES`` always share a burst, so only one
    aggregate row per window is stored. A continuously edited slot produces 48 rows a day.
    """

    subject = SLOT_KEY
    fact_key = (*SLOT_KEY, "period")
    fact_schema = """
        set_id string, slot_id bigint, period timestamp_ntz, first_edit timestamp_ntz,
        last_edit timestamp_ntz, n_changes bigint, change_types array<string>"""
    schema = """
        set_id string, slot_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz,
        n_changes bigint, change_types array<string>"""

    def transform(self, source: DataFrame) -> DataFrame:
        period = floor_to_minutes("changed_on", BURST_GAP_MINUTES).alias("period")
        return (
            distinct_changes(source.dropna(subset=[*SLOT_KEY, "changed_on"]))
            .groupBy(*SLOT_KEY, period)
            .agg(
                F.min("changed_on").alias("first_edit"),
                F.max("changed_on").alias("last_edit"),
                count("*").alias("n_changes"),
                sorted_set("change_data_type").alias("change_types"),
            )
        )

    def derive(self, facts: DataFrame) -> DataFrame:
        slot_window = Window.partitionBy(*SLOT_KEY).orderBy("period")
        gap_seconds = seconds_between(lag("last_edit").over(slot_window), "first_edit")
        change_types = array_distinct(flatten(collect_set("change_types")))
        return (
            facts.withColumn("follows_pause", gap_seconds > BURST_GAP_MINUTES * 60)
            .withColumn("burst", count_if("follows_pause").over(slot_window))
            .groupBy(*SLOT_KEY, "burst")
            .agg(
                F.min("first_edit").alias("burst_start"),
                F.max("last_edit").alias("burst_end"),
                F.sum("n_changes").alias("n_changes"),
                sort_array(change_types).alias("change_types"),
            )
        )


class LateChangeAlerts(StreamJob):
    """Flags events whose slot was edited while they were within the import's look-ahead window.

    The streaming query only deduplicates edits. The join to events runs per micro-batch as a batch
    join, so skewed slots can be split, and the matches are added to the stored alerts.
    """

    schema = """
        set_id string, slot_id bigint, start_time timestamp_ntz, recorder_id string,
        n_changes bigint, first_change timestamp_ntz, last_change timestamp_ntz"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        events: DataFrame,
        lookahead_hours: int = LOOKAHEAD_HOURS,
    ) -> None:
        """Materialize the ``events`` to monitor, which must include ``recorder_id``."""
        super().__init__(spark, path)
        day = col("start_time").cast("date").alias("day")
        self._events = materialize(events.select(*EVENT_KEY, "recorder_id", day))
        self._alerts = KeyedTable(
            spark, f"{path}/table", self.schema, EVENT_KEY, bucket_by=EVENT_KEY
        )
        self._lookahead_hours = lookahead_hours

    def transform(self, source: DataFrame) -> DataFrame:
        return distinct_changes(source.dropna(subset=[*SLOT_KEY, "changed_on"]))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_alerts = materialize(self._add_up(self._hits(materialize(batch))))
        existing_alerts = self._alerts.read_matching(new_alerts.select(*EVENT_KEY))
        self._alerts.merge(
            self._add_up(new_alerts.unionByName(existing_alerts)), version=batch_id
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _hits(self, edits: DataFrame) -> DataFrame:
        """Return one alert row per edit and event of the same slot within the look-ahead window."""
        lookahead_end = add_hours("changed_on", self._lookahead_hours)
        edits = edits.withColumn(
            "beyond", timestamp_add("MICROSECOND", lit(1), lookahead_end)
        )
        # Include the day in the join key so an edit does not fan out to its slot's whole term.
        edits_by_day = explode_by_day(edits, ("changed_on", "beyond"))
        joined = lookup_join(edits_by_day, self._events, [*SLOT_KEY, "day"], "inner")
        return joined.filter(
            "start_time >= changed_on AND start_time < beyond"
        ).selectExpr(
            *EVENT_KEY,
            "recorder_id",
            "1L AS n_changes",
            "changed_on AS first_change",
            "changed_on AS last_change",
        )

    @staticmethod
    def _add_up(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(*EVENT_KEY).agg(
            F.max("recorder_id").alias("recorder_id"),
            F.sum("n_changes").alias("n_changes"),
            F.min("first_change").alias("first_change"),
            F.max("last_change").alias("last_change"),
        )
