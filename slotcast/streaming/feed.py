"""Streaming jobs over the event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, struct, when

from slotcast.functions.times import add_hours, to_utc
from slotcast.settings import DEFAULT_SETTINGS, ImportSettings
from slotcast.sources.feed import filter_valid_keys
from slotcast.sources.schemas import EVENT_KEY
from slotcast.streaming.base import UpsertJob


class CurrentEvents(UpsertJob):
    """Maintains the latest record per event, with first and last seen times and a row count."""

    key = EVENT_KEY
    schema = """
        set_id string, slot_id bigint, start_time timestamp_ntz, feed_id bigint, room_id string,
        duration int, finish_time timestamp_ntz, module_ids string, lecturer_ids string,
        first_seen timestamp_ntz, last_seen timestamp_ntz, n_rows bigint"""

    def transform(self, source: DataFrame) -> DataFrame:
        value_columns = [
            "room_id",
            "duration",
            "finish_time",
            "module_ids",
            "lecturer_ids",
        ]
        record = struct(col("as_of_utc").alias("last_seen"), "feed_id", *value_columns)
        return (
            filter_valid_keys(source)
            .groupBy(*EVENT_KEY)
            .agg(
                F.max(record).alias("newest"),
                F.min("as_of_utc").alias("first_seen"),
                count("*").alias("n_rows"),
            )
            .select("*", "newest.*")
        )


class MissedEvents(UpsertJob):
    """Tracks events no run could book because no snapshot had them within the look-ahead window.

    ``reason`` is ``seen_early`` or ``seen_late`` if the event was always observed too early or
    always too late, and ``between_runs`` otherwise.
    """

    key = EVENT_KEY
    schema = """
        set_id string, slot_id bigint, start_time timestamp_ntz, start_utc timestamp_ntz,
        reason string, first_seen timestamp_ntz, last_seen timestamp_ntz"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: ImportSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, path)
        self._settings = settings

    def transform(self, source: DataFrame) -> DataFrame:
        hours = self._settings.lookahead_hours
        start = col("start_utc")
        is_late = start < col("as_of_utc")
        is_early = (
            lit(False) if hours is None else start > add_hours("as_of_utc", hours)
        )
        reason = (
            when(bool_and(is_late), "seen_late")
            .when(bool_and(is_early), "seen_early")
            .when(bool_and(is_late | is_early), "between_runs")
        )
        return (
            filter_valid_keys(source)
            .withColumn("start_utc", to_utc("start_time", self._settings.time_zone))
            .groupBy(*EVENT_KEY, "start_utc")
            .agg(
                reason.alias("reason"),
                F.min("as_of_utc").alias("first_seen"),
                F.max("as_of_utc").alias("last_seen"),
            )
        )

    def result(self) -> DataFrame:
        return super().result().filter("reason IS NOT NULL")
