"""Build capture service booking requests from events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, struct

from slotcast.functions.naming import recording_name
from slotcast.functions.times import recording_end
from slotcast.settings import RECOVERY_MINUTES


def with_recording_end(
    events: DataFrame, recovery_minutes: int = RECOVERY_MINUTES
) -> DataFrame:
    """Add ``end_utc``, the end time of the event's recording."""
    return events.withColumn("end_utc", recording_end("finish_utc", recovery_minutes))


def build_requests(events: DataFrame) -> DataFrame:
    """Add ``name``, ``is_broadcast`` and ``recorder_settings`` to events with a ``recorder_id``."""
    recorder = struct(
        "recorder_id",
        lit(False).alias("suppress_primary"),
        lit(False).alias("suppress_secondary"),
    )
    return events.withColumns(
        {
            "name": recording_name("module_ids", "room_id", "start_time"),
            "is_broadcast": lit(False),
            "recorder_settings": array(recorder),
        }
    )
