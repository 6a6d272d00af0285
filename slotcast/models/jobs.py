"""Model training and scoring jobs."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from slotcast.functions.times import timestamp_literal
from slotcast.models import class_types, failure_risk, room_clusters
from slotcast.sources.storage import output_folder, staged_replace
from slotcast.sources.tables import read_tables
from slotcast.timetable.events import build_teaching_events
from slotcast.timetable.model import scan_timetable

# Sessions starting at or after this UTC time are held out to evaluate the failure model.
HOLD_OUT_START = datetime(2024, 3, 25)

_FAILURE_MODEL = "failure_model"


def recording_failure_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hold_out_from: datetime = HOLD_OUT_START,
) -> DataFrame:
    """Train and save the failure risk model, then score held-out and upcoming sessions."""
    tables = read_tables(spark, data_dir, "sessions", "recorders")
    features_df = failure_risk.build_session_features(*tables)
    is_held_out = col("start_utc") >= timestamp_literal(hold_out_from)
    model = failure_risk.train(features_df.filter(~is_held_out))
    with staged_replace(
        spark, f"{output_folder(spark, out_dir, 'models')}/{_FAILURE_MODEL}"
    ) as path:
        model.save(path)

    split = when(col("state") == "Scheduled", "upcoming").when(
        col("failed").isNotNull() & is_held_out, "test"
    )
    unseen_df = features_df.withColumn("split", split).filter("split IS NOT NULL")
    return failure_risk.score(unseen_df, model).select(
        "session_id", "split", "failed", "risk"
    )


def score_bookings(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score each scheduled session's failure risk with the model saved in ``out_dir``."""
    sessions, recorders = read_tables(spark, data_dir, "sessions", "recorders")
    features_df = failure_risk.build_session_features(
        sessions.filter("state = 'Scheduled'"), recorders
    )
    model = LogisticRegressionModel.load(f"{out_dir}/{_FAILURE_MODEL}")
    return failure_risk.score(features_df, model).select(
        "session_id", "start_utc", "risk"
    )


def class_type_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a class type for each unclassified slot, which the view would otherwise drop."""
    tables = read_tables(spark, data_dir, "timetable", "classifications")
    return class_types.suggest_for_unseen(*tables)


def room_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rooms by their teaching hours, to plan technician shifts and maintenance."""
    events = build_teaching_events(scan_timetable(spark, data_dir), with_lists=False)
    return room_clusters.cluster_rooms(room_clusters.build_usage_profiles(events))
