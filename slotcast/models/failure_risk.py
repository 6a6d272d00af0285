"""Predict recording failure risk using logistic regression on session and recorder features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from slotcast.catalog.model import captures_audio, has_failed, has_length
from slotcast.functions.arrays import id_set
from slotcast.operators.joins import lookup_join
from slotcast.sources.schemas import OUT_OF_ORDER_STATES
from slotcast.sources.storage import materialize

# Durations above this are more likely data errors than real recordings.
_MAX_DURATION_HOURS = 8

_RECORDER_FEATURES = (
    "is_unknown",
    "is_out_of_order",
    "is_silent",
    "has_idle_device",
    "uses_tape",
)
FEATURES = (*_RECORDER_FEATURES, "is_broadcast", "hours", "has_odd_length")


def build_session_features(sessions: DataFrame, recorders: DataFrame) -> DataFrame:
    """Build ``features`` and the ``failed`` label for sessions with a start time and a recorder.

    ``failed`` is null unless the session is complete. Recorder features are averaged over the
    session's recorders.
    """
    recorder_features = recorders.select(
        "recorder_id",
        col("state").isin(*OUT_OF_ORDER_STATES).alias("is_out_of_order"),
        (~captures_audio()).alias("is_silent"),
        expr("exists(devices, d -> NOT d.is_capturing) AS has_idle_device"),
        expr("exists(devices, d -> d.device_type IN ('DV', 'HDV')) AS uses_tape"),
    )
    hours = when(has_length(), F.round(col("duration_s") / 3600, 1))
    session_recorders = sessions.filter("start_utc IS NOT NULL").select(
        "session_id",
        "state",
        "start_utc",
        when(col("state") == "Complete", has_failed()).alias("failed"),
        "is_broadcast",
        when(hours <= _MAX_DURATION_HOURS, hours).alias("hours"),
        explode(id_set("recorder_ids")).alias("recorder_id"),
    )
    features_df = (
        lookup_join(session_recorders, recorder_features, "recorder_id")
        .withColumn("is_unknown", col("is_silent").isNull())
        .groupBy(*session_recorders.columns[:-1])
        .agg(
            *(avg(col(name).cast("double")).alias(name) for name in _RECORDER_FEATURES)
        )
        .withColumn("has_odd_length", col("hours").isNull())
    )
    features = array(*(zeroifnull(col(name).cast("double")) for name in FEATURES))
    return features_df.select(
        "session_id", "state", "start_utc", "failed", features.alias("features")
    )


def train(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model on sessions with a known outcome.

    Sessions with identical features and label are aggregated into one weighted example, so the
    optimizer iterates over a small table regardless of history size. One synthetic failure and one
    success act as a prior, keeping the model defined for a site with no examples of either.
    """
    observed = (
        features_df.filter("failed IS NOT NULL").groupBy("features", "failed").count()
    )
    prior = features_df.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), len(FEATURES)), col("id") == 1, lit(1)
    )
    examples = materialize(observed.union(prior)).select(
        array_to_vector("features").alias("features"),
        col("failed").cast("double").alias("label"),
        "count",
    )
    return LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(examples)


def score(features_df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add each session's ``risk`` of failure, from 0 to 1."""
    scored = model.transform(
        features_df.withColumn("features", array_to_vector("features"))
    )
    risk = vector_to_array("probability")[1].alias("risk")
    return scored.select(*features_df.drop("features").columns, risk)
