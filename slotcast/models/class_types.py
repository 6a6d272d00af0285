"""Predict a slot's class type from its timetable features using naive Bayes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    floor,
    get,
    least,
    lit,
    regexp_replace,
)

from slotcast.functions.text import code_key
from slotcast.functions.times import minute_of_day
from slotcast.sources.schemas import BY_SLOT, SLOT_KEY
from slotcast.sources.storage import materialize
from slotcast.timetable.model import (
    filter_first_entry,
    filter_slot_type,
    normalize_slot_rows,
)

# Labelled slots whose id is a multiple of this are held out for model evaluation.
HOLD_OUT_EVERY = 5

_N_HASHED_FEATURES = 1 << 12


def build_slot_features(entries: DataFrame, classifications: DataFrame) -> DataFrame:
    """Return ``traits`` and ``label`` (null if unclassified) for each slot with a first entry."""
    labels = filter_slot_type(classifications).withColumn("label", col("class_key"))
    features = {
        "minutes": col("duration"),
        # Mask the teaching group's number, since only its type is predictive.
        "group": regexp_replace(code_key("mod_grp_code"), "[0-9]+", "#"),
        "entries": least("slot_total", lit(4)),
        "hour": floor(minute_of_day("start_time") / 60),
    }
    terms = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in features.items()
    ]
    first_entries = filter_first_entry(normalize_slot_rows(entries)).join(
        labels, ["set_key", "class_key"], "left"
    )
    # When first entries conflict, select features independently of the label to avoid leakage.
    return first_entries.groupBy(*BY_SLOT).agg(
        F.min("label").alias("label"), F.min(array(*terms)).alias("traits")
    )


def train(labelled_slots: DataFrame) -> PipelineModel:
    """Fit the pipeline in two passes over the slots: one to index labels, one to count features."""
    stages = [
        StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="traits", outputCol="features", numFeatures=_N_HASHED_FEATURES
        ),
        # Most hash buckets are empty, so full Laplace smoothing would suppress rare classes.
        NaiveBayes(labelCol="class", smoothing=0.01),
    ]
    return Pipeline(stages=stages).fit(labelled_slots)


def predict_class_types(slots: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted class as ``suggestion`` and its probability as ``confidence``."""
    labels = lit(model.stages[0].labels)
    scored = model.transform(slots.withColumnRenamed("label", "withheld"))
    return scored.withColumnRenamed("withheld", "label").select(
        *slots.columns,
        get(labels, col("prediction").cast("int")).alias("suggestion"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )


def suggest_for_unseen(entries: DataFrame, classifications: DataFrame) -> DataFrame:
    """Train a model and suggest class types for the ``unlabelled`` and held-out ``test`` slots.

    Returns an empty DataFrame if the training split is empty.
    """
    slots = materialize(
        build_slot_features(entries, classifications).selectExpr(
            *SLOT_KEY,
            f"""CASE WHEN label IS NULL THEN 'unlabelled'
                     WHEN slot_id % {HOLD_OUT_EVERY} = 0 THEN 'test'
                     ELSE 'train' END AS split""",
            "label",
            "traits",
        )
    )
    train_df = slots.filter("split = 'train'")
    unseen_df = slots.filter("split <> 'train'")
    if train_df.isEmpty():
        return train_df.selectExpr(
            "* EXCEPT (traits)", "label AS suggestion", "0D AS confidence"
        )
    return predict_class_types(unseen_df, train(train_df)).drop("traits")
