"""Notes and captions, timed by either a session offset or an absolute timestamp."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    max_by,
    sort_array,
    struct,
    transform,
)

from slotcast.catalog.model import filter_calls
from slotcast.functions.times import seconds_between
from slotcast.operators.joins import lookup_join
from slotcast.operators.ordering import first_per_group, number_rows

# Transcripts are assembled in chunks of this many seconds.
_CHUNK_DURATION_S = 300


def with_offsets(annotations: DataFrame, sessions: DataFrame) -> DataFrame:
    """Derive missing ``offset_s`` from ``start_utc`` and add a ``session`` struct if matched."""
    session_times = sessions.selectExpr(
        "session_id", "struct(start_utc, duration_s) AS session"
    )
    elapsed = seconds_between("session.start_utc", "start_utc").cast("double")
    joined = lookup_join(annotations, session_times, "session_id")
    return joined.withColumn("offset_s", coalesce("offset_s", elapsed)).drop(
        "start_utc"
    )


def align_to_timeline(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return all notes and captions as created, with their ``position`` on the session timeline."""
    created = filter_calls(calls, "create_note", "create_caption").selectExpr(
        "call_id",
        "session_id",
        "replace(op, 'create_') AS kind",
        "text",
        "offset_s",
        "start_utc",
    )
    annotations = with_offsets(created.distinct(), sessions).selectExpr(
        "call_id",
        "session_id",
        "kind",
        "text",
        "offset_s",
        """CASE WHEN session IS NULL THEN 'unknown_session'
                WHEN offset_s IS NULL THEN 'no_time'
                WHEN offset_s < 0 THEN 'before_start'
                WHEN offset_s > session.duration_s THEN 'after_end'
                ELSE 'ok' END AS status""",
    )
    numbered = number_rows(
        annotations, ["session_id"], [asc_nulls_last("offset_s"), "call_id"]
    )
    position = expr("IF(status IN ('unknown_session', 'no_time'), NULL, position)")
    return numbered.select(*annotations.columns, position.alias("position"))


def replay_notes(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Replay create, edit, delete and visibility calls to get the final state of the notes."""
    note_calls = calls.withColumnRenamed("target_id", "note_id").filter(
        "note_id IS NOT NULL"
    )
    created = first_per_group(
        filter_calls(note_calls, "create_note"), ["note_id"], ["call_id"]
    )

    changes = filter_calls(note_calls, "edit_note", "delete_note")
    changes = changes.select("note_id", "call_id", "op", "text").distinct()
    creation_call_ids = created.selectExpr("note_id", "call_id AS created_at")
    change_summary = (
        lookup_join(changes, creation_call_ids, "note_id", "inner")
        .filter("call_id > created_at")
        .groupBy("note_id")
        .agg(
            bool_or(col("op") == "delete_note").alias("is_deleted"),
            count("*").alias("n_edits"),
            max_by("text", "call_id").alias("edited_text"),
        )
    )
    visibility = (
        filter_calls(calls, "set_notes_public")
        .groupBy("session_id", "caller_id")
        .agg(max_by("flag", "call_id").alias("is_public"))
    )
    notes = created.select(
        "note_id", "session_id", "caller_id", "channel", "text", "offset_s", "start_utc"
    )
    notes = notes.join(change_summary, "note_id", "left").filter(
        "is_deleted IS NOT TRUE"
    )
    notes = lookup_join(notes, visibility, ["session_id", "caller_id"])
    return with_offsets(notes, sessions).selectExpr(
        "note_id",
        "session_id",
        "caller_id AS creator_id",
        "channel",
        "IF(n_edits > 0, edited_text, text) AS text",
        "offset_s",
        "zeroifnull(n_edits) AS n_edits",
        "is_public IS TRUE AS is_public",
    )


def timed_captions(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return captions with a matching session and non-null ``text`` and ``offset_s``."""
    created = filter_calls(calls, "create_caption").filter("text IS NOT NULL")
    captions = created.select(
        "call_id", "session_id", "text", "offset_s", "start_utc"
    ).distinct()
    timed = with_offsets(captions, sessions)
    return timed.filter("session IS NOT NULL AND offset_s IS NOT NULL").drop("session")


def assemble_transcripts(captions: DataFrame, tiebreaker: str = "call_id") -> DataFrame:
    """Concatenate each session's captions into a ``transcript`` and find the longest caption gap.

    Captions are sorted and concatenated per chunk first, so the task that runs a session's final
    aggregation receives little more than the finished text.
    """
    segments = captions.selectExpr(
        "session_id",
        f"floor(offset_s / {_CHUNK_DURATION_S}) AS passage",
        f"{tiebreaker} AS place",
        "text AS transcript",
        "1L AS n_captions",
        "offset_s AS first_s",
        "offset_s AS last_s",
        "CAST(NULL AS double) AS longest_gap_s",
    )
    chunks = _merge_transcript_chunks(
        segments, "session_id", "passage"
    ).withColumnRenamed("passage", "place")
    return _merge_transcript_chunks(chunks, "session_id")


def _merge_transcript_chunks(chunks: DataFrame, *group_keys: str) -> DataFrame:
    """Concatenate each group's transcript chunks in time order and combine their metrics."""
    sorted_chunks = sort_array(
        collect_list(struct("first_s", "place", "last_s", "transcript"))
    )
    aggregated = chunks.groupBy(*group_keys).agg(
        sorted_chunks.alias("pieces"),
        F.sum("n_captions").alias("n_captions"),
        F.min("first_s").alias("first_s"),
        F.max("last_s").alias("last_s"),
        F.max("longest_gap_s").alias("inner_gap_s"),
    )

    def get_gap_to_next(chunk: Column, index: Column) -> Column:
        return get("pieces", index + 1)["first_s"] - chunk["last_s"]

    longest_gap = greatest(
        "inner_gap_s", array_max(transform("pieces", get_gap_to_next))
    )
    return aggregated.select(
        *group_keys,
        array_join("pieces.transcript", " ").alias("transcript"),
        "n_captions",
        "first_s",
        "last_s",
        longest_gap.alias("longest_gap_s"),
    )
