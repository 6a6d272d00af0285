"""Parsing and ingestion of SubRip (``.srt``) and WebVTT (``.vtt``) transcript files.

A file consists of blocks separated by blank lines. A cue is a block with an optional identifier, a
``start --> end`` line and the spoken text. Parsing depends on the content, not the file extension.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    split,
    struct,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from slotcast.functions.text import strip
from slotcast.operators.joins import lookup_join, repartition_if_small
from slotcast.sources.storage import materialize, write_tables

_TIME = r"(?:[0-9]{1,4}:)?[0-5][0-9]:[0-5][0-9][.,][0-9]{3}"
_CUE = rf"(?s)\A(?:[^\n]*+\n)??({_TIME})[ \t]+-->[ \t]+({_TIME})(?:[ \t][^\n]*+)?(?:\n(.*))?\z"
_NOT_A_CUE = r"\A(?:WEBVTT|NOTE|STYLE|REGION)(?:\s|\z)"
_MARKUP = r"</?(?:[biucv]|font|lang|ruby|rt)(?:[ .][^>]*)?>|<[0-9:.]+>"

# WebVTT character escapes. The ampersand comes last to avoid double decoding.
_ESCAPES = {"&lt;": "<", "&gt;": ">", "&nbsp;": " ", "&amp;": "&"}


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read transcript files, taking each ``session_id`` from the file name."""
    files = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.{srt,vtt}", recursiveFileLookup=True
    )
    return files.select(
        unix_micros("_metadata.file_modification_time").alias("file_id"),
        regexp_extract("_metadata.file_path", r"([^/]*)\.\w+\z", 1).alias("session_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("body"),
    )


def parse_cues(files: DataFrame, sessions: DataFrame) -> DataFrame:
    """Parse files into one row per candidate cue block, with times in seconds and plain text.

    ``status`` is the first match among ``unknown_session``, ``bad_timing``, ``no_text``,
    ``after_end`` (the cue starts after the recording ends) and ``ok``.
    """
    known_sessions = sessions.select(
        "session_id", "duration_s", lit(True).alias("is_known")
    )
    text = regexp_replace(ltrim("body", lit("\N{BYTE ORDER MARK}")), r"\r\n?", "\n")
    blocks = (
        lookup_join(repartition_if_small(files), known_sessions, "session_id")
        .select(
            "*", posexplode(split(text, r"\n(?:[ \t]*+\n)++")).alias("index", "block")
        )
        .withColumn("block", strip("block"))
        .filter((col("block") != "") & ~col("block").rlike(_NOT_A_CUE))
    )
    start, end, cue_text = (regexp_extract("block", _CUE, group) for group in (1, 2, 3))
    cues = blocks.withColumns(
        {
            "offset_s": _parse_seconds(start),
            "end_s": _parse_seconds(end),
            "text": _to_plain_text(cue_text),
        }
    )
    return cues.selectExpr(
        "session_id",
        "file_id",
        "file_name",
        "index + 1 AS block_no",
        "offset_s",
        "end_s",
        "text",
        """CASE WHEN is_known IS NULL THEN 'unknown_session'
                WHEN offset_s IS NULL OR end_s < offset_s THEN 'bad_timing'
                WHEN text = '' THEN 'no_text'
                WHEN offset_s > duration_s THEN 'after_end'
                ELSE 'ok' END AS status""",
        "block",
    )


def ingest(files: DataFrame, sessions: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted cues to ``captions`` and the rest to ``bad_cues``; return the captions.

    A session's captions come from its latest file (by ``file_id``) that has valid cues. Valid cues
    in its other files are marked ``superseded``. A cue that duplicates the times and text of an
    earlier cue in the same file is marked ``repeated``.
    """
    cues = materialize(parse_cues(files, sessions))
    valid = cues.filter("status = 'ok'")
    file_key = struct("file_id", "file_name")
    latest_files = valid.groupBy("session_id").agg(F.max(file_key).alias("newest"))
    dedup_window = Window.partitionBy(file_key, "offset_s", "end_s", "text").orderBy(
        "block_no"
    )
    status = (
        when(file_key != col("newest"), "superseded")
        .when(row_number().over(dedup_window) > 1, "repeated")
        .otherwise("ok")
    )
    classified = (
        lookup_join(valid, latest_files, "session_id")
        .withColumn("status", status)
        .drop("newest")
    )
    classified = classified.unionByName(cues.filter("status <> 'ok'"))
    tables = {
        "captions": classified.filter("status = 'ok'").drop("status", "block"),
        "bad_cues": classified.filter("status <> 'ok'").drop(
            "offset_s", "end_s", "text"
        ),
    }
    return write_tables(tables, out_dir)["captions"]


def _parse_seconds(timestamp: Column) -> Column:
    parts = split(timestamp, "[:.,]")
    hours, minutes, seconds, millis = (
        try_element_at(parts, lit(index)).try_cast("long") for index in (-4, -3, -2, -1)
    )
    return (((zeroifnull(hours) * 60 + minutes) * 60 + seconds) * 1000 + millis) / 1000


def _to_plain_text(cue_text: Column) -> Column:
    text = regexp_replace(regexp_replace(cue_text, _MARKUP, ""), r"[ \t]*\n[ \t]*", " ")
    for escape, character in _ESCAPES.items():
        text = replace(text, lit(escape), lit(character))
    return strip(text)
