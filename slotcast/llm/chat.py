"""Convert multi-speaker conversations into one training example per participant.

In a participant's example, that speaker is the assistant and everyone else is a named user. The
loss mask selects the assistant's turns, so a model trains on every speaker and each turn just once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from slotcast.operators.joins import many_to_many_join, lookup_join
from slotcast.operators.ordering import (
    range_partition_and_sort,
    with_preceding_aggregates,
)
from slotcast.sources.storage import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters used to render chat messages.

    A message consists of ``opening``, the role, ``naming`` and the name (users only), a newline,
    the text, ``closing`` and ``separator``.
    """

    opening: str = "<|im_start|>"
    naming: str = " name="
    closing: str = "<|im_end|>"
    separator: str = "\n"


def render_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1024,
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Render each conversation once for each of its participants.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the speaker as ``role``. The result has
    ``conv_id``, ``participant``, ``part``, ``n_turns``, the rendered ``text``, a ``turn_mask`` that
    is true for the participant's turns, and ``mask_spans``: the zero-based ``start`` and exclusive
    ``end`` character offsets of those turns' texts, including the closing delimiters.

    A conversation that exceeds ``max_turns`` or ``max_bytes`` is split at turn boundaries into
    ordered parts without dropping any turns. Messages are collected per part to bound task memory.

    System turns keep their role and do not count as a participant, so system-only conversations
    and empty input produce no rows. A null role becomes ``unknown``, a null text becomes empty,
    and null ids form one conversation. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Other columns are ignored. Masks are
    computed from lengths, so template delimiters inside a text do not affect them.
    """
    messages = turns.select(
        struct("conv_id").alias("conversation"),
        struct(
            isnull("turn").alias("is_unnumbered"),
            "turn",
            coalesce("role", lit(UNKNOWN_SPEAKER)).alias("speaker"),
            coalesce("text", lit("")).alias("text"),
        ).alias("message"),
    )
    # Count each message as at least max_bytes // max_turns, so one budget covers both limits.
    message_size = greatest(
        octet_length("message.text"), lit(max(1, max_bytes // max_turns))
    )
    sizes = messages.groupBy("conversation").agg(F.sum(message_size).alias("room"))
    oversized = materialize(
        sizes.filter(col("room") > max_bytes).select("conversation")
    )

    unsplit = _collect_messages(
        lookup_join(messages, oversized, "conversation", "anti").withColumn(
            "part", lit(0)
        )
    )
    speakers = array_remove(array_distinct("messages.speaker"), SYSTEM)
    views = unsplit.withColumn("participant", explode(speakers))
    if not oversized.isEmpty():
        to_split = lookup_join(messages, oversized, "conversation", "semi").withColumn(
            "room", message_size
        )
        views = views.unionByName(_views_in_parts(to_split, max_bytes))
    return _render(views, template)


def _collect_messages(messages: DataFrame) -> DataFrame:
    sorted_messages = sort_array(collect_list("message")).alias("messages")
    return messages.groupBy("conversation", "part").agg(sorted_messages)


def _views_in_parts(messages: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized conversations and join each part to all its conversation's participants."""
    deduplicated = messages.groupBy("conversation", "message", "room").agg(
        count("*").alias("copies")
    )
    ordered = range_partition_and_sort(deduplicated, ["conversation", "message"])
    running_sums = {"before": expr("room * copies")}
    with_offsets = with_preceding_aggregates(
        ordered, ["conversation"], col("_range"), ["place"], sums=running_sums
    )
    exploded = with_offsets.withColumn("copy", explode(expr("sequence(0, copies - 1)")))
    parts = _collect_messages(
        exploded.withColumn("part", expr(f"(before + copy * room) div {max_bytes}"))
    )

    speakers = ordered.select(
        "conversation", col("message.speaker").alias("participant")
    )
    participants = speakers.filter(col("participant") != SYSTEM).distinct()
    return many_to_many_join(parts, participants, "conversation")


def _render(views: DataFrame, template: ChatTemplate) -> DataFrame:
    def add_header(message: Column) -> Column:
        speaker = message["speaker"]
        is_assistant = speaker == col("participant")
        name = regexp_replace(speaker, r"\s", "_")
        named_user = concat(lit(f"user{template.naming}"), name)
        role = (
            when(is_assistant, "assistant")
            .when(speaker == SYSTEM, SYSTEM)
            .otherwise(named_user)
        )
        return struct(
            is_assistant.alias("is_own"),
            concat(lit(template.opening), role, lit("\n")).alias("header"),
            concat(message["text"], lit(template.closing)).alias("body"),
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(message["header"])
        end = start + length(message["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["is_own"], appended).otherwise(acc["spans"])
        return struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    def render_message(message: Column) -> Column:
        return concat(message["header"], message["body"], lit(template.separator))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    initial_acc = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return views.withColumn("messages", transform("messages", add_header)).select(
        "conversation.conv_id",
        "participant",
        col("part").cast("bigint"),
        size("messages").alias("n_turns"),
        array_join(transform("messages", render_message), "").alias("text"),
        col("messages.is_own").alias("turn_mask"),
        aggregate("messages", initial_acc, accumulate_spans)["spans"].alias(
            "mask_spans"
        ),
    )
