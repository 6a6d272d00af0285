"""Concurrency counts and overlap detection for half-open time intervals.

Intervals are split at midnight, so each key and day can be processed independently and a hot key,
such as a busy room or recorder, is spread over as many tasks as there are days. Every interval must
end after it starts. ``span`` names the start and end columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    timestamp_add,
    unix_date,
    when,
    zeroifnull,
)

from slotcast.functions.times import midnight, seconds_between
from slotcast.operators.joins import (
    many_to_many_join,
    fits_broadcast,
    prefilter_by_keys,
    lookup_join,
)
from slotcast.sources.storage import materialize, materialize_all

Span = tuple[str, str]
UTC_SPAN: Span = ("start_utc", "end_utc")
WALL_CLOCK_SPAN: Span = ("start_time", "finish_time")

SKEW_THRESHOLD = 256
_PERIOD_S = 300


def explode_by_day(intervals: DataFrame, span: Span = UTC_SPAN) -> DataFrame:
    """Explode each interval into one row per ``day`` that it overlaps."""
    start, end = span
    last_instant = timestamp_add("MICROSECOND", lit(-1), end)
    first_day, last_day = (
        unix_date(ts.cast("date")) for ts in (col(start), last_instant)
    )
    exploded = intervals.withColumn("day", explode(sequence(first_day, last_day)))
    return exploded.withColumn("day", date_from_unix_date("day"))


def split_at_midnight(intervals: DataFrame, span: Span = UTC_SPAN) -> DataFrame:
    """Return one row per interval and ``day``, with that day's ``piece_start`` and ``piece_end``."""
    return _clip_to_day(explode_by_day(intervals, span), span)


def _clip_to_day(daily_intervals: DataFrame, span: Span) -> DataFrame:
    start, end = span
    return daily_intervals.withColumns(
        {
            "piece_start": greatest(start, midnight("day")),
            "piece_end": least(end, midnight(date_add("day", 1))),
        }
    )


def build_depth_timeline(
    intervals: DataFrame,
    key: Sequence[str],
    span: Span = UTC_SPAN,
    *,
    sparse: bool = False,
) -> DataFrame:
    """Return one row per key, ``day`` and ``instant`` at which an interval starts or ends.

    ``depth`` counts the intervals active from that instant ``until`` the next one. ``n_started``
    counts those that start at it; ``n_entered`` also includes carryover from the previous day.
    Equal instants are aggregated before the shuffle, which does not help if most keys have few
    intervals per day. Set ``sparse`` to shuffle each interval once instead of both endpoints twice.
    """
    daily_intervals = explode_by_day(intervals, span)
    endpoints = _explode_endpoints(
        _clip_to_day(
            daily_intervals.repartition(*key, "day") if sparse else daily_intervals,
            span,
        ),
        span,
    )
    instant_counts = endpoints.groupBy(*key, "day", "instant").agg(
        count_if("enters").alias("n_entered"),
        count_if(col("enters") & col("is_first_day")).alias("n_started"),
        count_if(~col("enters")).alias("n_left"),
    )
    day_window = Window.partitionBy(*key, "day").orderBy("instant")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return instant_counts.withColumns(
        {
            "depth": F.sum(expr("n_entered - n_left")).over(running_window),
            "until": lead("instant").over(day_window),
        }
    )


def count_overlaps(
    probes: DataFrame, intervals: DataFrame, key: Sequence[str], span: Span = UTC_SPAN
) -> DataFrame:
    """Count the ``intervals`` overlapping each distinct key and span of ``probes``.

    No pairs are generated: ``n_overlaps`` is the number of intervals that start before the probe
    ends, minus the number that have ended by the time it starts.
    """
    combined = probes.select(*key, *span, lit(True).alias("is_probe")).unionByName(
        intervals.select(*key, *span, lit(False).alias("is_probe"))
    )
    weighted = combined.groupBy(*key, *span).agg(
        count_if(~col("is_probe")).alias("weight"),
        bool_or("is_probe").alias("is_probe"),
    )
    return _sweep_line(weighted, key, span).drop("shared_s")


def find_overlapped_spans(
    probes: DataFrame, intervals: DataFrame, key: Sequence[str], span: Span = UTC_SPAN
) -> DataFrame:
    """Return the :func:`count_overlaps` rows with any overlap. Both inputs are read several times.

    Overlapping spans must share a day, so most other spans are filtered out before counting.
    As in a join, null keys never match.
    """
    probes, intervals = (
        side.select(*key, *span).dropna() for side in (probes, intervals)
    )
    if not fits_broadcast(probes.unionByName(intervals)):
        probes = materialize(_filter_overlap_candidates(probes, intervals, key, span))
        intervals = _filter_overlap_candidates(intervals, probes, key, span)
    return count_overlaps(probes, intervals, key, span).filter("n_overlaps > 0")


def _filter_overlap_candidates(
    spans: DataFrame, other_spans: DataFrame, key: Sequence[str], span: Span
) -> DataFrame:
    """Keep the spans that cross midnight or whose key and day may occur in ``other_spans``."""
    first_day, last_day = (col(endpoint).cast("date") for endpoint in span)
    single_day_spans = spans.filter(first_day == last_day).withColumn("day", first_day)
    candidates = prefilter_by_keys(
        single_day_spans, explode_by_day(other_spans, span), [*key, "day"]
    )
    return candidates.drop("day").unionByName(spans.filter(first_day != last_day))


def count_mutual_overlaps(
    intervals: DataFrame, key: Sequence[str], span: Span = UTC_SPAN
) -> DataFrame:
    """Count each interval's overlaps with other intervals, with one row per distinct key and span.

    Returns ``n_overlaps`` and ``shared_s``, the seconds during which at least one other is active.
    """
    weighted = intervals.groupBy(*key, *span).agg(count("*").alias("weight"))
    overlap_counts = _sweep_line(weighted.withColumn("is_probe", lit(True)), key, span)
    return overlap_counts.withColumn("n_overlaps", col("n_overlaps") - 1)


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_span: Span,
    right_span: Span,
    skew_threshold: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Join overlapping intervals with equal keys, for when the individual pairs are needed.

    A pair that shares several days is emitted only for the day its overlap starts. Normally all
    intervals of a key and day are compared. With ``skew_threshold`` or more on either side, only
    distinct spans that share a short time bucket are compared, so the cost scales with the output.
    """
    join_key = [*key, "day"]
    output_columns = [
        *key,
        *(name for name in left.columns + right.columns if name not in key),
    ]
    left, right = explode_by_day(left, left_span), explode_by_day(right, right_span)
    tagged_keys = left.select(*join_key, lit(0).alias("side")).union(
        right.select(*join_key, lit(1))
    )
    key_counts = tagged_keys.groupBy(*join_key, "side").count()
    hot_keys = materialize(
        key_counts.filter(col("count") >= skew_threshold).select(*join_key).distinct()
    )
    if hot_keys.isEmpty():
        pairs = left.hint("merge").join(right, join_key)
    else:
        unskewed = [
            lookup_join(side, hot_keys, join_key, "anti") for side in (left, right)
        ]
        left, right = materialize_all(
            *(lookup_join(side, hot_keys, join_key, "semi") for side in (left, right))
        )
        span_pairs = materialize(
            _join_overlapping_spans(left, right, join_key, left_span, right_span)
        )
        skewed_pairs = many_to_many_join(
            many_to_many_join(left, span_pairs, [*join_key, *left_span]),
            right,
            [*join_key, *right_span],
        )
        pairs = (
            unskewed[0]
            .hint("merge")
            .join(unskewed[1], join_key)
            .unionByName(skewed_pairs)
        )
    return pairs.filter(_overlap_starts_on_day(left_span, right_span)).select(
        *output_columns
    )


def _join_overlapping_spans(
    left: DataFrame,
    right: DataFrame,
    join_key: list[str],
    left_span: Span,
    right_span: Span,
) -> DataFrame:
    """Join overlapping spans by time bucket: the later span starts in a bucket the other covers."""
    start_buckets, covered_buckets = [], []
    for side, span in ((left, left_span), (right, right_span)):
        spans = side.select(*join_key, *span).distinct()
        seconds = (
            seconds_between(midnight("day"), endpoint).cast("double")
            for endpoint in span
        )
        first, last = (floor(elapsed / _PERIOD_S) for elapsed in seconds)
        buckets = sequence(
            greatest(first, lit(0)), least(last, lit(86_399 // _PERIOD_S))
        )
        start_buckets.append(spans.withColumn("period", first))
        covered_buckets.append(spans.withColumn("period", explode(buckets)))
    is_left_later = col(left_span[0]) >= col(right_span[0])
    left_later = many_to_many_join(
        start_buckets[0], covered_buckets[1], [*join_key, "period"]
    ).filter(is_left_later)
    right_later = many_to_many_join(
        covered_buckets[0], start_buckets[1], [*join_key, "period"]
    ).filter(~is_left_later)
    pairs = left_later.unionByName(right_later).drop("period")
    return pairs.filter(_overlap_starts_on_day(left_span, right_span))


def _overlap_starts_on_day(left_span: Span, right_span: Span) -> Column:
    start = greatest(left_span[0], right_span[0])
    end = least(left_span[1], right_span[1])
    return (start < end) & (start.cast("date") == col("day"))


def explode_day_endpoints(intervals: DataFrame, span: Span) -> DataFrame:
    """Emit a start and an end ``instant`` row per interval and day; ``enters`` marks the start."""
    return _explode_endpoints(split_at_midnight(intervals, span), span)


def _explode_endpoints(segments: DataFrame, span: Span) -> DataFrame:
    return segments.selectExpr(
        "*",
        f"piece_start = {span[0]} AS is_first_day",
        "stack(2, piece_start, true, piece_end, false) AS (instant, enters)",
    )


def _sweep_line(weighted: DataFrame, key: Sequence[str], span: Span) -> DataFrame:
    """Run a sweep line over each day, reading running totals at both endpoints of every probe."""
    # Ends sort before starts, so adjacent intervals do not count as overlapping.
    day_window = Window.partitionBy(*key, "day").orderBy("instant", "enters", *span)
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def running_total(condition: str) -> Column:
        return F.sum(expr(f"IF({condition}, weight, 0)")).over(running_window)

    totals = explode_day_endpoints(weighted, span).withColumns(
        {
            "n_entered": running_total("enters"),
            "n_started": running_total("enters AND is_first_day"),
            "n_left": running_total("NOT enters"),
            "until": lead("instant").over(day_window),
        }
    )
    overlap_seconds = when(
        expr("n_entered - n_left > 1"), seconds_between("instant", "until")
    )
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn(
        "crowded_s", zeroifnull(F.sum(overlap_seconds).over(preceding_window))
    )

    # After a probe's first day, count only newly started intervals; the rest were already counted.
    overlap_count_expr = """CASE WHEN is_first_day THEN IF(enters, -n_left, n_entered)
                  ELSE IF(enters, 0, n_started) END"""
    return (
        totals.filter("is_probe")
        .groupBy(*key, *span)
        .agg(
            F.sum(expr(overlap_count_expr)).alias("n_overlaps"),
            F.sum(expr("IF(enters, -crowded_s, crowded_s)")).alias("shared_s"),
        )
    )
