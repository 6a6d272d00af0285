"""Equi-joins that handle skew by salting hot keys.

A side that passes Spark's size check is broadcast, which avoids skew. Otherwise the keys are
counted first and only the hot ones are salted. Adaptive query execution alone is not enough: it
does not split a join whose other side is an aggregate, and it cannot see a key's fan-out.

Counting never repeats a shuffle: an input that needs one is materialized, then its keys are read.
"""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from slotcast.sources.storage import materialize

_log = logging.getLogger(__name__)

# A key is hot if it accounts for more than this share of an average shuffle partition's work ...
_HOT_SHARE_OF_PARTITION = 0.25
# ... and has enough rows to be worth salting.
_MIN_HOT_ROWS = 1000
# Lookup joins count keys by hash bucket, so the result stays small at any key cardinality.
_BUCKETS_PER_PARTITION = 128

# Bloom filter sizing: keys per 64-bit word, capped at a size that is always safe to broadcast.
_KEYS_PER_WORD = 6
_MAX_WORDS = 1 << 21

# Minimum size of a row in a broadcast table.
_MIN_ROW_BYTES = 8
# Plan nodes that Spark's size estimate ignores, although they may multiply the row count.
_EXPANDING_PLAN_NODES = {"Generate", "MapInArrow", "MapInPandas"}
# Plan nodes that are cheap to recompute because they run as part of a scan.
_SCAN_PLAN_NODES = {
    "Relation",
    "LocalRelation",
    "Project",
    "Filter",
    "Union",
    "Generate",
}


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is reliable and within the broadcast threshold."""
    return _is_estimated_small(df) and not _plan_node_types(df) & _EXPANDING_PLAN_NODES


def repartition_if_small(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Repartition a small DataFrame across all cores before an expensive per-row step.

    Size estimates are unreliable after a join, so pass the join's ``source`` to use its estimate.
    """
    if not _is_estimated_small(df if source is None else source):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup_df`` with few rows per key.

    ``how`` is ``"left"``, ``"inner"``, ``"semi"`` or ``"anti"``. If neither side is small, ``df``
    is evaluated eagerly to count its keys.
    """
    key = [on] if isinstance(on, str) else list(on)
    df, lookup_df, key = _salt_hot_keys(df, lookup_df, key)
    return df.join(lookup_df, key, how).drop("_tile")


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a :func:`lookup_join` where few rows of ``df`` match, without shuffling the rest."""
    key = [on] if isinstance(on, str) else list(on)
    if not fits_broadcast(df) and not fits_broadcast(lookup_df):
        lookup_df = _materialize_unless_scan(lookup_df)
    if fits_broadcast(df) or fits_broadcast(lookup_df):
        return lookup_join(df, lookup_df, key, how)
    if how in ("inner", "semi"):
        return lookup_join(prefilter_by_keys(df, lookup_df, key), lookup_df, key, how)
    flagged = _with_may_match(_materialize_unless_scan(df), lookup_df, key)
    candidates, unmatched = (
        flagged.where(c).drop("_may_match") for c in ("_may_match", "NOT _may_match")
    )
    return lookup_join(candidates, lookup_df, key, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``lookup_df`` without shuffling it; false positives may remain.

    Use this to shrink a large table before an exact join. ``lookup_df`` is evaluated eagerly.
    """
    if fits_broadcast(df):
        return df
    key = [on] if isinstance(on, str) else list(on)
    return _with_may_match(df, lookup_df, key).where("_may_match").drop("_may_match")


def where_exists(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], condition: Column
) -> DataFrame:
    """Keep the rows of ``df`` for which a row of ``other_df`` with the same key meets ``condition``.

    The condition refers to the sides as ``own`` and ``other``. The semi join stops at the first match.
    """
    df, other_df, key = _salt_hot_keys(df, other_df, list(on))
    same_key = expr(" AND ".join(f"own.{name} = other.{name}" for name in key))
    return (
        df.alias("own")
        .join(other_df.alias("other"), same_key & condition, "semi")
        .drop("_tile")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join on a key that may have many rows on both sides, returning every pair."""
    key = [on] if isinstance(on, str) else list(on)
    right, is_small = _check_broadcast_size(right, count_rows=True)
    if is_small:
        return repartition_if_small(left).join(broadcast(right), key)
    left, is_small = _check_broadcast_size(left, count_rows=True)
    if is_small:
        return broadcast(left).join(right, key)
    left, right = _materialize_unless_scan(left), _materialize_unless_scan(right)
    bucket = xxhash64(*key)
    key_stats = _count_by_bucket(left, bucket, "_left_rows")
    key_stats = key_stats.join(
        _count_by_bucket(right, bucket, "_right_rows"), "_key_hash"
    )
    salt_plan = _plan_hot_key_salts(
        key_stats.withColumn("_work", expr("_left_rows * _right_rows"))
    )
    if salt_plan is None:
        return left.join(right, key)
    # A fixed partition count stops AQE from coalescing small salted partitions with large outputs.
    left, right = (
        side.repartition(_shuffle_partitions(side), *key, "_tile")
        for side in _apply_salts(left, right, bucket, salt_plan)
    )
    return left.join(right, [*key, "_tile"]).drop("_tile")


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``df`` if needed, and return both sides and their join key."""
    if fits_broadcast(df):
        may_be_underestimated = _is_estimated_small(lookup_df) and not fits_broadcast(
            lookup_df
        )
        return df, lookup_df.hint("merge") if may_be_underestimated else lookup_df, key
    lookup_df, is_small = _check_broadcast_size(lookup_df)
    if not is_small:
        df, is_small = _check_broadcast_size(df)
    if is_small:
        return df, lookup_df, key
    df = _materialize_unless_scan(df)
    bucket = pmod(xxhash64(*key), lit(_BUCKETS_PER_PARTITION * _shuffle_partitions(df)))
    key_stats = _count_by_bucket(df, bucket, "_work").withColumn(
        "_left_rows", col("_work")
    )
    salt_plan = _plan_hot_key_salts(key_stats.withColumn("_right_rows", lit(1)))
    if salt_plan is None:
        return df, lookup_df, key
    return *_apply_salts(df, lookup_df, bucket, salt_plan), [*key, "_tile"]


def _with_may_match(df: DataFrame, lookup_df: DataFrame, key: list[str]) -> DataFrame:
    """Add ``_may_match`` from a Bloom filter: it is false only where ``lookup_df`` lacks the key."""
    if df.select(*key).dtypes != lookup_df.select(*key).dtypes:
        # Equal values of different types have different hashes.
        return df.withColumn("_may_match", lit(True))
    hashes = _materialize_unless_scan(lookup_df.select(xxhash64(*key).alias("_hash")))
    n_words = min(hashes.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
    )
    bloom_columns = {"_word": pmod("_hash", lit(n_words)), "_bits": expr(bitmask)}
    bloom_filter = (
        hashes.withColumns(bloom_columns)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    hashed_df = df.withColumn("_hash", xxhash64(*key)).withColumns(bloom_columns)
    conditions = [
        "((_set & _bits) = _bits) IS TRUE",
        *(f"`{name}` IS NOT NULL" for name in key),
    ]
    may_match = expr(" AND ".join(conditions)).alias("_may_match")
    return hashed_df.join(broadcast(bloom_filter), "_word", "left").select(
        *df.columns, may_match
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_estimated_small(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _broadcast_threshold(df)


def _plan_node_types(df: DataFrame) -> set[str]:
    plan = df._jdf.queryExecution().optimizedPlan().treeString()
    return set(re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE))


def _check_broadcast_size(
    df: DataFrame, count_rows: bool = False
) -> tuple[DataFrame, bool]:
    """Return ``df`` and whether it is safe to broadcast, adding a merge hint if it is underestimated.

    A plan that may multiply rows is materialized first. Files can compress a row to less than a bit,
    so its rows are then counted. With ``count_rows``, any other plain scan is counted as well.
    """
    if not _is_estimated_small(df):
        return df, False
    node_types = _plan_node_types(df)
    if node_types & _EXPANDING_PLAN_NODES:
        df = materialize(df)
    elif not (count_rows and node_types <= _SCAN_PLAN_NODES):
        return df, True
    is_small = _is_estimated_small(
        df
    ) and df.count() * _MIN_ROW_BYTES <= _broadcast_threshold(df)
    return df if is_small else df.hint("merge"), is_small


def _materialize_unless_scan(df: DataFrame) -> DataFrame:
    return df if _plan_node_types(df) <= _SCAN_PLAN_NODES else materialize(df)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _count_by_bucket(df: DataFrame, bucket: Column, count_col: str) -> DataFrame:
    return df.groupBy(bucket.alias("_key_hash")).agg(
        count("*").cast("double").alias(count_col)
    )


def _plan_hot_key_salts(key_stats: DataFrame) -> DataFrame | None:
    """Return each hot key's number of salts and the side to split, or None if no key is hot.

    Every hot key accounts for more than a fixed share of the work, so there are at most four per
    shuffle partition, regardless of the data. That bound makes them safe to collect and broadcast.
    """
    hot_share = _HOT_SHARE_OF_PARTITION / _shuffle_partitions(key_stats)
    work_per_salt = greatest(
        key_stats.agg(F.sum("_work")).scalar() * hot_share, lit(_MIN_HOT_ROWS)
    )
    hot_keys = key_stats.select(
        "_key_hash",
        ceil(col("_work") / work_per_salt).cast("int").alias("_tiles"),
        expr("_left_rows >= _right_rows").alias("_cut_left"),
    ).where("_tiles > 1")
    plan_by_hash = {row["_key_hash"]: row for row in hot_keys.collect()}
    if not plan_by_hash:
        return None
    _log.info("Splitting %d hot keys of a join", len(plan_by_hash))
    values = ", ".join(
        f"({key_hash}L, {n_salts}, {split_left})"
        for key_hash, n_salts, split_left in plan_by_hash.values()
    )
    return broadcast(
        key_stats.sparkSession.sql(f"VALUES {values}").toDF(*hot_keys.columns)
    )


def _apply_salts(
    left: DataFrame, right: DataFrame, bucket: Column, salt_plan: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the larger side of each hot key and replicate the other side for every salt."""

    def add_salt(side: DataFrame, is_split: Column) -> DataFrame:
        # Use a row hash rather than a random salt so that task retries are deterministic.
        row_salt = array(pmod(F.hash(*side.columns), "_tiles"))
        all_salts = sequence(lit(0), coalesce("_tiles", lit(1)) - 1)
        hashed_df = side.withColumn("_key_hash", bucket)
        salt = explode(when(is_split, row_salt).otherwise(all_salts)).alias("_tile")
        return hashed_df.join(salt_plan, "_key_hash", "left").select(
            *side.columns, salt
        )

    return add_salt(left, col("_cut_left")), add_salt(right, ~col("_cut_left"))
