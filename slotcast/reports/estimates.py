"""Approximate aggregations using mergeable sketches, with fixed memory regardless of group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    concat,
    count,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from slotcast.catalog.model import has_length, memberships
from slotcast.functions.arrays import id_set, or_empty
from slotcast.functions.text import code_or_empty, name_key_or_null
from slotcast.functions.times import week_start
from slotcast.operators.joins import lookup_join
from slotcast.sources.storage import materialize

# HyperLogLog with 2**13 registers: a standard error of about 1.2%, and exact for small counts.
_LOG_REGISTERS = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Tracking (this factor / min_share) items keeps the count error within 9% of the threshold.
_TRACKED_PER_SHARE = 30


def estimate_distinct_counts(entries: DataFrame) -> DataFrame:
    """Estimate distinct lecturers, modules and rooms by department, by set and overall."""
    columns_by_metric = {
        "lecturers": "lecturer_id",
        "modules": "module_id",
        "rooms": "room_id",
    }
    department_sketches = entries.groupBy(
        code_or_empty("set_id").alias("set_id"),
        code_or_empty("dept_id").alias("dept_id"),
    ).agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(name_key_or_null(column), _LOG_REGISTERS).alias(metric)
            for metric, column in columns_by_metric.items()
        ),
    )
    totals = department_sketches.rollup("set_id", "dept_id").agg(
        (2 - bit_count(grouping_id())).alias("level"),
        F.sum("n_rows").alias("n_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(metric)).alias(metric)
            for metric in columns_by_metric
        ),
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def estimate_length_percentiles(sessions: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum session length by week and state."""
    valid_sessions = sessions.filter(has_length() & col("start_utc").isNotNull())
    weekly_stats = valid_sessions.groupBy(
        week_start("start_utc").alias("week_start"), "state"
    ).agg(
        count("*").alias("n_sessions"),
        percentile_approx("duration_s", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "p"
        ),
        F.max("duration_s").alias("max_s"),
    )
    return weekly_stats.selectExpr(
        "week_start",
        "state",
        "n_sessions",
        "p[0] AS p50_s",
        "p[1] AS p90_s",
        "p[2] AS p99_s",
        "max_s",
    )


def find_frequent_values(entries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: rooms, logins and modules in about ``min_share`` of entries or more.

    Every value at or above that share is reported, and none below 80% of it.
    """
    columns = ["room_id", "lecturer_id", "module_id"]
    cutoff = 0.9 * min_share
    top_k = f"approx_top_k(value, {int(1 / (0.8 * min_share)) + 1}, {int(_TRACKED_PER_SHARE / min_share)})"
    summaries = (
        entries.select(*(name_key_or_null(name).alias(name) for name in columns))
        .unpivot([], columns, "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name")
        .agg(count("*").alias("n_values"), expr(top_k).alias("commonest"))
    )
    value_counts = summaries.select("column_name", "n_values", inline("commonest"))
    return value_counts.filter(col("count") >= cutoff * col("n_values")).selectExpr(
        "column_name", "item AS value", "n_values", "count AS estimate"
    )


def estimate_session_audiences(
    sessions: DataFrame, folders: DataFrame, principals: DataFrame
) -> DataFrame:
    """Count each session's grantees and estimate the number of distinct users they cover.

    Groups are never exploded into members per session. Each principal has one HLL sketch of its
    users; these are merged once per folder, then with the sketches of a session's direct grants.
    """
    user_sketches = materialize(_build_user_sketches(principals))
    inherited_viewers = when(col("inherits"), col("viewer_ids"))
    folder_grants = folders.withColumn("inherits", explode(lit([True, False]))).select(
        "folder_id",
        "inherits",
        explode(
            id_set(concat(or_empty("creator_ids"), or_empty(inherited_viewers)))
        ).alias("grantee"),
    )
    sessions = sessions.withColumnRenamed("inherit_viewer_access", "inherits")
    direct_grants = sessions.select(
        "session_id",
        "folder_id",
        "inherits",
        explode(id_set("viewer_ids")).alias("grantee"),
    )
    direct_only_grants = lookup_join(
        direct_grants, folder_grants, folder_grants.columns, "anti"
    )

    def aggregate_grants(grants: DataFrame, alias: str, *group_keys: str) -> DataFrame:
        summary = struct(count("*").alias("n"), hll_union_agg("users").alias("users"))
        return (
            lookup_join(grants, user_sketches, "grantee", "inner")
            .groupBy(*group_keys)
            .agg(summary.alias(alias))
        )

    by_session = sessions.select("session_id", "folder_id", "inherits").join(
        aggregate_grants(direct_only_grants, "own", "session_id"), "session_id", "left"
    )
    by_folder = aggregate_grants(folder_grants, "shared", "folder_id", "inherits")
    merged_sketch = (
        "coalesce(hll_union(own.users, shared.users), own.users, shared.users)"
    )
    return lookup_join(by_session, by_folder, ["folder_id", "inherits"]).selectExpr(
        "session_id",
        "zeroifnull(own.n) + zeroifnull(shared.n) AS n_grantees",
        f"zeroifnull(hll_sketch_estimate({merged_sketch})) AS audience",
    )


def _build_user_sketches(principals: DataFrame) -> DataFrame:
    """Build an HLL sketch per principal (``grantee``) of the user's ID or the group's member IDs."""
    self_pairs = principals.selectExpr(
        "principal_id", "IF(kind = 'user', principal_id, NULL)"
    )
    pairs = self_pairs.union(memberships(principals)).toDF("grantee", "user_id")
    return pairs.groupBy("grantee").agg(
        hll_sketch_agg("user_id", _LOG_REGISTERS).alias("users")
    )
