"""Batch processing of search and lookup calls."""

from functools import partial, reduce
from itertools import product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    col,
    concat,
    explode,
    expr,
    floor,
    isnull,
    length,
    lit,
    lower,
    size,
    transform,
    when,
)

from slotcast.catalog.model import Catalog, filter_calls
from slotcast.functions import ColumnOrName
from slotcast.functions.arrays import id_set
from slotcast.functions.text import ordinal
from slotcast.functions.times import seconds_between
from slotcast.operators.joins import (
    many_to_many_join,
    lookup_join,
    repartition_if_small,
)
from slotcast.operators.paging import (
    PageRequests,
    summarize_page_buckets,
    assign_page_buckets,
)
from slotcast.operators.search import substring_join
from slotcast.sources.schemas import SESSION_STATES
from slotcast.sources.storage import materialize

SESSION_ORDERS = ("Name", "Date", "Duration", "State", "Relevance")

_LISTING = ["scope", "sort_by", "increasing"]
_HAS_TERM = "term IS NULL OR contains(text, term)"
_IS_IN_RANGE = """
    (not_before IS NULL OR start_utc >= not_before)
    AND (not_after IS NULL OR start_utc <= not_after)
"""
_MAX_SORT_POSITION = 2**62
# Scaled by 1/sqrt(count): one-week periods for 10,000 sessions, a tenth of that for a million.
_SINGLE_SESSION_PERIOD_S = 100 * 7 * 86_400


def search_sessions(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the requested page of sessions for each ``list_sessions`` call.

    Sessions are indexed by folder, recorder and state, and bucketed by time period. Each search
    uses its most selective filter. Without a search term, it scans only the buckets at the
    boundaries of its date range and the first sessions of the buckets in between.
    """
    requests = PageRequests(
        filter_calls(calls, "list_sessions").filter(
            col("listing.sort_by").isin(*SESSION_ORDERS)
        ),
        criteria=[
            col("folder_id").alias("in_folder"),
            col("target_id").alias("on_recorder"),
            col("start_utc").alias("not_before"),
            col("end_utc").alias("not_after"),
            when(size("states") > 0, id_set("states")).alias("in_states"),
            lower("text").alias("term"),
            col("listing.sort_by").alias("sort_by"),
            expr("listing.increasing IS NOT FALSE").alias("increasing"),
        ],
    )
    bucket_scans, index = _index_sessions(requests.searches, sessions)
    return requests.answer(bucket_scans, index, "session_id", _keep_matching_sessions)


def _keep_matching_sessions(candidates: DataFrame) -> DataFrame:
    matches = candidates.filter(_IS_IN_RANGE).filter(_HAS_TERM)
    # Relevance sorting ranks prefix matches and other matches in two separate tiers.
    starts_with_term = expr("term IS NULL OR startswith(text, term)")
    in_second_tier = expr("sort_by = 'Relevance'") & (
        starts_with_term != col("increasing")
    )
    offset = when(in_second_tier, _MAX_SORT_POSITION).otherwise(0)
    return matches.withColumn("place", col("place") + offset)


def _index_sessions(
    searches: DataFrame, sessions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the buckets that each search must scan, and the bucketed session index.

    Sessions are indexed once per requested sort order, with their sort position in ``place``.
    """
    sessions = sessions.select(
        "session_id",
        "name",
        "folder_id",
        "recorder_ids",
        "start_utc",
        "duration_s",
        "state",
    ).withColumn("text", lower("name"))
    searches, sessions = _with_scopes(searches, sessions)

    # More periods mean more buckets to aggregate but smaller boundary scans; sqrt balances the two.
    period_s = expr(f"ceil({_SINGLE_SESSION_PERIOD_S} / sqrt(count(*))) AS period_s")
    periods = sessions.groupBy("scope").agg(period_s)
    listings = searches.groupBy(*_LISTING).agg(
        expr("IF(count(not_before) = count(*), min(not_before), NULL) AS not_before"),
        expr("IF(count(not_after) = count(*), max(not_after), NULL) AS not_after"),
    )
    listings = materialize(listings.join(periods, "scope"))
    epoch_s = seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), "start_utc").cast(
        "long"
    )
    index = assign_page_buckets(
        lookup_join(repartition_if_small(sessions), listings, "scope", "inner").filter(
            _IS_IN_RANGE
        ),
        columns=["session_id", "start_utc", "text"],
        order=["sort_by", "increasing", *_session_order(), "session_id", "scope"],
        cell=[
            *_LISTING,
            "state",
            "period_s",
            expr("IF(startswith(scope, 'recorder:'), folder_id, NULL) AS folder_id"),
            floor(epoch_s / col("period_s")).alias("period"),
        ],
    )
    buckets = summarize_page_buckets(index).selectExpr(
        "*",
        "timestampadd(SECOND, period * period_s, TIMESTAMP_NTZ '1970-01-01') AS opens",
        "timestampadd(SECOND, period_s, opens) AS closes",
    )
    bucket_scans = many_to_many_join(searches, buckets, _LISTING).filter("""
        (not_before IS NULL OR closes > not_before) AND (not_after IS NULL OR opens <= not_after)
        AND (in_states IS NULL OR array_contains(in_states, state))
        AND (in_folder IS NULL OR on_recorder IS NULL OR folder_id = in_folder)
    """)
    all_rows_match = expr("""
        term IS NULL
        AND (not_before IS NULL OR opens >= not_before)
        AND (not_after IS NULL OR closes <= not_after)
    """)
    columns = [
        "search_id",
        "depth",
        "not_before",
        "not_after",
        "term",
        "sort_by",
        "increasing",
    ]
    columns += ["shelf", "n_items", "first_place"]
    return bucket_scans.select(*columns, all_rows_match.alias("takes_all")), index


def _with_scopes(
    searches: DataFrame, sessions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Explode searches and sessions to one row per ``scope``, their shared join key."""

    def scope_key(kind: str, value: ColumnOrName) -> Column:
        return concat(lit(f"{kind}:"), value)

    session_scopes = [
        scope_key("folder", "folder_id"),
        scope_key("state", "state"),
        lit("all"),
    ]
    search_scopes = (
        when(
            col("on_recorder").isNotNull(), array(scope_key("recorder", "on_recorder"))
        )
        .when(col("in_folder").isNotNull(), array(scope_key("folder", "in_folder")))
        .when(
            col("in_states").isNotNull(),
            transform("in_states", partial(scope_key, "state")),
        )
        .otherwise(array(lit("all")))
    )
    is_text_search = expr(
        "(on_recorder IS NULL AND in_folder IS NULL AND term <> '') IS TRUE"
    )
    scoped_searches = searches.filter(~is_text_search).withColumn(
        "scope", explode(search_scopes)
    )
    text_searches = searches.filter(is_text_search)
    if not text_searches.isEmpty():
        names = materialize(sessions.select("text").distinct())
        name_matches = many_to_many_join(
            text_searches,
            substring_join(text_searches.select("term").distinct(), names),
            "term",
        )
        name_matches = name_matches.withColumn("scope", scope_key("name", "text")).drop(
            "text"
        )
        scoped_searches = materialize(scoped_searches.unionByName(name_matches))
        session_scopes.append(scope_key("name", "text"))

    recorder_scopes = transform(id_set("recorder_ids"), partial(scope_key, "recorder"))
    scopes = explode(concat(array(*session_scopes), recorder_scopes))
    return scoped_searches, sessions.withColumn("scope", scopes).drop("recorder_ids")


def _session_order() -> list[Column]:
    """Build sort keys covering every sort order. Keys unused by a row's order are null."""
    sort_by = col("sort_by")
    numeric_key = (
        when(sort_by == "Duration", col("duration_s"))
        .when(sort_by == "State", ordinal("state", SESSION_STATES))
        .when(sort_by == "Relevance", length("name"))
    )
    text_key = when(sort_by == "Name", col("text"))
    time_key = when(sort_by == "Date", col("start_utc"))
    ascending = col("increasing")
    return [
        sort_expr
        for key in (numeric_key, text_key, time_key)
        for sort_expr in (
            when(ascending, key).asc_nulls_last(),
            when(~ascending, key).desc_nulls_last(),
        )
    ]


def search_notes(calls: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the requested page of session notes, in time order, for each ``list_notes`` call."""
    requests = PageRequests(
        filter_calls(calls, "list_notes"),
        criteria=[
            col("session_id"),
            col("target_id").alias("by_creator"),
            lower("channel").alias("in_channel"),
            lower("text").alias("term"),
        ],
    )

    def scope_key(creator: ColumnOrName, channel: ColumnOrName) -> Column:
        return array("session_id", creator, channel)

    # Index each note with and without its creator and channel, keeping only the searched scopes.
    searches = requests.searches.filter("session_id IS NOT NULL")
    searches = searches.withColumn("scope", scope_key("by_creator", "in_channel"))
    key_combinations = product(("creator_id", lit(None)), (lower("channel"), lit(None)))
    scoped_notes = notes.select(
        explode(array_distinct(array(*starmap(scope_key, key_combinations)))).alias(
            "scope"
        ),
        "note_id",
        "offset_s",
        lower("text").alias("text"),
    )
    candidates = lookup_join(
        scoped_notes, searches.select("scope").distinct(), "scope", "semi"
    )
    sort_keys = ["scope", asc_nulls_last("offset_s"), "note_id"]
    index = assign_page_buckets(
        candidates, ["note_id", "text"], sort_keys, cell=["scope"]
    )

    bucket_scans = lookup_join(
        searches, summarize_page_buckets(index), "scope", "inner"
    )
    bucket_scans = bucket_scans.withColumn("takes_all", isnull("term"))
    return requests.answer(
        bucket_scans, index, "note_id", lambda df: df.filter(_HAS_TERM)
    )


def fetch_notes(requests: DataFrame, notes: DataFrame) -> DataFrame:
    """Look up each distinct ``note_id`` in ``requests``. Missing notes have null fields."""
    return requests.select("note_id").distinct().join(notes, "note_id", "left")


def fetch_entities(calls: DataFrame, catalog: Catalog) -> DataFrame:
    """Look up each ``get_*`` call's values, ignoring case. Unmatched values get null fields."""
    index_by_op = {
        "get_recorders": _index(catalog.recorders, "recorder_id", "name"),
        "get_folders": _index(catalog.folders, "folder_id", "name"),
        "get_sessions": _index(catalog.sessions, "session_id", "name"),
        "get_principals": _index(
            catalog.principals,
            "principal_id",
            "coalesce(user_key, group_name)",
            "user_key",
            "group_name",
        ),
    }
    index = reduce(
        DataFrame.unionByName,
        (df.withColumn("op", lit(op)) for op, df in index_by_op.items()),
    )
    join_keys = ["op", "field", "wanted"]
    requests = (
        filter_calls(calls, *index_by_op)
        .withColumn("wanted", explode("ids"))
        .filter("wanted IS NOT NULL")
        .selectExpr("call_id", "op", "field", "lower(wanted) AS wanted")
        .distinct()
    )
    matches = materialize(
        lookup_join(index, requests.select(*join_keys).distinct(), join_keys, "semi")
    )
    unmatched = lookup_join(
        requests, matches.select(*join_keys).distinct(), join_keys, "anti"
    )
    results = many_to_many_join(requests, matches, join_keys).unionByName(
        unmatched, allowMissingColumns=True
    )
    return results.select("call_id", "wanted", "entity_id", "entity_name")


def _index(
    table: DataFrame, id_column: str, name_expr: str, *extra_fields: str
) -> DataFrame:
    """Unpivot a table to one row per entity and non-null lookup ``field``."""
    fields = [id_column, "external_id", *extra_fields]
    entities = table.selectExpr(
        f"{id_column} AS entity_id", f"{name_expr} AS entity_name", *fields
    )
    values = entities.unpivot(["entity_id", "entity_name"], fields, "field", "wanted")
    return values.filter("wanted IS NOT NULL").withColumn("wanted", lower("wanted"))
