"""Tests for operator shuffle volume when the input tables are too large to broadcast.

All test data is synthetic.
"""

from datetime import date, timedelta
from hashlib import md5

import pytest
from pyspark.sql.functions import expr
from slotcast.operators.intervals import find_overlapped_spans
from slotcast.operators.joins import sparse_lookup_join
from slotcast.plans.delivery import ReplayService
from slotcast.plans.jobs import (
    building_move_plan,
    ledger_rebuild,
    room_move_plan,
    term_import,
)
from slotcast.plans.portable import assign_units
from slotcast.reports.jobs import lecturer_clashes, lecturer_workload
from slotcast.sources.storage import materialize
from slotcast.sources.tables import read_table
from tests.support import parse_time, table, measure_shuffle, collect_tuples

N_SLOTS = 2000
N_WEEKS = 10
N_ROOMS = 250
N_SESSIONS = 5000
N_EVENTS = N_SLOTS * N_WEEKS


def random_text(seed: int) -> str:
    return md5(str(seed).encode()).hexdigest()


@pytest.fixture(autouse=True)
def only_tiny_tables_fit_broadcast(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "12k")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_sparse_lookup_matches_regular_join_and_shuffles_few_rows(
    spark, nothing_fits_broadcast, how
):
    key_expr = "CASE WHEN id < 1500 THEN 0 WHEN id % 7 > 0 THEN id END AS key"
    df = materialize(spark.range(30_000).selectExpr("id", key_expr))
    lookup_df = spark.range(0, 30_000, 100).selectExpr(
        "nullif(id, 100) AS key", "-id AS value"
    )
    joined, shuffle = measure_shuffle(
        spark, lambda: collect_tuples(sparse_lookup_join(df, lookup_df, "key", how))
    )
    assert joined == collect_tuples(df.join(lookup_df, "key", how))
    assert shuffle.rows < 5000


def test_sparse_lookup_matches_join_keys_of_different_types(
    spark, nothing_fits_broadcast
):
    lookup_df = table(spark, "id int", [(3,)])
    assert collect_tuples(
        sparse_lookup_join(spark.range(10), lookup_df, "id", "semi")
    ) == [(3,)]


def test_overlaps_across_midnight_are_not_pruned(spark, nothing_fits_broadcast):
    def make_intervals(*rows):
        schema = "room string, start_utc timestamp_ntz, end_utc timestamp_ntz"
        return table(
            spark,
            schema,
            [(room, parse_time(start), parse_time(end)) for room, start, end in rows],
        )

    overnight = ("04-08 22:00", "04-10 02:00")
    morning = ("04-09 09:00", "04-09 10:00")
    probes_df = make_intervals(
        ("a", *overnight), ("b", *morning), ("c", *morning), ("d", *morning)
    )
    busy_df = make_intervals(
        ("a", *morning),
        ("b", *overnight),
        ("b", *morning),
        ("c", morning[1], overnight[1]),
    )
    overlapped_df = find_overlapped_spans(probes_df, busy_df, ["room"])
    assert collect_tuples(overlapped_df, "room", "n_overlaps") == [("a", 1), ("b", 2)]


def test_unmatched_responses_are_not_shuffled(spark):
    base_response = {"action": "create_user", "attempt": 1, "outcome": "ok"}
    responses = [
        base_response | {"response_id": n, "subject": random_text(n)}
        for n in range(5000)
    ]
    service = ReplayService(materialize(table(spark, "service_responses", responses)))
    schema = "run_id long, action string, action_id string, subject string, start_utc timestamp_ntz"
    subjects = {"a": f" {random_text(7).upper()}", "b": "nobody"}
    calls_df = table(
        spark, schema, [(1, "create_user", *item) for item in subjects.items()]
    )
    receipts, shuffle = measure_shuffle(
        spark, lambda: collect_tuples(service(calls_df), "action_id", "status")
    )
    assert receipts == [("a", "accepted"), ("b", "failed")]
    assert shuffle.rows < len(responses) / 10


@pytest.mark.parametrize("links_per_task", [500, 100_000])
def test_assign_units_resolves_long_booking_chains_with_bounded_shuffle(
    spark, links_per_task
):
    start = expr("TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, int(id DIV 3))")
    bookings_df = spark.range(6000).selectExpr(
        "*", "'S' set_id", "id slot_id", "'D' dept_id"
    )
    time_columns = {
        "start_time": start,
        "start_utc": start,
        "end_utc": start + timedelta(hours=1),
    }
    bookings_df = bookings_df.withColumns(time_columns).drop("id")
    units, shuffle = measure_shuffle(
        spark,
        lambda: collect_tuples(
            assign_units(bookings_df, links_per_task), "slot_id", "unit"
        ),
    )
    assert units == [(n, n % 3 + 1) for n in range(6000)]
    assert shuffle.rows < 12 * 6000
