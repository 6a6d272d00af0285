"""Report tests using hand-written inputs and manually calculated expected results."""

import pytest
from slotcast.reports.clashes import count_daily_clashes
from tests.by_hand import make_slot
from tests.support import parse_time, collect_tuples

TUESDAY_SLOTS = [
    make_slot(1, "9:00", 120, dept_id="art "),
    make_slot(1, slot_entry=2, lecturer_id=" BEN"),
    make_slot(2, "10:00", 120, dept_id="ART", room_id=" hall"),
    make_slot(3, "12:00", 60, lecturer_id="ben"),
    make_slot(4, "17:30", 90, room_id="Yard", lecturer_id=""),
    make_slot(5, "8:00", 30, room_id="Loft", lecturer_id=None),
    make_slot(6, "9:30", 0),
]
HALL_RECORDERS = [("r1", "HALL ")]


def test_daily_clashes_avoid_per_lecturer_fan_out_on_skewed_slot(spark):
    start_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-04-09')"
    slot_df = spark.range(50_000).selectExpr("'S' AS set_id", "1L AS slot_id", "id")
    time_exprs = [
        "60 AS duration",
        f"{start_expr} AS start_time",
        f"{start_expr} + INTERVAL 2 SECOND finish_time",
    ]
    daily_clashes = count_daily_clashes(
        slot_df.selectExpr("*", *time_exprs),
        slot_df.selectExpr("*", "string(id) lecturer_id"),
    )
    assert collect_tuples(
        daily_clashes.groupBy("n_pairs", "first_overlap").count()
    ) == [(49_999, parse_time("04-09 00:00:01"), 50_000)]
