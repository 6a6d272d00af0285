"""Tests for timetable business rules using hand-written rows."""

from dataclasses import replace
from datetime import date

import pytest

from slotcast.timetable.event_store import EventStore, filter_edits_before
from slotcast.timetable.events import build_room_events, build_teaching_events
from slotcast.timetable.lists import get_slot_lecturers, register_list_functions
from slotcast.timetable.model import Timetable
from tests.support import parse_time, get_physical_plan, table, collect_tuples


def make_entry(slot_id: int, **values) -> dict:
    defaults = {
        "set_id": "S",
        "slot_entry": 1,
        "slot_total": 1,
        "week_day": 2,
        "week_id": 1,
    }
    return (
        defaults
        | {
            "slot_id": slot_id,
            "start_time": "9:00",
            "duration": 60,
            "classif": "LEC",
        }
        | values
    )


def make_edit(
    slot_id: int, changed_on: str = "04-01 12:00", kind: str | None = "ROOM"
) -> dict:
    return {
        "set_id": "s ",
        "slot_id": slot_id,
        "changed_on": parse_time(changed_on),
        "change_data_type": kind,
    }


@pytest.fixture
def one_tuesday(spark):
    """Return a factory for timetables whose calendar contains only 9 April 2024."""
    return lambda *entries: Timetable(
        table(spark, "timetable", entries),
        table(spark, "calendar_map", [("S", 1, 2, date(2024, 4, 9))]),
        table(spark, "week_map", [("S", 1, 1)]),
        table(spark, "classifications", [("S", "LEC", "TT_SLOT", "Lecture")]),
    )


def test_all_lecturers_sql_function_formats_and_truncates_lists(spark):
    long_logins = [f"login{n:05d}" for n in range(150)]
    cases = [
        ([("b  ", 2), (None, 2), ("A", 2)], "A, b"),
        ([("A", 2), ("A", 2)], "A, A"),
        ([("", 2), ("A", 2)], ", A"),
        ([("A", 1), ("B", 2)], "B"),
        ([("A", 1), (None, 2)], "Lecturer TBC"),
        ([("A  ", 1)], "A  "),
        ([("B", 1), ("a", None)], "a"),
        ([("A", 1), (None, 1)], "Lecturer TBC"),
        ([], "Lecturer TBC"),
        ([(login, 2) for login in long_logins], ", ".join(long_logins)[:200]),
        ([("", 2)] * 99 + [("xyz", 2)] * 9, ", " * 99 + "xy"),
        ([("", 2)] * 300, ", " * 100),
    ]
    rows = [
        make_entry(slot_id, lecturer_id=login, slot_total=total)
        for slot_id, (values, _) in enumerate(cases)
        for login, total in values
    ]
    entries = table(
        spark,
        "timetable",
        [*rows, make_entry(0, set_id="T", lecturer_id="X", slot_total=2)],
    )

    register_list_functions(entries)

    lecturer_lists = spark.sql(
        f"SELECT id, all_lecturers(id, 's ') FROM range({len(cases)})"
    )
    assert [text for _, text in collect_tuples(lecturer_lists)] == [
        expected for _, expected in cases
    ]
    untruncated_df = get_slot_lecturers(entries).filter("slot_id = 9")
    assert [
        login for (login,) in collect_tuples(untruncated_df, "lecturer_ids")
    ] == long_logins


def test_room_events_repeat_for_each_distinct_edit_type(spark, one_tuesday):
    timetable = one_tuesday(
        make_entry(1),
        make_entry(2),
        make_entry(3),
        make_entry(4, slot_entry=2),
        make_entry(5, week_id=9),
    )
    edits = [
        make_edit(2),
        make_edit(2, kind="room "),
        make_edit(3),
        make_edit(3, kind=None),
        make_edit(3, kind="TIME"),
    ]
    room_events = build_room_events(timetable, table(spark, "slot_changes", edits))
    assert collect_tuples(room_events, "slot_id") == [(1,), (2,), (3,), (3,), (3,)]


def test_refresh_updates_only_edited_slots(spark, tmp_path, one_tuesday):
    store = EventStore(spark, str(tmp_path))
    initial_timetable = one_tuesday(make_entry(1), make_entry(2), make_entry(3))
    store.rebuild(build_teaching_events(initial_timetable))
    edits = [
        make_edit(1, "04-02 00:00"),
        make_edit(2, "04-03 10:00"),
        make_edit(3),
        make_edit(4, "04-08 10:00"),
    ]
    applied_edits = filter_edits_before(
        table(spark, "slot_changes", edits), parse_time("04-02 00:00")
    )
    store.rebuild(build_teaching_events(initial_timetable), applied_edits)
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(
        store.read().filter("event_date = DATE '2024-04-09'")
    )
    updated_entries = [
        make_entry(1, start_time="11:00"),
        make_entry(3, start_time="12:00"),
        make_entry(4),
    ]
    updated_timetable = replace(
        initial_timetable, entries=table(spark, "timetable", updated_entries)
    )

    for n_copies in (1, 2):
        store.refresh(updated_timetable, table(spark, "slot_changes", edits * n_copies))
        assert collect_tuples(store.applied_edits(), "slot_id", "n_edits") == [
            (n, 1) for n in (1, 2, 3, 4)
        ]
        assert collect_tuples(store.read(), "slot_id", "start_time", "refreshed") == [
            (1, parse_time("04-09 11:00"), True),
            (3, parse_time("04-09 09:00"), False),
            (4, parse_time("04-09 09:00"), True),
        ]


def test_refresh_applies_late_arriving_and_future_dated_edits(
    spark, tmp_path, one_tuesday
):
    store = EventStore(spark, str(tmp_path))
    edits = [make_edit(1, "04-05 12:00")]
    start_times = {1: "9:00", 2: "9:00", 3: "9:00"}
    store.rebuild(
        build_teaching_events(one_tuesday(*map(make_entry, start_times))),
        table(spark, "slot_changes", edits),
    )
    for slot_id, changed_on in [
        (2, "12-24 12:00"),
        (1, "03-06 12:00"),
        (3, "04-06 12:00"),
    ]:
        start_times[slot_id] = "14:00"
        edits.append(make_edit(slot_id, changed_on))
        timetable = one_tuesday(
            *(make_entry(n, start_time=start) for n, start in start_times.items())
        )
        store.refresh(timetable, table(spark, "slot_changes", edits))

    expected_df = build_teaching_events(timetable)
    assert collect_tuples(store.read(), *expected_df.columns) == collect_tuples(
        expected_df
    )
