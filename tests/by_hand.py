"""Helpers for end-to-end job tests on small, hand-written synthetic datasets.

By default, set ``S`` covers Mondays and Tuesdays in the first two weeks of April 2024, when
London is on UTC+1. Week pattern 1 is the second week and pattern 2 is both weeks.
Timestamps and dates omit the year.
"""

from collections.abc import Iterable
from datetime import date, datetime
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame
from tests.support import Record, parse_time, collect_tuples

_DEFAULT_TABLES = {
    "calendar_map": [
        ("S", week, day, date(2024, 4, 7 * week + day - 7))
        for week in (1, 2)
        for day in (1, 2)
    ],
    "week_map": [("S", 1, 2), ("S", 2, 1), ("S", 2, 2), ("S", 3, 40)],
    "classifications": [
        ("S", "LEC", "TT_SLOT", "Lecture"),
        ("S", "HIRE", "ROOM", "Hire"),
    ],
}


def format_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, formatting timestamps and dates as short strings."""
    formats = {datetime: "%m-%d %H:%M", date: "%m-%d"}
    return [
        tuple(
            value.strftime(formats[type(value)]) if type(value) in formats else value
            for value in row
        )
        for row in collect_tuples(df, *columns)
    ]


def make_slot(
    slot_id: int, start: str | None = "9:00", duration: int = 60, **overrides
) -> Record:
    """Build a single-entry slot, scheduled on Tuesday 9 April by default."""
    defaults = {
        "set_id": "S",
        "slot_entry": 1,
        "slot_total": 1,
        "week_day": 2,
        "week_id": 1,
    }
    defaults |= {
        "classif": "LEC",
        "room_id": "Hall",
        "module_id": "M1",
        "lecturer_id": "ana",
    }
    return (
        defaults
        | {"slot_id": slot_id, "start_time": start, "duration": duration}
        | overrides
    )


def make_feed_row(
    as_of: str, slot_id: int | None, start: str = "04-09 10:00", **overrides
) -> Record:
    """Build a feed row. Use :func:`assign_ids` to set its ID."""
    defaults = {
        "set_id": "F",
        "room_id": "Hall",
        "module_ids": "M1",
        "lecturer_ids": "ana",
    }
    return (
        defaults
        | {
            "as_of_utc": parse_time(as_of),
            "slot_id": slot_id,
            "start_time": parse_time(start),
        }
        | overrides
    )


def make_session(
    session_id: str, start: str | None = None, minutes: float = 60, **overrides
) -> Record:
    """Build a scheduled session on recorder ``r1``."""
    defaults = {"session_id": session_id, "state": "Scheduled", "recorder_ids": ["r1"]}
    return (
        defaults
        | {"start_utc": start and parse_time(start), "duration_s": minutes * 60.0}
        | overrides
    )


def make_user(principal_id: str, *group_ids: str, **overrides) -> Record:
    return {
        "principal_id": principal_id,
        "kind": "user",
        "group_ids": group_ids,
    } | overrides


def make_group(principal_id: str, **overrides) -> Record:
    return {"principal_id": principal_id, "kind": "group"} | overrides


def make_folder(
    folder_id: str, name: str | None = None, parent_id: str | None = None, **overrides
) -> Record:
    return {
        "folder_id": folder_id,
        "name": name,
        "parent_id": parent_id,
        "is_public": False,
    } | overrides


def make_call(op: str, target_id: str | None = None, **overrides) -> Record:
    """Build a call made by user ``u1``. Use :func:`assign_ids` to set its ID."""
    return {"op": op, "target_id": target_id, "caller_id": "u1"} | overrides


def assign_ids(id_column: str, rows: Iterable[Record]) -> list[Record]:
    """Assign sequential IDs from 1, then reverse the rows so tests cannot rely on file order."""
    return [row | {id_column: row_id} for row_id, row in enumerate(rows, start=1)][::-1]


def make_call_log(*rows: Record) -> list[Record]:
    """Build a call log in which every call is delivered twice."""
    return assign_ids("call_id", rows) * 2
