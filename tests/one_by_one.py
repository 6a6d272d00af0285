"""Row-by-row reference implementations of the order-dependent jobs, to verify the Spark versions."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

from tests.support import Record

LONDON = ZoneInfo("Europe/London")
DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)

SESSION_FIELDS = {
    *("name", "description", "external_id", "folder_id", "creator_id"),
    *("is_broadcast", "is_public", "inherit_viewer_access"),
}
FOLDER_FIELDS = {
    *("name", "description", "external_id", "parent_id"),
    *("is_public", "allow_public_notes", "allow_session_download", "enable_podcast"),
}
PRINCIPAL_FIELDS = {
    *("first_name", "last_name", "email", "bio", "system_role"),
    *("email_notifications", "is_public"),
}
_FLAG_PREFIXES = ("is_", "allow_", "enable_", "inherit_", "email_")


def to_utc(local_time: datetime | None) -> datetime | None:
    return local_time and local_time.replace(tzinfo=LONDON, fold=0).astimezone(
        UTC
    ).replace(tzinfo=None)


def key(text: str | None) -> str | None:
    return None if text is None else text.strip().lower()


def ids(items: list | None) -> set:
    return set(items or ()) - {None}


def deduplicate_and_sort_calls(calls: list[Record], *ops: str) -> list[Record]:
    calls_by_id = {
        call["call_id"]: call for call in calls if not ops or call["op"] in ops
    }
    return [calls_by_id[call_id] for call_id in sorted(calls_by_id)]


def has_valid_interval(row: Record) -> bool:
    return (
        None not in (row["start_utc"], row["end_utc"])
        and row["end_utc"] > row["start_utc"]
    )


def get_session_interval(session: Record) -> tuple[datetime, datetime] | None:
    start = session["start_utc"]
    seconds = session["duration_s"] or 0
    return (
        (start, start + timedelta(seconds=seconds)) if start and seconds > 0 else None
    )


def get_update_value(call: Record) -> str | bool | None:
    return call["flag" if call["field"].startswith(_FLAG_PREFIXES) else "text"]


def is_valid_field_update(call: Record, fields: set) -> bool:
    nullable_fields = (
        {"name", "description", "external_id"}
        if call["op"] == "update_session"
        else fields
    )
    return call["field"] in fields and (
        call["field"] in nullable_fields or get_update_value(call) is not None
    )


def expand_occurrences(call: Record, session: Record) -> list[tuple]:
    """Return the local date, UTC start and UTC end of each occurrence requested by a call."""
    interval = get_session_interval(session)
    if not (interval and ids(session["recorder_ids"]) and call["end_utc"]):
        return []
    local_start = (
        interval[0].replace(tzinfo=UTC).astimezone(LONDON).replace(tzinfo=None)
    )
    starts = (
        local_start + n * DAY
        for n in range(1, (call["end_utc"].date() - local_start.date()).days + 1)
    )
    matching_starts = [
        start for start in starts if start.strftime("%A") in ids(call["week_days"])
    ]
    return [
        (start.date(), to_utc(start), to_utc(start) + (interval[1] - interval[0]))
        for start in matching_starts
    ]


class RecorderSchedule:
    """Track the booked intervals of each recorder for conflict detection."""

    def __init__(self, sessions: list[Record] = ()) -> None:
        self._held = defaultdict(list)
        for session in sessions:
            if interval := get_session_interval(session):
                self.book(
                    session["session_id"], ids(session["recorder_ids"]), *interval
                )

    def book(self, holder, recorder_ids, start, end) -> None:
        for recorder_id in recorder_ids:
            self._held[recorder_id].append((holder, start, end))

    def holders(self, recorder_ids, start, end) -> list:
        bookings = (
            booking
            for recorder_id in recorder_ids
            for booking in self._held[recorder_id]
        )
        return sorted(
            {
                holder
                for holder, other_start, other_end in bookings
                if other_start < end and start < other_end
            }
        )


def compute_booking_results(calls, recorders, sessions) -> list[tuple]:
    known_recorder_ids = {recorder["recorder_id"] for recorder in recorders}
    existing_schedule = RecorderSchedule(sessions)
    new_schedule = RecorderSchedule()
    results = []
    for call in deduplicate_and_sort_calls(calls, "schedule_recording"):
        if not (
            has_valid_interval(call)
            and call["ids"]
            and set(call["ids"]) <= known_recorder_ids
        ):
            results.append((call["call_id"], "invalid", [], []))
            continue
        request = (call["ids"], call["start_utc"], call["end_utc"])
        conflicts = (
            existing_schedule.holders(*request),
            new_schedule.holders(*request),
        )
        if not any(conflicts):
            new_schedule.book(call["call_id"], *request)
        results.append(
            (call["call_id"], "conflict" if any(conflicts) else "scheduled", *conflicts)
        )
    return results


def compute_recurring_bookings(calls, sessions) -> list[tuple]:
    sessions_by_id = {session["session_id"]: session for session in sessions}
    schedule, results = RecorderSchedule(sessions), []
    for call in deduplicate_and_sort_calls(calls, "schedule_recurring"):
        session = sessions_by_id.get(call["target_id"])
        for day, start, end in expand_occurrences(call, session) if session else ():
            request = (ids(session["recorder_ids"]), start, end)
            status = "conflict" if schedule.holders(*request) else "scheduled"
            if status == "scheduled":
                schedule.book("repeat", *request)
            results.append(
                (call["call_id"], day, call["target_id"], start, end, status)
            )
    return results


def reschedule_sessions(calls, sessions) -> list[tuple]:
    sessions_by_id = {session["session_id"]: session for session in sessions}
    latest_calls = {
        call["target_id"]: call
        for call in deduplicate_and_sort_calls(calls, "update_recording_time")
    }
    latest_calls.pop(None, None)
    schedule, results = RecorderSchedule(sessions), []
    for call in deduplicate_and_sort_calls(list(latest_calls.values())):
        target_id = call["target_id"]
        start = call["start_utc"]
        end = call["end_utc"]
        session = sessions_by_id.get(target_id)
        if not session:
            outcome = ("unknown_session", None, None)
        elif not has_valid_interval(call):
            outcome = ("invalid", session["start_utc"], session["duration_s"])
        elif set(schedule.holders(ids(session["recorder_ids"]), start, end)) - {
            target_id
        }:
            outcome = ("conflict", session["start_utc"], session["duration_s"])
        else:
            schedule.book(target_id, ids(session["recorder_ids"]), start, end)
            outcome = ("moved", start, (end - start).total_seconds())
        results.append((target_id, call["call_id"], *outcome))
    return sorted(results)


def simulate_import_runs(
    runs: list[tuple[datetime, list[Record]]], recorders, folders, sessions
) -> list:
    """Return each due event, its status and the run that booked it, per ``(as_of, events)`` run."""
    recorders_by_room = defaultdict(list)
    for recorder in recorders:
        recorders_by_room[key(recorder["name"])].append(recorder["recorder_id"])
    folder_name_counts = Counter(
        key(folder["name"]) for folder in folders if folder["name"] is not None
    )
    schedule = RecorderSchedule(sessions)
    ledger = {}
    results = []
    for run_id, (as_of, events) in enumerate(runs, start=1):
        events_by_sort_key = {
            (
                to_utc(event["start_time"]),
                event["set_id"],
                event["slot_id"],
                event["start_time"],
            ): event
            for event in events
        }
        for (start, *event_key), event in sorted(events_by_sort_key.items()):
            if not as_of <= start <= as_of + DAY:
                continue
            event_key = tuple(event_key)
            end = (to_utc(event["finish_time"]) or start) - timedelta(minutes=1)
            recorder_ids = recorders_by_room[key(event["room_id"])]
            if event["room_id"] is None or end <= start:
                status = "invalid_event"
            elif len(recorder_ids) != 1:
                status = "ambiguous_recorder" if recorder_ids else "no_recorder"
            elif folder_name_counts[key(event["lecturer_ids"])] > 1:
                status = "ambiguous_folder"
            elif event_key in ledger:
                status = "already_scheduled"
            elif schedule.holders(recorder_ids, start, end):
                status = "conflict"
            else:
                status, ledger[event_key] = "scheduled", run_id
                schedule.book("event", recorder_ids, start, end)
            booking_run_id = ledger[event_key] if status.endswith("scheduled") else None
            results.append((run_id, *event_key, status, booking_run_id))
    return sorted(results)


def simulate_booking_sync(
    runs: list[tuple[datetime, list[Record]]], recorders, folders, sessions
) -> list:
    """Return all bookings across snapshots; each first withdraws bookings whose event changed."""
    recorders_by_room = defaultdict(list)
    for recorder in recorders:
        recorders_by_room[key(recorder["name"])].append(recorder["recorder_id"])

    def get_desired_booking(event: Record) -> tuple:
        recorder_ids = (
            [] if event["room_id"] is None else recorders_by_room[key(event["room_id"])]
        )
        end = event["finish_time"] and to_utc(event["finish_time"]) - timedelta(
            minutes=1
        )
        return (
            recorder_ids[0] if len(recorder_ids) == 1 else None,
            to_utc(event["start_time"]),
            end,
        )

    active, withdrawn = {}, []
    for as_of, rows in runs:
        events = {
            (row["set_id"], row["slot_id"], row["start_time"]): row for row in rows
        }
        for event_key, (_, recorder, start, end) in list(active.items()):
            desired = (
                get_desired_booking(events[event_key]) if event_key in events else None
            )
            if as_of <= start and desired != (recorder, start, end):
                reason = (
                    "cancelled"
                    if not desired
                    else "room" if desired[0] != recorder else "length"
                )
                withdrawn.append((*event_key, *active.pop(event_key), as_of, reason))
        booked_sessions = [
            dict(
                session_id="",
                recorder_ids=[recorder_id],
                start_utc=start,
                duration_s=(end - start) / SECOND,
            )
            for _, recorder_id, start, end in active.values()
        ]
        unbooked = [
            event for event_key, event in events.items() if event_key not in active
        ]
        for outcome in simulate_import_runs(
            [(as_of, unbooked)], recorders, folders, sessions + booked_sessions
        ):
            if outcome[4] == "scheduled":
                active[outcome[1:4]] = (
                    as_of,
                    *get_desired_booking(events[outcome[1:4]]),
                )
    return sorted(
        [
            *withdrawn,
            *(
                (*event_key, *booking, None, None)
                for event_key, booking in active.items()
            ),
        ]
    )


def compute_rebookings(
    stale_bookings: list[Record], events: list[Record], sessions, now: datetime
) -> list[tuple]:
    """Return the outcome of each stale booking, applying moves in order of new start time."""
    events_by_name = {}
    for event in sorted(events, key=lambda event: (event["set_id"], event["slot_id"])):
        name_prefix = f"{event['module_ids']} - {event['room_id'] or ''}"
        events_by_name.setdefault(
            f"{name_prefix} - {event['start_time']:%d/%m/%Y %H:%M:%S}", event
        )
    active_sessions = {session["session_id"]: session for session in sessions}
    moves, results = [], []
    for row in stale_bookings:
        session = active_sessions.pop(row["session_id"])
        if row["action"] == "cancel":
            results.append((row["session_id"], "cancelled", None, None, None))
        else:
            name = f"{session['name'].rpartition(' - ')[0]} - {row['new_start']:%d/%m/%Y %H:%M:%S}"
            moves.append(
                (events_by_name[name]["start_utc"], row["session_id"], name, session)
            )

    schedule = RecorderSchedule(active_sessions.values())
    used_names = {session["name"] for session in active_sessions.values()}
    for start, session_id, name, session in sorted(moves):
        end = (events_by_name[name]["finish_utc"] or start) - timedelta(minutes=1)
        request = (ids(session["recorder_ids"]), start, end)
        if end <= start or start < now:
            results.append((session_id, "invalid", None, None, None))
        elif name in used_names or schedule.holders(*request):
            status = "duplicate" if name in used_names else "conflict"
            results.append((session_id, status, None, None, None))
        else:
            schedule.book(session_id, *request)
            used_names.add(name)
            results.append((session_id, "moved", name, start, (end - start) / SECOND))
    return sorted(results)


def answer(
    responses: list[Record], action: str, subject: str, start: datetime | None
) -> tuple:
    """Return a request's status and returned ID after up to four attempts."""
    request_key = (action, key(subject), start)
    matching_responses = [
        r
        for r in responses
        if (r["action"], key(r["subject"]), r["start_utc"]) == request_key
    ]
    for attempt in range(1, 5):
        attempt_responses = sorted(
            (r["response_id"], r) for r in matching_responses if r["attempt"] == attempt
        )
        if attempt_responses and attempt_responses[0][1]["outcome"] == "ok":
            return "accepted", attempt_responses[0][1]["returned_id"]
        if attempt_responses and attempt_responses[0][1]["outcome"] == "refused":
            return "refused", None
    return "failed", None


def reconcile_runs(
    first_outcomes: list[Record],
    later_run: tuple,
    responses,
    recorders,
    folders,
    sessions,
):
    """Return each event's receipt from ``first_outcomes`` and its status in ``later_run``."""
    existing_folders = {key(folder["name"]) for folder in folders}
    required_folders = {
        row["folder_key"]
        for row in first_outcomes
        if row["status"] in ("scheduled", "conflict")
    }
    created_folders = {
        k
        for k in required_folders - existing_folders
        if answer(responses, "create_folder", k, None)[0] == "accepted"
    }
    receipts, booked_sessions = {}, []
    for row in first_outcomes:
        event_key, start = (row["set_id"], row["slot_id"], row["start_time"]), row[
            "start_utc"
        ]
        receipts[event_key] = (
            "skipped" if row["status"] == "scheduled" else None,
            None,
        )
        if (
            row["status"] == "scheduled"
            and row["folder_key"] in existing_folders | created_folders
        ):
            receipts[event_key] = answer(responses, "book", row["recorder_id"], start)
        if receipts[event_key][0] == "accepted":
            duration_s = (row["end_utc"] - start) / SECOND
            booked_sessions.append(
                row | {"recorder_ids": [row["recorder_id"]], "duration_s": duration_s}
            )

    folder_keys = {
        (e["set_id"], e["slot_id"], e["start_time"]): key(e["lecturer_ids"])
        for e in later_run[1]
    }
    statuses = {}
    for outcome in simulate_import_runs(
        [later_run], recorders, folders, sessions + booked_sessions
    ):
        event_key, status = outcome[1:4], outcome[4]
        if receipts.get(event_key, [None])[0] == "accepted":
            status = "already_scheduled"
        is_folder_missing = (
            folder_keys[event_key] not in existing_folders
            and folder_keys[event_key] not in created_folders
        )
        statuses[event_key] = (
            status,
            status in ("scheduled", "conflict") and is_folder_missing,
        )
    return sorted(
        (
            *event_key,
            *receipts.get(event_key, (None, None)),
            *statuses.get(event_key, (None, False)),
        )
        for event_key in receipts.keys() | statuses.keys()
    )


def build_created_row(call: Record) -> Record:
    """Return the column values set by a create call."""
    text = call["text"]
    flag = call["flag"]
    provider = call["provider"]
    return {
        "add_session": {
            "session_id": call["target_id"],
            "name": text,
            "folder_id": call["folder_id"],
            "creator_id": call["caller_id"],
            "is_broadcast": bool(flag),
            "is_public": False,
            "inherit_viewer_access": False,
            "state": "Created",
        },
        "add_folder": {
            "folder_id": call["target_id"],
            "name": text,
            "parent_id": call["folder_id"],
            "is_public": flag,
        },
        "create_user": {
            "principal_id": call["target_id"],
            "kind": "user",
            "user_key": text,
            "system_role": call["role"],
        },
        "create_group": {
            "principal_id": call["target_id"],
            "kind": "group",
            "system_role": "None",
            "group_name": text,
            "group_type": "Internal" if provider is None else "External",
            "provider": provider,
            "external_id": None if provider is None else call["external_id"],
        },
    }[call["op"]]


def has_user_key(principals, user_key: str) -> bool:
    keys = (
        row["user_key"].lower() for row in principals if row["user_key"] is not None
    )
    return user_key.lower() in keys


def apply_updates(
    table: list[Record], calls, create_op: str, update_op: str, fields: set
) -> list[Record]:
    null_row = dict.fromkeys(table[0])
    rows = {next(iter(row.values())): {**row, "last_call_id": None} for row in table}
    for call in deduplicate_and_sort_calls(calls, create_op, update_op):
        target_id = call["target_id"]
        if call["op"] == update_op:
            if target_id in rows and is_valid_field_update(call, fields):
                rows[target_id] |= {
                    call["field"]: get_update_value(call),
                    "last_call_id": call["call_id"],
                }
        elif (
            target_id is None
            or target_id in rows
            or (create_op, call["folder_id"]) == ("add_session", None)
        ):
            continue
        elif create_op != "create_user" or not (
            call["text"] is None or has_user_key(rows.values(), call["text"])
        ):
            rows[target_id] = {
                **null_row,
                **build_created_row(call),
                "last_call_id": call["call_id"],
            }
    return list(rows.values())


def sync_memberships(calls, principals) -> list[tuple]:
    reserved_ids = {row["principal_id"] for row in principals} | {None}
    groups = {row["principal_id"]: row for row in principals if row["kind"] == "group"}
    users = [row for row in principals if row["kind"] == "user"]
    initial_memberships = {
        user["principal_id"]: ids(user["group_ids"]) & groups.keys() for user in users
    }
    memberships = {
        user: set(group_ids) for user, group_ids in initial_memberships.items()
    }
    for call in deduplicate_and_sort_calls(
        calls, "create_group", "add_members", "remove_members", "sync_user"
    ):
        op = call["op"]
        target_id = call["target_id"]
        requested_ids = ids(call["ids"])
        if op == "sync_user":
            if target_id in memberships:
                memberships[target_id] = sync_external_groups(
                    memberships[target_id], groups, requested_ids
                )
            continue
        if op == "create_group":
            if target_id in reserved_ids or target_id in groups:
                continue
            groups[target_id] = build_created_row(call)
        elif target_id not in groups or groups[target_id]["group_type"] != "Internal":
            continue
        for user in requested_ids & memberships.keys():
            (
                memberships[user].discard
                if op == "remove_members"
                else memberships[user].add
            )(target_id)
    return sorted(
        (
            group,
            user,
            groups[group]["group_type"],
            group not in initial_memberships[user],
        )
        for user in memberships
        for group in memberships[user]
    )


def sync_external_groups(
    current_groups: set, groups: dict[str, Record], external_ids: set
) -> set:
    external_groups = {
        group_id
        for group_id, group in groups.items()
        if group["group_type"] == "External"
    }
    return current_groups - external_groups | {
        group_id
        for group_id in external_groups
        if groups[group_id]["external_id"] in external_ids
    }


def compute_teaching_teams(entries: list[Record]) -> list[tuple]:
    team_by_login, logins_by_slot = {}, defaultdict(set)
    for entry in entries:
        if login := key(entry["lecturer_id"]):
            team_by_login[login] = {login}
            if None not in (entry["set_id"], entry["slot_id"]):
                logins_by_slot[
                    entry["set_id"].rstrip(" ").upper(), entry["slot_id"]
                ].add(login)
    for first, *others in logins_by_slot.values():
        for other in others:
            smaller_team, larger_team = sorted(
                (team_by_login[first], team_by_login[other]), key=len
            )
            if smaller_team is not larger_team:
                larger_team |= smaller_team
                team_by_login |= dict.fromkeys(smaller_team, larger_team)
    return sorted(
        (login, min(team), len(team)) for login, team in team_by_login.items()
    )
