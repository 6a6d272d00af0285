"""Declared schemas of the source tables, and the capture service's enumerations.

Timestamps are timezone-naive: UTC if the column name ends in ``_utc``, else local wall-clock time.
"""

# Columns of the timetable view, shared by the event feed and the CSV exports.
ROOM_EVENT_TYPES = {
    "set_id": "string",
    "slot_id": "bigint",
    "slot_entry": "int",
    "start_time": "timestamp_ntz",
    "duration": "int",
    "finish_time": "timestamp_ntz",
    "room_id": "string",
    "class_id": "string",
    "classification_name": "string",
    "mod_grp_code": "string",
    "module_ids": "string",
    "dept_id": "string",
    "lecturer_ids": "string",
}
ROOM_EVENTS_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in ROOM_EVENT_TYPES.items()
)

SLOT_KEY = ["set_id", "slot_id"]
EVENT_KEY = ["set_id", "slot_id", "start_time"]

# The same keys for windows and joins. Spark sorts fastest with the highest-cardinality one first.
BY_SLOT = ["slot_id", "set_id"]
BY_EVENT = ["slot_id", "start_time", "set_id"]

TABLE_SCHEMAS = {
    "timetable": """
        set_id string, slot_id bigint, slot_entry int, slot_total int, inst_id string,
        week_day int, week_id bigint, start_time string, finish_time string, duration int,
        room_id string, classif string, module_id string, mod_grp_code string,
        cls_grp_code string, dept_id string, lecturer_id string""",
    "calendar_map": "set_id string, week_num int, day_posn int, map_date date",
    "week_map": "set_id string, week_id bigint, week_number int",
    "classifications": "set_id string, class_id string, type string, name string",
    "slot_changes": """
        set_id string, slot_id bigint, change_key bigint, changed_on timestamp_ntz,
        change_data_type string""",
    "event_feed": f"feed_id bigint, as_of_utc timestamp_ntz, {ROOM_EVENTS_SCHEMA}",
    "landed_files": """
        file_id bigint, kind string, site string, fetched_utc timestamp_ntz, page_number int,
        body string""",
    "recorders": """
        recorder_id string, name string, external_id string, machine_ip string, state string,
        devices array<struct<device_type: string, is_capturing: boolean, name: string>>,
        lookup_rooms array<string>""",
    "folders": """
        folder_id string, name string, parent_id string, external_id string, description string,
        is_public boolean, allow_public_notes boolean, allow_session_download boolean,
        enable_podcast boolean, creator_ids array<string>, viewer_ids array<string>""",
    "sessions": """
        session_id string, name string, folder_id string, creator_id string, external_id string,
        description string, recorder_ids array<string>, start_utc timestamp_ntz,
        duration_s double, state string, status_message string, is_broadcast boolean,
        is_public boolean, inherit_viewer_access boolean, viewer_ids array<string>""",
    "access_principals": """
        principal_id string, kind string, system_role string, user_key string,
        first_name string, last_name string, email string, email_notifications boolean,
        bio string, group_ids array<string>, group_name string, group_type string,
        provider string, external_id string, is_public boolean""",
    "service_calls": """
        call_id bigint, called_utc timestamp_ntz, caller_id string, op string, target_id string,
        folder_id string, session_id string, ids array<string>, field string, text string,
        flag boolean, role string, external_id string, provider string, channel string,
        start_utc timestamp_ntz, end_utc timestamp_ntz, offset_s double,
        week_days array<string>, states array<string>,
        listing struct<sort_by: string, increasing: boolean, page_number: int, page_size: int>""",
    "service_responses": """
        response_id bigint, action string, subject string, start_utc timestamp_ntz, attempt int,
        outcome string, returned_id string, message string""",
    "transcript_files": "file_id bigint, session_id string, file_name string, body string",
    "room_register": """
        register_id bigint, room_id string, building string, capacity int, is_virtual boolean""",
}

# The service's enumerations, listed in its sort order.
RECORDER_STATES = (
    "Stopped",
    "Previewing",
    "Recording",
    "Paused",
    "Faulted",
    "Disconnected",
    "Blocked",
)
SESSION_STATES = (
    "Created",
    "Scheduled",
    "Recording",
    "Broadcasting",
    "Processing",
    "Complete",
)
SYSTEM_ROLES = ("None", "Videographer", "Admin")
ACCESS_ROLES = ("Creator", "Viewer")
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# The states in which a recorder cannot capture.
OUT_OF_ORDER_STATES = ("Faulted", "Disconnected", "Blocked")
