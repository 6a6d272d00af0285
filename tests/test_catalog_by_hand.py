"""Tests for the catalog jobs, using hand-written rows and manually derived expected results."""

from pyspark.sql.functions import lit, lower

from slotcast.catalog import jobs
from tests.by_hand import make_call, make_folder, make_group, make_session, make_user
from tests.support import parse_time, collect_tuples


def make_page_request(
    sort_by="Name", page_number=0, page_size=25, ascending=True
) -> dict:
    return {
        "sort_by": sort_by,
        "increasing": ascending,
        "page_number": page_number,
        "page_size": page_size,
    }


def test_lower_uses_unicode_case_mapping(spark):
    assert collect_tuples(spark.range(1).select(lower(lit("Ⱟ")))) == [("ⱟ",)]


NOTE_CALLS = (
    make_call(
        "create_note",
        "n1",
        session_id="s1",
        text="first",
        channel="Main",
        offset_s=30.0,
    ),
    make_call(
        "create_note",
        "n2",
        session_id="s1",
        text="Then",
        start_utc=parse_time("04-01 09:00:10"),
    ),
    make_call("create_note", "n3", session_id="s1", text="the last", caller_id="u2"),
    make_call("create_note", "n4", session_id="gone", text="lost", offset_s=1.0),
    make_call("edit_note", "n1", text="THE first"),
    make_call("delete_note", "n4"),
    make_call("edit_note", "n4", text="revived?"),
    make_call("set_notes_public", session_id="s1", flag=True),
)
CAPTION_CALLS = (
    make_call("create_caption", session_id="s1", text="over", offset_s=3601.0),
    make_call(
        "create_caption",
        session_id="s1",
        text="early",
        start_utc=parse_time("04-01 08:59:59"),
    ),
    make_call("create_caption", session_id="s1", text=None, offset_s=10.0),
)
LECTURE_SESSIONS = [make_session("s1", "04-01 09:00")]


ACCESS_TABLES = {
    "access_principals": [
        make_user("u1", "g1", "g1", "gone"),
        make_user("u2"),
        make_group("g1"),
    ],
    "folders": [
        make_folder(
            "f1",
            creator_ids=["u2", "gone"],
            viewer_ids=["g1", "u1", None],
            is_public=True,
        ),
        make_folder("f2", parent_id="f1"),
    ],
    "sessions": [
        make_session(
            "s1",
            folder_id="f1",
            viewer_ids=["u2"],
            inherit_viewer_access=True,
            is_public=False,
        ),
        make_session(
            "s2",
            folder_id="f1",
            creator_id="g1",
            inherit_viewer_access=False,
            is_public=True,
        ),
    ],
}
