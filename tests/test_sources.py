"""Tests for file formats and the database connection. All file contents are synthetic."""

from pathlib import Path
from uuid import uuid4

import pytest
from slotcast.sources import recorder_pages
from slotcast.sources.schemas import ROOM_EVENT_TYPES
from slotcast.sources.tables import SchemaMismatch, check_schema
from tests.support import parse_time, table, collect_tuples

EVENT = dict.fromkeys(ROOM_EVENT_TYPES) | {
    "set_id": "#1",
    "slot_id": 2**40,
    "slot_entry": 1,
    "start_time": parse_time("03-31 01:30"),
    "duration": -30,
    "room_id": "1.10",
    "class_id": " É ",
    "classification_name": 'Studio "crit"',
    "mod_grp_code": "",
    "module_ids": "a, b\\",
    "lecturer_ids": "c\\",
}


def make_landed_files_df(spark, kind: str, *bodies: str):
    metadata = {
        "kind": kind,
        "site": "north",
        "fetched_utc": parse_time("04-09 08:00"),
        "page_number": 0,
    }
    rows = [
        metadata | {"file_id": file_id, "body": body}
        for file_id, body in enumerate(bodies)
    ]
    return table(spark, "landed_files", rows)


def test_ingest_parses_valid_xml_and_quarantines_malformed_pages(spark, tmp_path):
    page = """<ListRecordersResponse>
      <PagedResults>
        <RemoteRecorder kind="new">
          <Devices/><Id>007</Id><Name> R&amp;D&#x9;</Name><ExternalId/><Added>no</Added>
        </RemoteRecorder>
        <RemoteRecorder><Name><![CDATA[a<b]]></Name><State> </State></RemoteRecorder>
      </PagedResults>
    </ListRecordersResponse>"""
    page_with_prolog = (
        f'\N{BYTE ORDER MARK}<?xml version="1.0"?>\n{page}\n<!-- end -->\n'
    )
    malformed_pages = [
        page[:-1],
        page + page,
        f"{page} x",
        page.replace("&amp;", "&"),
        "",
        "Service down",
    ]

    recorders = recorder_pages.ingest(
        make_landed_files_df(
            spark, "recorder_page", page_with_prolog, *malformed_pages
        ),
        str(tmp_path),
    )

    columns = (
        "file_id",
        "position",
        "recorder_id",
        "name",
        "external_id",
        "state",
        "devices",
    )
    assert collect_tuples(recorders, *columns) == [
        (0, 1, "007", " R&D\t", "", None, []),
        (0, 2, None, "a<b", None, " ", None),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/unreadable_pages")
    assert collect_tuples(quarantined_df, "file_id", "body") == list(
        enumerate(malformed_pages, start=1)
    )


@pytest.fixture
def url(spark) -> str:
    """Return the JDBC URL of a new in-memory Derby database in this JVM; no server is needed."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return f"jdbc:derby:memory:test_{uuid4().hex};create=true"


def test_check_schema_raises_on_mismatch(spark, tmp_path):
    table(spark, "set_id string, week_id string").write.parquet(
        f"{tmp_path}/week_map.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="week_id should be bigint but is string; week_number"
    ):
        check_schema(spark, str(tmp_path), "week_map")
