"""Ingest and audit the capture service's recorder list, which lands as paginated XML.

A poll is a snapshot of one site's list: all pages with the same ``site`` and ``fetched_utc``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    from_xml,
    lit,
    ltrim,
    posexplode,
    struct,
    transform,
    when,
)

from slotcast.functions.arrays import or_empty
from slotcast.operators.joins import lookup_join, repartition_if_small
from slotcast.operators.ordering import first_per_group
from slotcast.operators.paging import page_count
from slotcast.sources.storage import materialize, write_tables

FILE_KIND = "recorder_page"
POLL_KEY = ["site", "fetched_utc"]

# Read every value as a string so that one malformed value does not make the whole page unreadable.
_PAGE_SCHEMA = """
    PagedResults struct<RemoteRecorder: array<struct<
        Id: string, Name: string, ExternalId: string, MachineIP: string, State: string,
        Devices: struct<RemoteRecorderDevice: array<struct<
            DeviceType: string, IsCapturing: string, Name: string>>>>>>,
    TotalResultCount string,
    unparsed string"""
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": "unparsed",
}

# Spark stops parsing at the closing root tag; only comments and processing instructions may follow.
_TRAILING_CONTENT = r"(?s)</ListRecordersResponse\s*>(?:\s++|<!--.*?-->|<\?.*?\?>)*+."


def parse_pages(landed_files: DataFrame) -> DataFrame:
    """Parse each landed page into one row with its ``total`` and ``recorders`` array.

    Both are null for malformed XML. The raw ``body`` is retained only for malformed pages.
    """
    files = repartition_if_small(landed_files.filter(col("kind") == FILE_KIND))
    body_without_bom = ltrim("body", lit("\N{BYTE ORDER MARK}"))
    parsed = files.withColumn(
        "page", from_xml(body_without_bom, _PAGE_SCHEMA, _XML_OPTIONS)
    )
    is_parsed = expr("page IS NOT NULL AND page.unparsed IS NULL")
    flagged = parsed.withColumn(
        "is_readable", is_parsed & ~col("body").rlike(_TRAILING_CONTENT)
    )
    return flagged.selectExpr(
        "file_id",
        *POLL_KEY,
        "page_number",
        "is_readable",
        "IF(is_readable, try_cast(page.TotalResultCount AS bigint), NULL) AS total",
        "IF(is_readable, page.PagedResults.RemoteRecorder, NULL) AS recorders",
        "IF(is_readable, NULL, body) AS body",
    )


def union_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into recorder rows. Duplicates are kept because they make a room ambiguous."""
    exploded = pages.select("*", posexplode("recorders").alias("index", "recorder"))
    return exploded.withColumn(
        "devices", _parse_devices(col("recorder.Devices"))
    ).selectExpr(
        "file_id",
        "index + 1 AS position",
        *POLL_KEY,
        "page_number",
        "recorder.Id AS recorder_id",
        "recorder.Name AS name",
        "recorder.ExternalId AS external_id",
        "recorder.MachineIP AS machine_ip",
        "recorder.State AS state",
        "devices",
    )


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the malformed pages to quarantine, with their raw body."""
    return pages.filter("NOT is_readable").select(
        "file_id", *POLL_KEY, "page_number", "body"
    )


def ingest(landed_files: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``recorders`` and ``unreadable_pages`` tables and return the written recorders."""
    pages = materialize(parse_pages(landed_files))
    tables = {
        "recorders": union_pages(pages),
        "unreadable_pages": unreadable_pages(pages),
    }
    return write_tables(tables, out_dir)["recorders"]


def get_latest_polls(recorders: DataFrame) -> DataFrame:
    """Return the recorders from each site's latest non-empty poll."""
    latest_polls = recorders.groupBy("site").agg(
        F.max("fetched_utc").alias("fetched_utc")
    )
    return lookup_join(recorders, latest_polls, POLL_KEY, "semi")


def audit_polls(landed_files: DataFrame) -> DataFrame:
    """Check each poll for missing pages and reconcile its recorder count with the reported total.

    Pages that landed more than once are deduplicated, keeping the latest readable copy.
    """
    files = materialize(
        parse_pages(landed_files).selectExpr(
            "file_id",
            *POLL_KEY,
            "page_number",
            "total",
            "recorders.Id AS ids",
            "page_number IS NOT NULL AND total IS NOT NULL AS counts",
        )
    )
    pages = first_per_group(
        files.filter("counts"), [*POLL_KEY, "page_number"], [desc("file_id")]
    )
    totals = pages.groupBy(*POLL_KEY).agg(F.max("total").alias("total"))
    is_expected = col("page_number").between(0, page_count("total") - 1)
    received_page_counts = (
        lookup_join(pages.select(*POLL_KEY, "page_number"), totals, POLL_KEY)
        .groupBy(*POLL_KEY, "total")
        .agg(count_if(is_expected).alias("arrived"))
    )
    recorder_counts = (
        pages.select(*POLL_KEY, explode("ids").alias("id"))
        .groupBy(*POLL_KEY)
        .agg(
            count("*").alias("listed"), count_distinct("id").alias("distinct_recorders")
        )
    )
    polls = (
        files.groupBy(*POLL_KEY)
        .agg(count_if(~col("counts")).alias("unreadable_files"))
        .join(received_page_counts, POLL_KEY, "left")
        .join(recorder_counts, POLL_KEY, "left")
        .fillna(0, ["listed", "distinct_recorders"])
        .withColumn("expected_pages", page_count("total"))
    )
    return polls.selectExpr(
        *POLL_KEY,
        "unreadable_files",
        "total",
        "expected_pages",
        "greatest(expected_pages, 0) - arrived AS missing_pages",
        "listed",
        "distinct_recorders",
        """coalesce(arrived = expected_pages AND listed = total AND distinct_recorders = total,
                    false) AS complete""",
    )


def _parse_devices(element: Column) -> Column:
    def parse_device(device: Column) -> Column:
        return struct(
            device["DeviceType"].alias("device_type"),
            device["IsCapturing"].try_cast("boolean").alias("is_capturing"),
            device["Name"].alias("name"),
        )

    devices = or_empty(element["RemoteRecorderDevice"])
    return when(element.isNotNull(), transform(devices, parse_device))
