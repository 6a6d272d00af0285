"""Streaming jobs over the capture service's recorder polls and call log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from slotcast.catalog.access import access_commands
from slotcast.catalog.model import GRANT, call_bucket
from slotcast.functions.times import week_start
from slotcast.operators.ordering import signals_to_periods
from slotcast.sources.recorder_pages import parse_pages, union_pages, unreadable_pages
from slotcast.sources.schemas import OUT_OF_ORDER_STATES
from slotcast.sources.storage import materialize, write_table
from slotcast.streaming.base import HistoryJob


class RecorderOutages(HistoryJob):
    """Derives outages (consecutive polls in which a recorder was down) from landed poll pages.

    A poll that omits a recorder does not affect its state. Pages that cannot be parsed are
    quarantined in ``unreadable_pages``.
    """

    subject = ("recorder_id",)
    fact_key = ("recorder_id", "fetched_utc", "is_down")
    fact_schema = "recorder_id string, fetched_utc timestamp_ntz, is_down boolean"
    schema = """
        recorder_id string, down_from timestamp_ntz, last_down timestamp_ntz,
        recovered_at timestamp_ntz, n_polls bigint"""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        pages = materialize(parse_pages(batch))
        write_table(
            unreadable_pages(pages), f"{self.path}/unreadable_pages/batch_id={batch_id}"
        )
        is_down = (
            col("state").isin(*OUT_OF_ORDER_STATES).eqNullSafe(True).alias("is_down")
        )
        statuses = union_pages(pages).select("recorder_id", "fetched_utc", is_down)
        super().store(statuses.filter("recorder_id IS NOT NULL").distinct(), batch_id)

    def derive(self, facts: DataFrame) -> DataFrame:
        polls = facts.groupBy("recorder_id", col("fetched_utc").alias("signal")).agg(
            bool_or("is_down").alias("is_on")
        )
        return signals_to_periods(polls, self.subject, week_start("signal")).selectExpr(
            "recorder_id",
            "first_on AS down_from",
            "last_on AS last_down",
            "off AS recovered_at",
            "n_on AS n_polls",
        )


class AccessPeriods(HistoryJob):
    """Maintains an audit trail of access periods, pairing grants with revokes in call order."""

    subject = GRANT
    fact_key = ("call_id", "principal_id")
    fact_schema = """
        resource_type string, resource_id string, principal_id string, role string,
        is_grant boolean, call_id bigint, called_utc timestamp_ntz, caller_id string"""
    schema = """
        resource_type string, resource_id string, principal_id string, role string,
        grant_call_id bigint, granted_utc timestamp_ntz, granted_by string,
        revoke_call_id bigint, revoked_utc timestamp_ntz"""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(access_commands(batch).distinct(), batch_id)

    def derive(self, facts: DataFrame) -> DataFrame:
        signals = facts.selectExpr(
            *GRANT,
            "is_grant AS is_on",
            "struct(call_id, called_utc, caller_id) AS signal",
        )
        return signals_to_periods(
            signals, GRANT, call_bucket("signal.call_id")
        ).selectExpr(
            *GRANT,
            "first_on.call_id AS grant_call_id",
            "first_on.called_utc AS granted_utc",
            "first_on.caller_id AS granted_by",
            "off.call_id AS revoke_call_id",
            "off.called_utc AS revoked_utc",
        )
