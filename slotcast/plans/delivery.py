"""Send a DataFrame of calls to the capture service and collect the responses.

A ``Deliver`` callable takes calls with ``CALL_COLUMNS`` and their ``arguments`` as JSON. It returns
one receipt per call, whose ``status`` is ``accepted``, ``refused`` or ``failed``. Only ``failed``
calls are retryable.
"""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from slotcast.functions.text import name_key
from slotcast.operators.joins import prefilter_by_keys, lookup_join
from slotcast.operators.ordering import first_per_group
from slotcast.shipping import ship_package

Deliver = Callable[[DataFrame], DataFrame]

CALL_COLUMNS = ["run_id", "action", "action_id", "subject", "start_utc"]
_RESPONSE_COLUMNS = ["status", "attempts", "returned_id", "message"]
RECEIPT_SCHEMA = """
    run_id bigint, action string, action_id string, subject string, start_utc timestamp_ntz,
    status string, attempts int, returned_id string, message string"""

MAX_ATTEMPTS = 4


class ServiceUnavailable(Exception):
    """The call failed with a transient error, such as overload."""


class ServiceRefused(Exception):
    """The service rejected a well-formed call, such as a conflicting booking."""


class CaptureService(Protocol):
    """A connection to the capture service."""

    def send(
        self, action: str, action_id: str, arguments: Mapping[str, Any]
    ) -> str | None:
        """Execute one action and return the id of the created resource, if any.

        Must be idempotent, because Spark repeats calls after losing an executor: a repeated
        ``action_id`` must return the same id without creating a duplicate. The service's external
        ids can store this idempotency key.
        """


@dataclass(frozen=True)
class LiveService:
    """Calls the service from the executors, retrying with exponential backoff.

    Attributes:
        connect: Opens a connection, once in each task that has calls to make.
        connections: The number of tasks that call the service concurrently.
        max_attempts: The maximum number of attempts before a call is marked ``failed``.
        first_wait_s: The initial backoff in seconds, doubled after each further failure.
    """

    connect: Callable[[], CaptureService]
    connections: int = 8
    max_attempts: int = MAX_ATTEMPTS
    first_wait_s: float = 0.5

    def __call__(self, calls: DataFrame) -> DataFrame:
        ship_package(calls.sparkSession)
        repartitioned = calls.repartition(self.connections, "action_id")
        return repartitioned.mapInPandas(self._send_batches, RECEIPT_SCHEMA)

    def _send_batches(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        connect = cache(self.connect)
        for batch in batches:
            responses = [
                self._send_one(connect, call) for call in batch.itertuples(index=False)
            ]
            yield batch[CALL_COLUMNS].join(
                pd.DataFrame(responses, batch.index, _RESPONSE_COLUMNS)
            )

    def _send_one(
        self, connect: Callable[[], CaptureService], call: Any
    ) -> tuple[str, int, str | None, str | None]:
        attempt = 1
        while True:
            try:
                returned_id = connect().send(
                    call.action, call.action_id, json.loads(call.arguments)
                )
                return "accepted", attempt, returned_id, None
            except ServiceRefused as error:
                return "refused", attempt, None, str(error)
            except (ServiceUnavailable, ConnectionError, TimeoutError) as error:
                if attempt >= self.max_attempts:
                    return "failed", attempt, None, str(error)
            except Exception as error:
                # Failing the task would lose the ids already returned for its other calls.
                return "failed", attempt, None, repr(error)
            time.sleep(self.first_wait_s * 2 ** (attempt - 1))
            attempt += 1


@dataclass(frozen=True)
class ReplayService:
    """Replays recorded service responses from a table keyed by request and attempt.

    Subjects are normalized with ``name_key`` for matching. If an attempt has several responses, the
    first is used; a missing response counts as a transient failure. The first attempt with an
    ``ok`` or ``refused`` outcome determines the call's status.
    """

    responses: DataFrame
    max_attempts: int = MAX_ATTEMPTS

    def __call__(self, calls: DataFrame) -> DataFrame:
        request_key = struct(
            "action", name_key("subject").alias("subject"), "start_utc"
        )
        responses = self.responses.where(col("attempt").between(1, self.max_attempts))
        responses = responses.withColumn("request", request_key).drop(
            "action", "subject", "start_utc"
        )
        calls = calls.withColumn("request", request_key)
        responses = prefilter_by_keys(responses, calls, "request")
        deduplicated = first_per_group(
            responses, ["request", "attempt"], ["response_id"]
        )
        final_responses = first_per_group(
            deduplicated.where("outcome IN ('ok', 'refused')"), ["request"], ["attempt"]
        )
        return lookup_join(calls, final_responses, "request").selectExpr(
            *CALL_COLUMNS,
            "CASE outcome WHEN 'ok' THEN 'accepted' ELSE coalesce(outcome, 'failed') END AS status",
            f"coalesce(attempt, {self.max_attempts:d}) AS attempts",
            "IF(outcome = 'ok', returned_id, NULL) AS returned_id",
            "message",
        )
