"""Submit a store's actions to the capture service and reconcile the store with the responses.

Actions are sent in phases, because later ones depend on IDs created or recorder time freed by
earlier ones. Every action gets a receipt. Resubmitting skips accepted and refused actions, so an
interrupted or partially failed submission can be resumed by rerunning it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, pmod, struct, to_json, xxhash64

from slotcast.functions.naming import stable_id
from slotcast.operators.joins import lookup_join
from slotcast.operators.ordering import first_per_group
from slotcast.plans.delivery import CALL_COLUMNS, RECEIPT_SCHEMA, Deliver
from slotcast.plans.store import SETTLED, ImportStore
from slotcast.sources.keyed_table import KeyedTable
from slotcast.sources.schemas import EVENT_KEY
from slotcast.sources.storage import materialize, scratch_scope


@dataclass(frozen=True)
class _ActionType:
    """An action type, with its source ``table``, ``key`` columns and ``subject`` column.

    ``creates`` is true if the action creates the entity identified by its key. ``needs`` lists
    the foreign keys to entities that other actions create.
    """

    action: str
    table: str
    key: Sequence[str]
    subject: str
    creates: bool = False
    needs: Sequence[str] = ()

    def action_id(self) -> Column:
        return col(self.key[0]) if self.creates else stable_id(self.action, *self.key)


_CREATE_FOLDER = _ActionType(
    "create_folder", "folders", ["folder_id"], "name", creates=True
)
_CREATE_USER = _ActionType(
    "create_user", "users", ["user_id"], "user_key", creates=True
)
_BOOK = _ActionType(
    "book", "bookings", ["session_id"], "recorder_id", creates=True, needs=["folder_id"]
)
_CANCEL = _ActionType(
    "cancel", "withdrawals", ["session_id"], "session_id", needs=["session_id"]
)
_MOVE = _ActionType(
    "move", "moves", ["session_id", "run_id"], "session_id", needs=["session_id"]
)
_GRANT_CREATOR = _ActionType(
    "grant_creator",
    "grants",
    ["folder_id", "user_id"],
    "user_key",
    needs=["folder_id", "user_id"],
)
_GRANT_VIEWER = _ActionType(
    "grant_viewer",
    "viewer_grants",
    ["session_id", "group_id"],
    "group_id",
    needs=["session_id"],
)
_PHASES = (
    [_CREATE_FOLDER, _CREATE_USER, _CANCEL],
    [_MOVE],
    [_GRANT_CREATOR, _BOOK],
    [_GRANT_VIEWER],
)
_CREATE_ACTION_BY_KEY = {
    action_type.key[0]: action_type
    for action_type in (_CREATE_FOLDER, _CREATE_USER, _BOOK)
}

# Internal columns of the action tables, excluded from the request payload.
_METADATA_COLUMNS = {"run_id", "action_id", "is_ready", "folder_key", *EVENT_KEY}


class Submission:
    """Sends a store's actions to the service and saves receipts alongside the store's tables.

    In addition to the delivery statuses, an action can be ``skipped``: either the service has not
    created its dependencies, or it is a booking that has since been withdrawn.
    """

    def __init__(self, spark: SparkSession, store: ImportStore) -> None:
        self._store = store
        self._receipts = KeyedTable(
            spark, f"{store.path}/receipts", RECEIPT_SCHEMA, ["action_id"]
        )

    def send(self, deliver: Deliver, calls_per_commit: int = 200_000) -> DataFrame:
        """Deliver all pending actions and return the latest receipt for every action.

        Receipts are committed every ``calls_per_commit`` calls, which limits replay after a crash.
        """
        last_run = str(self._store.next_run_id() - 1)
        self._receipts.annotate({"begun_through": last_run})
        for phase in _PHASES:
            with scratch_scope():
                self._send_phase(phase, deliver, calls_per_commit)
        self._receipts.annotate({"sent_through": last_run})
        return self._receipts.read()

    def has_begun(self, run_id: int) -> bool:
        """Return whether the service may have received any of the run's actions."""
        return run_id <= int(self._receipts.notes().get("begun_through", -1))

    def reconcile(self) -> None:
        """Compact the sent runs into a single run of accepted actions, using the service's IDs.

        Later runs replan any other actions they still need. This operation is idempotent.
        """
        last_run = int(self._receipts.notes().get("sent_through", -1))
        sent_runs = [run_id for run_id in self._open_runs() if run_id <= last_run]
        if not sent_runs:
            return
        reconciled_runs = [
            run
            for run in self._store.live_runs()
            if run <= last_run and run not in sent_runs
        ]
        with scratch_scope():
            accepted = materialize(self._receipts.read().filter("status = 'accepted'"))
            tables = {
                action_type.table: self._as_accepted(action_type, sent_runs, accepted)
                for phase in _PHASES
                for action_type in phase
            }
            tables["ledger"] = self._accepted_ledger(
                sent_runs, tables["bookings"], tables["moves"]
            )
            merged = {
                name: df.unionByName(
                    self._store.read(name, reconciled_runs), allowMissingColumns=True
                )
                for name, df in tables.items()
                if name == "ledger"
                or self._store.has(name, [*sent_runs, *reconciled_runs])
            }
            if "moves" in merged:
                merged["moves"] = first_per_group(
                    merged["moves"], ["session_id"], [desc("run_id")]
                )
            with self._store.writing(
                self._store.next_run_id(), f"{SETTLED}{last_run}"
            ) as write:
                write(**merged)

    def _open_runs(self) -> list[int]:
        reconciled_runs = self._store.labelled(SETTLED)
        return [
            run_id
            for run_id in self._store.live_runs()
            if run_id not in reconciled_runs
        ]

    def _send_phase(
        self,
        action_types: Sequence[_ActionType],
        deliver: Deliver,
        calls_per_commit: int,
    ) -> None:
        runs = self._open_runs()
        if not (
            action_types := [
                action_type
                for action_type in action_types
                if self._store.has(action_type.table, runs)
            ]
        ):
            return
        final_receipts = self._receipts.read().filter(
            "status IN ('accepted', 'refused')"
        )
        calls = (
            self._calls(action_type, runs, final_receipts.filter("status = 'accepted'"))
            for action_type in action_types
        )
        completed = _filter_by_action_types(final_receipts, *action_types)
        pending = reduce(DataFrame.unionByName, calls).join(
            completed, ["run_id", "action_id"], "anti"
        )
        pending = materialize(pending)
        n_batches = ceil(pending.count() / calls_per_commit)
        for batch_idx in range(n_batches):
            batch = pending.filter(
                pmod(xxhash64("action_id"), lit(n_batches)) == batch_idx
            )
            blocked = batch.filter("NOT is_ready")
            skipped = blocked.selectExpr(
                *CALL_COLUMNS, "'skipped' AS status", "0 AS attempts"
            )
            responses = deliver(batch.filter("is_ready").drop("is_ready"))
            self._receipts.merge(
                responses.unionByName(skipped, allowMissingColumns=True)
            )

    def _calls(
        self, action_type: _ActionType, runs: Sequence[int], accepted: DataFrame
    ) -> DataFrame:
        actions = self._with_service_ids(action_type, action_type.needs, runs, accepted)
        if action_type is _BOOK:
            withdrawn = self._store.read("withdrawals", runs).selectExpr(
                "session_id", "reason"
            )
            actions = actions.join(withdrawn, "session_id", "left")
            actions = actions.withColumn(
                "is_ready", expr("is_ready AND reason IS NULL")
            )
            actions = actions.drop("reason")
        excluded_columns = {
            *_METADATA_COLUMNS,
            *(action_type.key if action_type.creates else ()),
        }
        arguments = struct(
            *(name for name in actions.columns if name not in excluded_columns)
        )
        start = col("start_utc") if "start_utc" in actions.columns else lit(None)
        return actions.select(
            "run_id",
            lit(action_type.action).alias("action"),
            "action_id",
            col(action_type.subject).alias("subject"),
            start.cast("timestamp_ntz").alias("start_utc"),
            to_json(arguments, {"ignoreNullFields": "false"}).alias("arguments"),
            "is_ready",
        )

    def _with_service_ids(
        self,
        action_type: _ActionType,
        id_columns: Sequence[str],
        runs: Sequence[int],
        accepted: DataFrame,
    ) -> DataFrame:
        """Read actions, mapping planned IDs to service IDs; ``is_ready`` is true if all resolve."""
        actions = self._store.read(action_type.table, runs)
        actions = actions.withColumns(
            {"action_id": action_type.action_id(), "is_ready": lit(True)}
        )
        for column in id_columns:
            planned = self._store.read(
                _CREATE_ACTION_BY_KEY[column].table, runs
            ).select(column)
            # If an accepted action returned no ID, fall back to the planned ID sent to the service.
            service_id_expr = "coalesce(returned_id, action_id) AS returned_id"
            created = _filter_by_action_types(accepted, _CREATE_ACTION_BY_KEY[column])
            created = created.selectExpr(f"action_id AS {column}", service_id_expr)
            id_mapping = created.join(planned, column, "full").selectExpr(
                column, "struct(returned_id) made"
            )
            actions = (
                lookup_join(actions, id_mapping, column)
                .withColumn(
                    column, expr(f"IF(made IS NULL, {column}, made.returned_id)")
                )
                .withColumn("is_ready", expr(f"is_ready AND {column} IS NOT NULL"))
                .drop("made")
            )
        return actions

    def _as_accepted(
        self, action_type: _ActionType, runs: Sequence[int], accepted: DataFrame
    ) -> DataFrame:
        if not self._store.has(action_type.table, runs):
            return self._store.read(action_type.table, runs)
        id_columns = [
            *action_type.needs,
            *(action_type.key if action_type.creates else ()),
        ]
        actions = self._with_service_ids(
            action_type, id_columns, runs, accepted
        ).filter("is_ready")
        return actions.join(
            _filter_by_action_types(accepted, action_type),
            ["run_id", "action_id"],
            "semi",
        )

    def _accepted_ledger(
        self, runs: Sequence[int], bookings: DataFrame, moves: DataFrame
    ) -> DataFrame:
        """Return ledger entries for accepted bookings and moves, plus those that needed no call."""
        entries = self._store.read("ledger", runs)
        for table in ("bookings", "moves"):
            entries = entries.join(
                self._store.read(table, runs), ["session_id", "run_id"], "anti"
            )
        dfs = (df.select(*EVENT_KEY, "session_id") for df in (entries, bookings, moves))
        return reduce(DataFrame.unionByName, dfs)


def _filter_by_action_types(
    receipts: DataFrame, *action_types: _ActionType
) -> DataFrame:
    return receipts.filter(
        col("action").isin([action_type.action for action_type in action_types])
    )
