"""Resumable pipeline that runs all production jobs in order on shared tables."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from spanwatch.jobs import events, history, monitoring, refresh, training
from spanwatch.models.classifier import DEFAULT_SETTINGS, ClassifierSettings
from spanwatch.models.registry import Registry
from spanwatch.schemas import INT, LONG, TEXT, build_schema
from spanwatch.session import create_local_df
from spanwatch.sources.bridge_states import ALL_EVENTS, EventScope
from spanwatch.sources.inputs import (
    has_input,
    read_input,
    read_input_or_empty,
    stream_input,
)
from spanwatch.storage.files import Folder
from spanwatch.storage.table import TableSpec
from spanwatch.storage.warehouse import FEATURES, MONITOR, POSITIONS, Warehouse
from spanwatch.streaming import collector

STAGES = ["collect", "backfill", "features", "train", "score"]
_SUMMARY_SCHEMA = build_schema(
    stage_no=INT, stage=TEXT, rows_before=LONG, rows_after=LONG
)

log = logging.getLogger(__name__)


class _StageAttempt(NamedTuple):
    """Whether a stage is being retried, and its row count before the first attempt."""

    is_retry: bool
    rows_before: int


class Cycle:
    """One run of the five stages, identified by a name such as its scheduled start time.

    Each stage writes start and finish markers to the warehouse. Rerunning the same name skips
    completed stages; a new name runs them all again on newly arrived data. `bridges` is the only
    required input. Scoring uses `model_version`, which defaults to the latest.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        name: str,
        settings: ClassifierSettings = DEFAULT_SETTINGS,
        scope: EventScope = ALL_EVENTS,
        model_version: int | None = None,
    ):
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._settings = settings
        self._scope = scope
        self._model_version = model_version
        self._bridges = read_input(warehouse.spark, data_dir, "bridges")
        self._registry = Registry(warehouse)
        self._notes = Folder(warehouse.spark, warehouse.path("cycles", name))

    def run(self, only: str | None = None) -> DataFrame:
        """Run all stages, or only the named one; return the row counts before and after each."""
        if only is not None and only not in STAGES:
            raise ValueError(f"Unknown stage {only!r}; choose from {', '.join(STAGES)}")
        self._warehouse.table(POSITIONS, starting_as=self._input("vessel_positions"))
        self._warehouse.table(MONITOR, starting_as=self._input("bridge_predictions"))
        stage_handlers = {
            "collect": (self._collect, self._row_counter(POSITIONS)),
            "backfill": (self._backfill, self._row_counter(POSITIONS)),
            "features": (self._features, self._row_counter(FEATURES)),
            "train": (self._train, self._registry.latest_version),
            "score": (self._score, self._row_counter(MONITOR)),
        }
        summary = [
            (stage_no, stage, *self._run_once(stage, *stage_handlers[stage]))
            for stage_no, stage in enumerate(STAGES, 1)
            if only in (None, stage)
        ]
        return create_local_df(self._warehouse.spark, summary, _SUMMARY_SCHEMA)

    def _run_once(
        self,
        stage: str,
        action: Callable[[_StageAttempt], None],
        count_rows: Callable[[], int],
    ) -> tuple[int, int]:
        start_marker = f"{stage}.started.json"
        finish_marker = f"{stage}.finished.json"
        is_retry = self._notes.has(start_marker)
        if not is_retry:
            self._notes.publish(start_marker, {"rows": count_rows()})
        rows_before = self._notes.read(start_marker)["rows"]
        if not self._notes.has(finish_marker):
            log.info("Running stage %s", stage)
            action(_StageAttempt(is_retry, rows_before))
            self._notes.publish(finish_marker, {"rows": count_rows()})
        return rows_before, self._notes.read(finish_marker)["rows"]

    def _collect(self, _: _StageAttempt) -> None:
        source = (self._warehouse.spark, self._data_dir, "ais_messages")
        if has_input(*source):
            collector.collect(self._warehouse, stream_input(*source))
        if not self._warehouse.table(collector.FAILED_PUSHES).is_empty():
            collector.repair_from_log(self._warehouse)

    def _backfill(self, attempt: _StageAttempt) -> None:
        # On a retry, an uncommitted write most likely comes from this stage's previous attempt.
        # Proceeding is safe either way, as only one of two concurrent writes can commit.
        lines = self._input("backfill_lines")
        history.backfill(self._warehouse, lines, yield_to_writers=not attempt.is_retry)

    def _features(self, _: _StageAttempt) -> None:
        sources = self._input("bridge_events"), self._input("bridge_feeds")
        events.merge_events(self._warehouse, *sources, self._scope)
        refresh.refresh_features(self._warehouse, self._bridges)

    def _train(self, attempt: _StageAttempt) -> None:
        is_registered = self._registry.latest_version() > attempt.rows_before
        if self._has_features() and not is_registered:
            training.train(self._warehouse, self._registry, settings=self._settings)

    def _score(self, _: _StageAttempt) -> None:
        if self._has_features():
            monitoring.score_latest(
                self._warehouse, self._registry.load(self._model_version)
            )

    def _has_features(self) -> bool:
        return not self._warehouse.table(FEATURES).is_empty()

    def _row_counter(self, spec: TableSpec) -> Callable[[], int]:
        return lambda: self._warehouse.table(spec).read().count()

    def _input(self, name: str) -> DataFrame:
        return read_input_or_empty(self._warehouse.spark, self._data_dir, name)
