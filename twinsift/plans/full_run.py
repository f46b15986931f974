"""Run all four stages from one entry point, tracking progress in a ledger so that a stopped run can resume."""

from __future__ import annotations

import logging
import re
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from twinsift.entities import (
    CORE_PROVIDER_ENTITIES,
    DEFAULT_NUM_RESULTS,
    PROVIDERS,
    REPORT_THRESHOLDS,
    SPECIALITIES,
    Entity,
    validate_num_results,
)
from twinsift.functions.text import quote_identifier
from twinsift.operators.frames import create_parameter_grid
from twinsift.operators.search_methods import DEFAULT_SEARCH, SearchMethod
from twinsift.parallel import parallel_map
from twinsift.plans.analyze import analyze, require_thresholds
from twinsift.plans.dedupe import write_gold
from twinsift.plans.detect import detect_entity
from twinsift.plans.setup import load_entity
from twinsift.sources.target import Target, resolve_target

log = logging.getLogger(__name__)

STAGES = ("setup", "detect", "analyze", "dedupe")
COUNTS = (
    "bronze_rows",
    "candidate_rows",
    "duplicate_count",
    "report_rows",
    "gold_rows",
    "gold_records",
)


class RunLedger:
    """Tracks the completed stages and row counts of each entity in a run."""

    def __init__(self, target: Target, run_id: str):
        self.table = target.batch_table("analysis", f"run_ledger_{run_id}")
        entries = (
            self.table.read().select("entity_name", "stage").collect()
            if self.table.exists()
            else []
        )
        self._finished = {tuple(entry) for entry in entries}
        self._lock = threading.Lock()

    def has(self, entity: Entity, stage: str) -> bool:
        return (entity.name, stage) in self._finished

    def record(self, entities: Sequence[Entity], stage: str, **counts: int) -> None:
        names = [entity.name for entity in entities]
        count_exprs = [
            f"bigint({counts.get(name, 'NULL')}) AS {name}" for name in COUNTS
        ]
        entries = create_parameter_grid(
            self.table.spark, "entity_name", names
        ).selectExpr("*", f"'{stage}' AS stage", *count_exprs)
        with self._lock:
            self.table.append(entries)
            self._finished.update((name, stage) for name in names)

    def summary(self, entities: Sequence[Entity]) -> DataFrame:
        """Return one row per entity with its ``run_status`` (done, skipped or stopped) and the counts so far."""
        status_sql = """CASE WHEN bool_or(stage = 'dedupe') THEN 'done'
                         WHEN bool_or(stage = 'setup') OR NOT bool_or(stage = 'skip') THEN 'stopped'
                         ELSE 'skipped' END"""
        return (
            self.table.read()
            .filter(col("entity_name").isin([entity.name for entity in entities]))
            .groupBy("entity_name")
            .agg(
                expr(status_sql).alias("run_status"),
                *[F.max(name).alias(name) for name in COUNTS],
            )
        )


@dataclass(frozen=True)
class FullRun:
    """Runs the setup, detect, analyze and dedupe stages for a list of entities.

    Restarting with the same ``run_id`` skips completed stages; use a new id for new data. An entity
    without a table is reported and skipped. A failing entity is retried up to ``retries`` times,
    and fails the run only after the others have finished that stage.
    """

    target: Target
    entities: Sequence[Entity]
    data_dir: str
    run_id: str = "default"
    num_results: int = DEFAULT_NUM_RESULTS
    report_thresholds: Sequence[float] = REPORT_THRESHOLDS
    method: SearchMethod = DEFAULT_SEARCH
    retries: int = 1

    def __post_init__(self):
        names = [entity.name for entity in self.entities]
        if not names or len(set(names)) < len(names):
            raise ValueError(f"A run needs one or more different entities, not {names}")
        if missing_threshold := [
            entity.name for entity in self.entities if entity.threshold is None
        ]:
            raise ValueError(f"These entities need a threshold: {missing_threshold}")
        if not re.fullmatch(r"\w+", self.run_id, re.ASCII):
            raise ValueError(
                f"A run id takes letters, digits and underscores, not {self.run_id!r}"
            )
        if self.retries < 0:
            raise ValueError(f"The number of retries cannot be {self.retries}")
        validate_num_results(self.num_results)
        require_thresholds(self.report_thresholds)

    def start(
        self, stop_after: str = "dedupe", only: Sequence[str] | None = None
    ) -> DataFrame:
        """Run the remaining stages through ``stop_after`` and return the run summary.

        ``only`` limits that last stage to the named entities, for a trial before processing them all.
        The report always covers all entities.
        """
        if stop_after not in STAGES:
            raise ValueError(f"Unknown stage {stop_after!r}; choose from {STAGES}")
        self.target.create_layers()
        ledger = RunLedger(self.target, self.run_id)
        if not_started := [
            entity for entity in self.entities if not ledger.has(entity, "start")
        ]:
            ledger.record(not_started, "start")

        ready = list(self.entities)
        stage_handlers = {
            "setup": self._setup,
            "detect": self._detect,
            "dedupe": self._dedupe,
        }
        for stage in STAGES[: STAGES.index(stop_after) + 1]:
            if stage == "analyze":
                self._with_retries(self._analyze, ready, ledger)
                continue
            selected = [
                entity
                for entity in ready
                if stage != stop_after or only is None or entity.name in only
            ]
            parallel_map(
                self.target.spark,
                lambda entity: self._with_retries(
                    stage_handlers[stage], entity, ledger
                ),
                selected,
            )
            ready = [entity for entity in ready if ledger.has(entity, stage)]
        return ledger.summary(self.entities)

    def _with_retries(self, handler: Callable[..., None], *args) -> None:
        for attempt in range(self.retries):
            try:
                return handler(*args)
            except Exception:
                log.warning(
                    "Attempt %d of %d failed",
                    attempt + 1,
                    self.retries + 1,
                    exc_info=True,
                )
        return handler(*args)

    def _setup(self, entity: Entity, ledger: RunLedger) -> None:
        if ledger.has(entity, "setup"):
            return
        load_entity(self.target, entity, self.data_dir, skip_loaded=True)
        records = self.target.records(entity)
        if records is None:
            log.warning("Skipping %s: its table does not exist", entity.name)
            ledger.record([entity], "skip")
        else:
            ledger.record([entity], "setup", bronze_rows=records.count())

    def _detect(self, entity: Entity, ledger: RunLedger) -> None:
        if ledger.has(entity, "detect"):
            return
        detection = detect_entity(self.target, entity, self.num_results, self.method)
        matches = (
            self.target.candidates(entity)
            .read()
            .filter(col("search_score") >= entity.threshold)
        )
        duplicate_count = matches.select("original_id").distinct().count()
        ledger.record(
            [entity],
            "detect",
            candidate_rows=detection.candidate_count,
            duplicate_count=duplicate_count,
        )

    def _analyze(self, entities: Sequence[Entity], ledger: RunLedger) -> None:
        if not all(ledger.has(entity, "analyze") for entity in entities):
            analyze(self.target, entities, self.report_thresholds)
            ledger.record(entities, "analyze", report_rows=len(self.report_thresholds))

    def _dedupe(self, entity: Entity, ledger: RunLedger) -> None:
        if not ledger.has(entity, "dedupe"):
            gold_rows = write_gold(self.target, entity)
            if gold_rows is None:
                raise RuntimeError(
                    f"The tables of {entity.name} were dropped during the run; start a new run"
                )
            keys = (
                self.target.table("gold", entity.name)
                .read()
                .select(quote_identifier(entity.key))
            )
            ledger.record(
                [entity],
                "dedupe",
                gold_rows=gold_rows,
                gold_records=keys.distinct().count(),
            )
        # Drop the candidates only after recording the stage, so an interrupted run can still rebuild the gold table.
        self.target.candidates(entity).drop()


def full_run_with_restart(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Run the provider domain, stopping after the detect stage for providers and then resuming to completion."""
    run = FullRun(
        resolve_target(spark, target), (*CORE_PROVIDER_ENTITIES, SPECIALITIES), data_dir
    )
    run.start(stop_after="detect", only=[PROVIDERS.name])
    return run.start()
