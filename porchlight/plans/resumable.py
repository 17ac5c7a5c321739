"""Prepare both datasets in resumable stages, skipping completed stages on retry.

Each attempt writes to its own folders and commits a stage by writing a completion manifest last.
Uncommitted output is never read, so a run can safely be interrupted at any point without cleanup.
A manifest also holds a fingerprint of the stage's inputs and parameters, and is invalidated when they change.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from porchlight.errors import RunStoppedError
from porchlight.functions.columns import any_of
from porchlight.operators import cleaning
from porchlight.operators.frames import constant_table
from porchlight.operators.quality import require_same_count
from porchlight.operators.rates import RATE
from porchlight.plans.enrich import with_rates
from porchlight.plans.features import with_features_and_district
from porchlight.schema import DATASETS, LISTINGS, SOLD
from porchlight.scope import CALIFORNIA, BoundingBox
from porchlight.session import run_concurrently
from porchlight.sizing import repartition_for_parallelism
from porchlight.sources.files import Location
from porchlight.sources.tables import (
    PARQUET,
    fingerprint,
    read_table,
    read_table_with_schema,
    write_table,
)

logger = logging.getLogger(__name__)

_MANIFEST_FILE = "receipt.json"
_TABLE_FILE = "table.parquet"


@dataclass(frozen=True)
class InputTables:
    """Paths of the four input tables that the stages read."""

    sold: str
    listings: str
    rates: str
    districts: str


@dataclass(frozen=True)
class Stage:
    """A pipeline stage. `marks` builds the predicate for flagged output rows; a stage without it is a filter."""

    name: str
    transform: Callable[[str, DataFrame], DataFrame]
    marks: Callable[[DataFrame], Column] | None = None
    depends_on: tuple[object, ...] = ()
    datasets: tuple[str, ...] = DATASETS


@dataclass(frozen=True)
class StageCompletion:
    """Persisted record that a stage completed for one dataset."""

    dataset: str
    stage: str
    attempt: int
    rows_in: int
    rows_out: int
    marked_rows: int
    made_from: str


@dataclass(frozen=True)
class StagedRun:
    """A resumable job with its state in one working folder. Only one attempt may run at a time."""

    inputs: InputTables
    folder: Location
    bounds: BoundingBox = CALIFORNIA

    def attempt(
        self, should_stop: Callable[[str], bool] = lambda stage: False
    ) -> list[StageCompletion]:
        """Run the pending stages and return the completion records of all stages.

        `should_stop` is called with the stage name before any new output is committed. If it returns
        True, for example because a maintenance window has closed, `RunStoppedError` is raised.
        """
        spark = self.folder.spark
        fingerprints = run_concurrently(
            spark,
            {
                name: partial(fingerprint, spark, path)
                for name, path in asdict(self.inputs).items()
            },
        )
        attempt = self._begin_attempt()
        # Path and content identifier of the next stage's input, per dataset.
        next_inputs = {
            SOLD: (self.inputs.sold, fingerprints[SOLD]),
            LISTINGS: (self.inputs.listings, fingerprints[LISTINGS]),
        }
        completions = []
        for stage in self._stages(fingerprints):
            tasks = {
                dataset: partial(
                    self._complete,
                    stage,
                    dataset,
                    *next_inputs[dataset],
                    attempt,
                    should_stop,
                )
                for dataset in stage.datasets
            }
            for completion in run_concurrently(spark, tasks).values():
                next_inputs[completion.dataset] = (
                    self.table_path(completion),
                    repr(completion),
                )
                completions.append(completion)
        return completions

    def table_path(self, completion: StageCompletion) -> str:
        """Return the path of a completed stage's output table."""
        return (
            self._attempt_folder(
                completion.stage, completion.dataset, completion.attempt
            )
            / _TABLE_FILE
        ).path

    def _stages(self, fingerprints: dict[str, str]) -> list[Stage]:
        spark, bounds = self.folder.spark, self.bounds
        weekly_rates_df = read_table(spark, self.inputs.rates)
        districts_df = read_table(spark, self.inputs.districts)
        return [
            Stage("residential", lambda _, df: cleaning.filter_residential(df)),
            Stage(
                "rates",
                lambda dataset, df: with_rates(dataset, df, weekly_rates_df),
                marks=lambda stored: stored[RATE].isNull(),
                depends_on=(fingerprints["rates"],),
            ),
            Stage(
                "values",
                lambda _, df: cleaning.clean_values(df),
                partial(_any_flag, cleaning.VALUE_FLAGS),
            ),
            Stage(
                "consistency",
                lambda _, df: cleaning.check_consistency(df, bounds),
                marks=partial(_any_flag, cleaning.CONSISTENCY_FLAGS),
                depends_on=(bounds,),
            ),
            Stage(
                "features",
                lambda _, df: with_features_and_district(df, districts_df, bounds),
                marks=lambda stored: stored["district_name"].isNull(),
                depends_on=(fingerprints["districts"],),
                datasets=(SOLD,),
            ),
        ]

    def _begin_attempt(self) -> int:
        log_folder = self.folder / "attempts"
        attempt = (
            max(
                (
                    int(entry.name)
                    for entry in log_folder.children()
                    if entry.name.isdigit()
                ),
                default=0,
            )
            + 1
        )
        (log_folder / f"{attempt:06d}").write_note(json.dumps(asdict(self.inputs)))
        return attempt

    def _complete(
        self,
        stage: Stage,
        dataset: str,
        input_path: str,
        content_id: str,
        attempt: int,
        should_stop: Callable[[str], bool],
    ) -> StageCompletion:
        input_hash = hashlib.sha256(
            repr((content_id, stage.depends_on)).encode()
        ).hexdigest()
        for completion in self._receipts(stage.name, dataset):
            if completion.made_from == input_hash:
                logger.info(
                    "%s of %s was finished by attempt %d",
                    stage.name,
                    dataset,
                    completion.attempt,
                )
                return completion

        folder = self._attempt_folder(stage.name, dataset, attempt)
        row_counts = _write_stage_output(
            stage, dataset, read_table(folder.spark, input_path), folder / _TABLE_FILE
        )
        if should_stop(stage.name):
            raise RunStoppedError(f"attempt {attempt} stopped during {stage.name}")
        completion = StageCompletion(
            dataset, stage.name, attempt, *row_counts, input_hash
        )
        temp_manifest = folder / f"{_MANIFEST_FILE}.draft"
        temp_manifest.write_note(json.dumps(asdict(completion)))
        temp_manifest.move_to(folder / _MANIFEST_FILE)
        return completion

    def _receipts(self, stage: str, dataset: str) -> list[StageCompletion]:
        manifests = (
            entry / _MANIFEST_FILE
            for entry in (self.folder / stage / dataset).children()
        )
        return [
            StageCompletion(**json.loads(manifest.read_note()))
            for manifest in manifests
            if manifest.exists()
        ]

    def _attempt_folder(self, stage: str, dataset: str, attempt: int) -> Location:
        return self.folder / stage / dataset / f"{attempt:06d}"


def build_reconciliation_report(
    spark: SparkSession, completions: Iterable[StageCompletion]
) -> DataFrame:
    """Return one row per dataset and stage, with the attempt that completed it and its row counts."""
    schema = (
        "dataset string, stage string, attempt int, "
        "rows_in bigint, rows_out bigint, marked_rows bigint, made_from string"
    )
    return constant_table(spark, map(astuple, completions), schema).drop("made_from")


def _write_stage_output(
    stage: Stage, dataset: str, input_df: DataFrame, target: Location
) -> tuple[int, int, int]:
    """Write a stage's output and return the input, output and flagged (or filtered-out) row counts."""
    result_df = stage.transform(dataset, repartition_for_parallelism(input_df))
    write_table(result_df, target.path)
    written_df = read_table_with_schema(
        target.spark, target.path, PARQUET, result_df.schema
    )
    rows_in = input_df.count()
    if stage.marks is None:
        rows_out = written_df.count()
        return rows_in, rows_out, rows_in - rows_out
    rows_out, rows_flagged = written_df.agg(
        count("*"), count_if(stage.marks(written_df))
    ).first()
    require_same_count(f"{stage.name} of {dataset}", rows_in, rows_out)
    return rows_in, rows_out, rows_flagged


def _any_flag(flags: Iterable[str], stored: DataFrame) -> Column:
    return any_of(flag for flag in flags if flag in stored.columns)
