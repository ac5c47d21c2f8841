"""Resumable five-phase pipeline from raw feeds to evaluated models. Phases run individually or in sequence."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, fields
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vulnlake.errors import InputError
from vulnlake.functions.columns import create_literal_df
from vulnlake.functions.dates import DEFAULT_AS_OF
from vulnlake.ml.comparison import Overrides
from vulnlake.plans.exploration.advisories import explore
from vulnlake.plans.ingest.store_merge import merge_store
from vulnlake.plans.training import advisories
from vulnlake.sources.folders import Folder
from vulnlake.sources.workspace import Workspace

ALL_PHASES = "all"
INPUT_TABLES = ("cve_files", "nvd_pages", "ghsa_feed", "advisory_store")
_PHASE_LOG_FILE = "phase.json"


@dataclass(frozen=True)
class RunConfig:
    """JSON run configuration: the reference time for age calculations and MLlib parameter overrides per model."""

    as_of: str = DEFAULT_AS_OF
    models: Overrides = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RunConfig:
        parent, _, name = str(path).rpartition("/")
        folder = Folder(spark, parent or ".")
        if not (folder / name).exists():
            raise InputError(f"The configuration file {path} does not exist.")
        raw_config = folder.read_document(name)
        unknown_keys = sorted(
            set(raw_config) - {config_field.name for config_field in fields(cls)}
        )
        if unknown_keys:
            raise InputError(
                f"The configuration file {path} has unknown members: {', '.join(unknown_keys)}."
            )
        return cls(**raw_config)


@dataclass(frozen=True)
class Phase:
    """A pipeline step: its output `job` name, the upstream phase it `reads`, and its `build` function and settings."""

    name: str
    job: str
    reads: str | None
    build: Callable[..., DataFrame]
    settings: dict[str, Any] = field(default_factory=dict)


def _build_phases(config: RunConfig) -> dict[str, Phase]:
    phases = (
        Phase("sample", "advisory_store_merge", None, merge_store),
        Phase("explore", "advisory_exploration", "sample", explore),
        Phase(
            "modify",
            advisories.TRAINING_SET,
            "sample",
            advisories.build_training_set,
            {"as_of": config.as_of},
        ),
        Phase(
            "model",
            advisories.RISK_MODELS,
            "modify",
            advisories.train_risk_models,
            {"settings": config.models},
        ),
        Phase("assess", advisories.ASSESSMENT, "model", advisories.assess_risk_models),
    )
    return {phase.name: phase for phase in phases}


@dataclass(frozen=True)
class _PipelineRun:
    """The input tables, working directory and phases of a pipeline run."""

    inputs: Workspace
    home: Folder
    phases: dict[str, Phase]

    @cached_property
    def _input_state(self) -> dict[str, list[int]]:
        return self.inputs.state(*INPUT_TABLES)

    def _origin(self, phase: Phase) -> dict[str, Any] | None:
        """Return the phase's lineage (input version and settings), or None if its upstream phase is incomplete."""
        if not phase.reads:
            return {"input": self._input_state, "settings": phase.settings}
        upstream_dir = self.finished(self.phases[phase.reads])
        return upstream_dir and {"input": upstream_dir.name, "settings": phase.settings}

    def finished(self, phase: Phase) -> Folder | None:
        """Return the phase's latest output directory if it matches the current input and settings, otherwise None."""
        result_dir = (self.home / phase.job).latest()
        lineage = self._origin(phase)
        return (
            result_dir
            if result_dir
            and lineage
            and result_dir.read_document(_PHASE_LOG_FILE).get("origin") == lineage
            else None
        )

    def execute(self, phase: Phase) -> Folder:
        """Run the phase. Every phase after the first uses the merged store as its input table."""
        lineage = self._origin(phase)
        if lineage is None:
            raise InputError(
                f"Phase {phase.name} reads the results of phase {phase.reads}; run that first."
            )
        input_dir = (
            self.finished(self.phases["sample"]) if phase.reads else self.inputs.data
        )
        workspace = Workspace(self.home.spark, input_dir.path, self.home.path)
        with workspace.publish(phase.job) as result_dir:
            row_count = phase.build(workspace, result_dir, **phase.settings).count()
            result_dir.write_document(
                _PHASE_LOG_FILE,
                {"origin": lineage, "status": "done", "rows_out": row_count},
            )
        return result_dir


def advisory_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    phase: str = ALL_PHASES,
    config: str | None = None,
) -> DataFrame:
    """Run the five-phase pipeline from raw feeds to evaluated risk classifiers, or only the named phase.

    'sample' runs `advisory_store_merge`; 'explore' and 'modify' run `advisory_exploration` and
    `advisory_training_set` on the merged store; 'model' runs `advisory_risk_training`; and 'assess' runs
    `advisory_model_assessment`. `config` is the path to a JSON file with the fields of `RunConfig`.

    A full run skips phases already completed in `output_dir` with the same input files and settings,
    so rerunning an interrupted run resumes it. A named phase always runs and invalidates its
    downstream phases.

    Input: `cve_files`, `nvd_pages`, `ghsa_feed`, `advisory_store`.
    Output: the outputs of the five jobs, each in a directory named after the job.
    Result: the run log, with one row per phase and its output row count.
    """
    phases = _build_phases(RunConfig.load(spark, config) if config else RunConfig())
    if phase != ALL_PHASES and phase not in phases:
        raise InputError(
            f"There is no phase {phase}; choose {', '.join(phases)} or {ALL_PHASES}."
        )
    workspace = Workspace(spark, data_dir, output_dir)
    run = _PipelineRun(workspace, workspace.resumable("advisory_full_run"), phases)
    log_entries = []
    for phase_no, step in enumerate(phases.values(), 1):
        if phase == ALL_PHASES:
            result_dir = run.finished(step) or run.execute(step)
        elif phase == step.name:
            result_dir = run.execute(step)
        else:
            continue
        log_entries.append(
            {
                "phase": step.name,
                "phase_no": phase_no,
                **result_dir.read_document(_PHASE_LOG_FILE),
            }
        )
    return create_literal_df(
        spark, log_entries, "phase string, phase_no int, status string, rows_out bigint"
    )
