"""Test CLI exit codes, options and the resumable five-phase run."""

import json
import shutil

import pytest

from tests.support import make_cve_file, day_timestamp, write_file, make_source_file
from vulnlake.cli import BAD_INPUT, GATE_FAILED, discover_jobs, main
from vulnlake.plans.training.full_run import INPUT_TABLES, advisory_full_run


def command(lake, job, *options):
    return main([job, "--data", str(lake.data), "--output", str(lake.output), *options])


def test_help_lists_every_job_with_description(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_quality_gate_fails_only_if_latest_file_version_is_vulnerable(lake):
    vulnerable_file = make_source_file(2, "app.py", "eval(text)")
    lake.put("source_files", [vulnerable_file])
    assert command(lake, "ci_quality_gate") == GATE_FAILED
    assert [
        finding["cwe_id"] for finding in lake.report("ci_quality_gate", "findings")
    ] == ["CWE-78"]
    lake.put(
        "source_files",
        [
            make_source_file(1, "app.py", "int(text)", committed_at=day_timestamp(1)),
            vulnerable_file,
        ],
    )
    assert command(lake, "ci_quality_gate") == 0


def test_quality_gate_runs_on_checkout_directory(lake, tmp_path):
    write_file(tmp_path / "shop/src/app.py", "eval(text)")
    assert (
        main(
            [
                "ci_quality_gate",
                "--checkout",
                str(tmp_path / "shop"),
                "--output",
                str(lake.output),
            ]
        )
        == GATE_FAILED
    )
    (finding,) = lake.report("ci_quality_gate", "findings")
    assert (finding["repo"], finding["file_path"]) == ("shop", "src/app.py")
    assert (
        main(["ci_quality_gate", "--checkout", str(tmp_path / "missing")]) == BAD_INPUT
    )


def test_options_are_passed_to_job_and_result_is_written(lake):
    lake.put("source_files", [make_source_file(1, "notes.txt", "a\nb\nc")])
    assert command(lake, "line_windows", "--size", "2", "--step", "2") == 0
    assert sorted(
        row.code
        for row in lake.latest("results/line_windows").read_table("rows").collect()
    ) == ["a\nb", "c"]


def test_phases_require_upstream_output_and_rerun_skips_completed_phases(
    lake, data_root, tmp_path, capsys
):
    lake.data = data_root / "sf0.001"
    config_path = tmp_path / "run.json"
    config_path.write_text(
        json.dumps(
            {
                "models": {
                    "random_forest": {"numTrees": 3},
                    "gradient_boosting": {"maxIter": 2},
                }
            }
        )
    )
    assert command(lake, "advisory_full_run", "--phase", "model") == BAD_INPUT
    assert "reads the results of phase modify" in capsys.readouterr().err
    assert command(lake, "advisory_full_run", "--phase", "sample") == 0
    merge_output = lake.latest("advisory_full_run/advisory_store_merge")
    run_log = lake.rows(advisory_full_run, config=str(config_path))
    advisory_count = len(lake.specified_rows("advisory_store_merge"))
    assert [tuple(entry.values()) for entry in run_log] == [
        ("sample", 1, "done", advisory_count),
        ("explore", 2, "done", 4),
        ("modify", 3, "done", advisory_count),
        ("model", 4, "done", 5 * advisory_count),
        ("assess", 5, "done", 5),
    ]
    assessment_output = lake.latest("advisory_full_run/advisory_model_assessment")
    assert lake.rows(advisory_full_run, config=str(config_path)) == run_log
    assert lake.latest("advisory_full_run/advisory_store_merge") == merge_output
    assert (
        lake.latest("advisory_full_run/advisory_model_assessment") == assessment_output
    )
    assert command(lake, "advisory_full_run", "--phase", "sample") == 0
    assert command(lake, "advisory_full_run", "--phase", "assess") == BAD_INPUT


def test_phase_is_invalidated_when_input_tables_or_config_change(
    lake, data_root, tmp_path
):
    def run_phase(phase, *options):
        return command(lake, "advisory_full_run", "--phase", phase, *options)

    for table in INPUT_TABLES:
        shutil.copyfile(
            data_root / f"sf0.001/{table}.parquet", lake.data / f"{table}.parquet"
        )
    assert (run_phase("sample"), run_phase("modify")) == (0, 0)
    write_file(tmp_path / "later.json", json.dumps({"as_of": "2031-01-01T00:00:00Z"}))
    assert run_phase("model", "--config", str(tmp_path / "later.json")) == BAD_INPUT
    assert (
        run_phase(
            "explore",
            "--data",
            str(shutil.copytree(lake.data, tmp_path / "february/data")),
        )
        == BAD_INPUT
    )
    assert run_phase("explore", "--config", str(tmp_path / "later.json")) == 0
    lake.put("cve_files", [make_cve_file(1, "CVE-2025-1", "new", 0)])
    assert run_phase("explore") == BAD_INPUT
