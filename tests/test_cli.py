"""The command line finds every report job and reads typed parameters."""

from __future__ import annotations

from classlens import cli
from classlens.plans import survey_reports, usage_reports


def test_jobs_cover_the_report_modules():
    found = cli.jobs()
    assert found["school_usage_search"] is usage_reports.school_usage_search
    assert found["feedback_excerpts"] is survey_reports.feedback_excerpts
    assert "table_path" not in found and "sessions" not in found


def test_parameters_take_the_type_of_their_default():
    params = cli._parse_params(["zone=2", "cluster="], usage_reports.school_usage_search)
    assert params == {"zone": "2", "cluster": None}
    assert cli._parse_params(["k=5"], usage_reports.top_usage) == {"k": 5}
    got = cli._parse_params(["whole_end_day=true", "question_ids=Q1,Q7"], survey_reports.survey_search)
    assert got == {"whole_end_day": True, "question_ids": ["Q1", "Q7"]}


def test_run_shows_and_writes_a_report(spark, tmp_path, capsys):
    from classlens.sources import table_store
    from tests.conftest import data_dir

    out = str(tmp_path / "summary")
    code = cli.main(["run", "usage_summary", "--tables", data_dir("sf0.001"), "--param", "zone=East", "--out", out, "--show", "1"])
    assert code == 0
    assert "avg_usage_per_teacher" in capsys.readouterr().out
    assert table_store.read_table(spark, out).count() == 1


def test_explain_prints_the_plan(spark, capsys):
    from tests.conftest import data_dir

    assert cli.main(["run", "label_zones", "--tables", data_dir("sf0.001"), "--explain"]) == 0
    assert "Physical Plan" in capsys.readouterr().out


def test_zone_code_accepts_names_codes_and_numbers():
    from classlens.functions.lookups import zone_code

    assert [zone_code(z) for z in ("East", " EAST ", "3", 2, None, "9")] == ["1", " EAST ", "3", "2", None, "9"]


def test_list_prints_every_job(capsys):
    assert cli.main(["list"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(cli.jobs())
    assert any(line.startswith("school_usage_search ") for line in printed)
