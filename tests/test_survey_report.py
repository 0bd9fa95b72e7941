"""The combined survey page agrees with the standalone reports it gathers."""

from __future__ import annotations

import pytest

from classlens.plans import survey_reports as sr
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_report_sections_match_standalone_reports(spark, dataset):
    tables = data_dir(dataset)
    report = sr.survey_feedback_report(spark, tables).collect()

    def section(name):
        return [r for r in report if r["section"] == name]

    matrix = sr.confidence_matrix(spark, tables).collect()
    want = {(r["school"], c): r[c] for r in matrix for c in r.asDict() if c != "school" and r[c] is not None}
    assert {(r["school"], r["item"]): r["value"] for r in section("confidence")} == want

    minutes = {r["school"]: r["average_time_saved_minutes"] for r in sr.avg_time_saved(spark, tables).collect()}
    assert {r["school"]: r["value"] for r in section("time_saved")} == minutes

    words = [(r["rank"], r["word"], r["frequency"]) for r in sr.top_words(spark, tables).collect()]
    assert sorted((r["position"], r["item"], int(r["value"])) for r in section("top_word")) == words

    excerpts = {(r["word"], r["position"]): (r["answer_id"], r["excerpt"]) for r in sr.feedback_excerpts(spark, tables).collect()}
    assert {(r["item"], r["position"]): (r["answer_id"], r["text"]) for r in section("excerpt")} == excerpts
