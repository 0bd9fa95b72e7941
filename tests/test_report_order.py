"""Reports whose rows come in a stated order return them in that order.

A row-set comparison cannot see order, so these compare the collected list
with the reference SQL's ORDER BY, row for row.
"""

from __future__ import annotations

import pytest

from classlens.plans import survey_reports, usage_reports
from classlens.plans import survey_sql as sv
from classlens.plans import usage_sql as us
from tests.conftest import data_dir
from tests.oracle import _norm, duck

ORDERED = {
    "school_usage_search": (usage_reports.school_usage_search, us.USAGE_PER_SCHOOL),
    "school_usage_by_postal": (usage_reports.school_usage_by_postal, us.USAGE_PER_SCHOOL_POSTAL),
    "school_usage_all_time": (usage_reports.school_usage_all_time, us.USAGE_PER_SCHOOL_ALL_TIME),
    "session_preview": (usage_reports.session_preview, us.FIRST_SESSIONS),
    "usage_ranking": (usage_reports.usage_ranking, us.USAGE_RANKING),
    "top_usage": (usage_reports.top_usage, us.TOP_THREE_BY_USAGE),
    "bottom_usage": (usage_reports.bottom_usage, us.BOTTOM_THREE_BY_USAGE),
    "adoption_ranking": (usage_reports.adoption_ranking, us.ADOPTION_RANKING),
    "top_adoption": (usage_reports.top_adoption, us.TOP_THREE_BY_ADOPTION),
    "bottom_adoption": (usage_reports.bottom_adoption, us.BOTTOM_THREE_BY_ADOPTION),
    "school_leaderboard": (usage_reports.school_leaderboard, us.LEADERBOARD),
    "top_words": (survey_reports.top_words, sv.TOP_TWENTY_WORDS),
    "avg_time_saved": (survey_reports.avg_time_saved, sv.AVG_TIME_SAVED_FIRST_FIFTEEN),
    "feedback_excerpts": (
        survey_reports.feedback_excerpts,
        f"SELECT * FROM ({sv.FEEDBACK_EXCERPTS}) ORDER BY frequency DESC, word, position",
    ),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_in_stated_order(spark, name, dataset):
    job, sql = ORDERED[name]
    tables = data_dir(dataset)
    got = [tuple(_norm(v) for v in r) for r in job(spark, tables).collect()]
    want = [tuple(_norm(v) for v in r) for r in duck(tables).execute(sql).fetchall()]
    assert got == want
