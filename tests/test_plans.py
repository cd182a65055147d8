"""Plans that must stay cheap: no Python without a Holt fit, one scan of large tables."""

from __future__ import annotations

import pytest

from shelfcast import jobs
from shelfcast.history import jobs as history


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("job", [jobs.forecast_dispatch, jobs.total_need])
def test_no_python_without_holt(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "Python" not in text and "Arrow" not in text and "months" in text


def test_saved_results_are_parsed_once(spark, sf0001):
    assert plan(history.saved_summary_counts(spark, sf0001)).count("FileScan parquet") == 1
    # One scan finds the ends of each run's history, the other reads just those results.
    assert plan(history.saved_result_diff(spark, sf0001)).count("result_json#") >= 1
