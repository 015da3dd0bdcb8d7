"""Plan shape: relational jobs stay in the JVM and windows over the history are partitioned by series."""

import contextlib
import io
import re

import pytest

from panelcast.plans import evaluation_jobs, feature_jobs, series_jobs

JOBS = {
    "seasonal_naive_backtest": evaluation_jobs.seasonal_naive_backtest,
    "base_feature_table": feature_jobs.base_feature_table,
    "light_feature_table": feature_jobs.light_feature_table,
    "row_lags": feature_jobs.row_lags,
    "calendar_lags": feature_jobs.calendar_lags,
    "rolling_std": feature_jobs.rolling_std,
    "tail_statistics": feature_jobs.tail_statistics_job,
    "aggregate_lookup": feature_jobs.aggregate_lookup_job,
    "series_holdout_split": series_jobs.series_holdout_split_job,
    "seasonal_naive_forecast": series_jobs.seasonal_naive_forecast,
}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_partitioned_windows(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    assert not re.search(r"EvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)
    if name in ("base_feature_table", "light_feature_table"):
        assert "ExistingRDD" not in plan
    for line in plan.splitlines():
        if re.match(r"^\(\d+\) Window\b", line.strip()):
            continue
        if line.strip().startswith("Arguments:") and "windowspecdefinition" in line:
            assert "Store" in line.split("windowspecdefinition(")[1].split(",")[0], line
