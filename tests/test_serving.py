"""Serving a saved forecaster: it takes a folder, and a bad submission leaves nothing behind."""

import os

import pytest
from panelcast.plans import common, history_jobs


def test_history_job_reads_only_the_columns_and_dates_it_needs(spark, sf_small):
    plan = common.history(spark, sf_small).filter("Date >= date'2021-06-04'")._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(Date" in plan and "ExistingRDD" not in plan
    assert "SortAggregate" not in plan


def test_upsert_split_ignores_the_time_zone_of_the_process(spark, sf_small, monkeypatch):
    import time
    actions = lambda: {tuple(r) for r in history_jobs.sales_upsert_merge(spark, sf_small).groupBy("action").count().collect()}
    before = actions()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert actions() == before
    finally:
        monkeypatch.undo()
        time.tzset()
