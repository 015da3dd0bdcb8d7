"""The search for missing weeks sorts each series once and groups nothing by run."""

import datetime as dt

from panelcast.operators.history import history_gaps


def test_gaps_need_one_sort_and_no_groups_of_runs(spark):
    def day(week):
        return dt.date(2021, 1, 1) + dt.timedelta(7 * week)

    loaded = dt.datetime(2021, 12, 1)
    values = {0: None, 1: 5.0, 2: None, 4: 7.0, 5: 8.0, 8: 9.0, 9: None}
    rows = [(1, 2, day(w), v, False, loaded) for w, v in values.items()]
    gaps = history_gaps(spark.createDataFrame(rows, "Store long, Dept int, Date date, Weekly_Sales double, IsHoliday boolean, loaded_at timestamp_ntz"))
    assert sorted(map(tuple, gaps.collect())) == [(1, 2, day(2), day(3), 2, 1), (1, 2, day(6), day(7), 2, 0)]
    plan = gaps._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1
