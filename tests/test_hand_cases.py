"""Hand-worked cases on tiny panels built here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.functions.columns import split_submission_id, store_type_ordinal
from panelcast.models.seasonal_naive import seasonal_naive
from panelcast.operators.metrics import fold_summary, metric_report, wmae
from panelcast.operators.stats import hierarchical_stats

D = dt.date
SCHEMA = "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean"


@pytest.fixture()
def history(spark):
    rows = [(1, 1, D(2012, 1, 6), 10.0, False), (1, 1, D(2012, 1, 13), 20.0, False),
            (1, 1, D(2012, 1, 27), 40.0, False), (2, 2, D(2012, 1, 6), 100.0, False),
            (3, 3, D(2012, 1, 6), -5.0, False)]
    return spark.createDataFrame(rows, SCHEMA)


def _series(df, col, store=1, dept=1):
    return [r[col] for r in df.filter((F.col("Store") == store) & (F.col("Dept") == dept)).orderBy("Date").collect()]


def test_seasonal_naive_lag_then_series_median(spark, history):
    req = spark.createDataFrame([(1, 1, D(2013, 1, 4)), (1, 1, D(2013, 1, 18))], "Store bigint, Dept int, Date date")
    out = seasonal_naive(history, req)
    assert _series(out, "Weekly_Sales") == [10.0, 20.0]
    assert _series(out, "source") == ["lag_52", "store_dept"]


def test_seasonal_naive_fallback_order_and_clip(spark, history):
    req = spark.createDataFrame([(1, 2, D(2013, 1, 4)), (2, 9, D(2013, 1, 4)), (9, 9, D(2013, 1, 4)),
                                 (3, 3, D(2013, 1, 4))], "Store bigint, Dept int, Date date")
    got = {(r.Store, r.Dept): (r.Weekly_Sales, r.source) for r in seasonal_naive(history, req).collect()}
    assert got[(1, 2)] == (100.0, "dept")
    assert got[(2, 9)] == (100.0, "store")
    assert got[(9, 9)] == (20.0, "global")
    assert got[(3, 3)] == (0.0, "lag_52")


def test_metric_report_example(spark):
    df = spark.createDataFrame([(10.0, 12.0, False), (20.0, 18.0, False), (30.0, 40.0, True)],
                               "y double, p double, IsHoliday boolean")
    r = metric_report(df, "y", "p", "IsHoliday").first()
    assert r.wmae == pytest.approx(54 / 7)
    assert r.mae == pytest.approx(14 / 3)
    assert r.holiday_wmae_part == pytest.approx(10.0)


def test_wmae_null_rules_and_int_flags(spark):
    df = spark.createDataFrame([(10.0, 12.0, 0), (20.0, None, 0), (30.0, 40.0, 1)],
                               "y double, p double, IsHoliday int")
    assert wmae(df, "y", "p", "IsHoliday", nulls="strict").first().wmae is None
    assert wmae(df, "y", "p", "IsHoliday", nulls="skip").first().wmae == pytest.approx(52 / 7)


def test_fold_summary_population_std(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 3.0)], "fold int, wmae double, mae double")
    r = fold_summary(df).first()
    assert (r.folds, r.cv_wmae_mean, r.cv_wmae_std) == (2, 2.0, 1.0)


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert df.agg(F.median("x")).first()[0] == 2.5


def test_store_type_ordinal_is_exact(spark):
    df = spark.createDataFrame([("A",), ("C",), ("D",), (None,), ("a",), (" A ",)], "Type string")
    assert [r[0] for r in df.select(store_type_ordinal("Type")).collect()] == [0, 2, -1, -1, -1, -1]


def test_submission_id_round_trip(spark):
    df = spark.createDataFrame([("1207_92_2022-01-07",), ("x_1_2022-01-07",), ("5_7_notadate",)], "Id string")
    s, d, t = split_submission_id("Id")
    rows = {r.Id: (r.s, r.d, r.t) for r in df.select("Id", s.alias("s"), d.alias("d"), t.alias("t")).collect()}
    assert rows["1207_92_2022-01-07"] == (1207, 92, D(2022, 1, 7))
    assert rows["x_1_2022-01-07"][0] is None and rows["x_1_2022-01-07"][1] == 1
    assert rows["5_7_notadate"][2] is None


def test_csv_round_trip_keeps_every_value(spark, data_root, tmp_path):
    import os

    from panelcast.plans.history_jobs import csv_round_trip, load_table_set
    from panelcast.sources.tables import read_csv_table, read_table, write_table
    odd = os.path.join(data_root, "odd")
    assert sorted(csv_round_trip(spark, odd).collect()) == sorted(load_table_set(spark, odd).collect())
    for name in ("weekly_sales", "stores", "store_features"):
        original = read_table(spark, odd, name)
        path = str(tmp_path / name)
        write_table(original, path, fmt="csv")
        back = read_csv_table(spark, path, name)
        assert original.exceptAll(back).count() == 0 and back.exceptAll(original).count() == 0


def test_parse_date_rejects_bad_text(spark):
    from pyspark.errors import PySparkException

    from panelcast.functions.columns import parse_date
    ok = spark.createDataFrame([("2012-02-10",)], "d string").select(parse_date("d").alias("d")).first().d
    assert ok == D(2012, 2, 10)
    bad = spark.createDataFrame([("2012-02-31x",)], "d string").select(parse_date("d"))
    with pytest.raises(PySparkException):
        bad.collect()


def test_replayed_batches_never_bring_back_withdrawn_weeks(spark):
    """Deliveries made up for the test: a week is added, restated and withdrawn; then all batches come again."""
    from panelcast.operators.history import current_rows, merge_deliveries
    schema = "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean, loaded_at timestamp_ntz"
    day, at = dt.date(2021, 3, 5), lambda hour: dt.datetime(2021, 3, 6, hour)
    batches = [spark.createDataFrame([(1, 1, day, 5.0, False, at(1)), (1, 2, day, 7.0, False, at(1))], schema),
               spark.createDataFrame([(1, 1, day, 6.0, False, at(2))], schema),
               spark.createDataFrame([(1, 1, day, None, False, at(3)), (1, 3, day, float("nan"), False, at(3))], schema)]
    stored = batches[0].filter("false")
    for batch in [*batches, *batches]:
        stored = merge_deliveries(stored, batch).drop("action")
    assert [(r.Dept, r.Weekly_Sales) for r in current_rows(stored).collect()] == [(2, 7.0)]
    back = merge_deliveries(stored, spark.createDataFrame([(1, 1, day, 9.0, True, at(4))], schema))
    assert {(r.Dept, r.Weekly_Sales, r.action) for r in current_rows(back).collect()} == {(1, 9.0, "inserted"), (2, 7.0, "kept")}


def test_statistics_of_rows_in_several_groups(spark):
    """A row listed in several groups counts as if it had been repeated for each."""
    rows = spark.createDataFrame([(s, d, float(7 * s + d * d + w * w % 5), w) for s in (1, 2) for d in (1, 2, 3) for w in range(9)]
                                 + [(3, 1, None, 1)], "Store bigint, Dept int, Weekly_Sales double, week int")
    groups = F.array_compact(F.array(*[F.when(F.col("week") < n, F.lit(n)) for n in (3, 6, 8)]))
    listed = hierarchical_stats(rows, by=("fold",), member_of=groups)
    repeated = hierarchical_stats(rows.withColumn("fold", F.explode(groups)), by=("fold",))
    assert listed.schema.names == repeated.schema.names
    found = {tuple(r)[:4]: tuple(r)[4:] for r in listed.collect()}
    assert found == {tuple(r)[:4]: pytest.approx(tuple(r)[4:]) for r in repeated.collect()}
    assert len(found) == 3 * (6 + 2 + 3 + 1)
    values = [7 + 1 + w * w % 5 for w in range(6)]
    assert found["store_dept", 6, 1, 1] == (6, pytest.approx(np.mean(values)), np.median(values))
