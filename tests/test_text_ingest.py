"""A sales feed delivered as text; the deliveries here are made up for the tests."""

import datetime as dt
import math

import pytest

from panelcast.operators.quantiles import exact_quantiles
from panelcast.plans.history_jobs import sales_text_ingest
from panelcast.sources.tables import read_sales_text

HEADER = "Store,Dept,Date,Weekly_Sales,IsHoliday,loaded_at\n"


def _file(tmp_path, *lines):
    path = tmp_path / "feed.csv"
    path.write_text(HEADER + "".join(f"{line}\n" for line in lines))
    return str(path)


def test_values_come_back_exactly(spark, tmp_path):
    path = _file(tmp_path, "1,2,2021-03-05,0.1,true,2021-03-06 01:02:03.000004", "1,2,2021-03-12,NA,false,2021-03-28 02:30:00",
                 "1,2,2021-03-19,NaN,false,2021-03-20 00:00:00.5", "9999999999,99,2020-02-28,-1.7976931348623157E308,false,2020-03-01 00:00:00")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = read_sales_text(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(rows[0]) == (1, 2, dt.date(2021, 3, 5), 0.1, True, dt.datetime(2021, 3, 6, 1, 2, 3, 4))
    assert rows[1].Weekly_Sales is None and rows[1].loaded_at == dt.datetime(2021, 3, 28, 2, 30) and math.isnan(rows[2].Weekly_Sales)
    assert rows[3].Weekly_Sales == -1.7976931348623157e308 and rows[3].Store == 9999999999
    assert {tuple(r) for r in sales_text_ingest(spark, path).collect()} == {
        (1, 2, dt.date(2021, 3, 5), 0.1, True), (9999999999, 99, dt.date(2020, 2, 28), -1.7976931348623157e308, False)}


@pytest.mark.parametrize("line", ["1,2,2021-02-30,5,true,2021-03-06 00:00:00", "1,2,,5,true,2021-03-06 00:00:00", "1,2,2021-3-5,5,true,2021-03-06 00:00:00",
                                  "1,2,2021-03-05,5 EUR,true,2021-03-06 00:00:00", "1,2,2021-03-05,5,yes,2021-03-06 00:00:00",
                                  "1,2,2021-03-05,5,true,yesterday", "1,2,2021-03-05,5,true"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unreadable_lines_stop_the_job(spark, tmp_path, line, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception, match="unreadable|MALFORMED|Malformed"):
            sales_text_ingest(spark, _file(tmp_path, "1,2,2021-03-05,0.1,true,2021-03-06 01:02:03", line))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_exact_quantiles_over_many_ranges(spark):
    import numpy as np
    values = np.random.default_rng(3).integers(0, 400, 5000) / 4
    rows = [(float(v), None if i % 3 else 7, None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "a double, b int, c double").repartition(6)
    found = {(r.column, r.quantile): r.value for r in exact_quantiles(df, ["a", "b", "c"], (0.0, 0.1, 0.25, 0.5, 0.99, 1.0)).collect()}
    assert len(found) == 12
    for (column, q), value in found.items():
        assert value == pytest.approx(np.quantile(values, q) if column == "a" else 7)
