"""Forecasters and diagnostics on synthetic panels built here, checked against brute force or known truth."""

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from panelcast.models.seasonal_naive import SeasonalNaiveForecaster
from panelcast.models.series_models import decomposition_fit_forecast, sarima_fit_forecast
from panelcast.operators.diagnostics import adf_stationarity, autocorrelation, durbin_levinson, \
    partial_autocorrelation

D0 = dt.date(2015, 1, 2)
SCHEMA = "Store bigint, Dept int, Date date, Weekly_Sales double, IsHoliday boolean"


def _panel(spark, series, start=D0):
    rows = []
    for (store, dept), values in series.items():
        for i, v in enumerate(values):
            if v is not None:
                rows.append((store, dept, start + dt.timedelta(days=7 * i), float(v), i % 52 == 47))
    return spark.createDataFrame(rows, SCHEMA)


def test_durbin_levinson_matches_yule_walker_solve():
    rng = np.random.default_rng(1)
    x = rng.normal(size=300).cumsum() * 0.1 + rng.normal(size=300)
    m = x.mean()
    acf = np.array([np.sum((x[k:] - m) * (x[:-k] - m)) for k in range(1, 11)]) / np.sum((x - m) ** 2)
    r = np.concatenate([[1.0], acf])
    got = durbin_levinson(acf, 10)
    for k in range(1, 11):
        toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
        phi = np.linalg.solve(toeplitz, r[1:k + 1])
        assert got[k - 1] == pytest.approx(phi[-1], abs=1e-9)


def test_acf_and_pacf_in_spark_match_numpy(spark):
    rng = np.random.default_rng(2)
    x = list(np.round(rng.normal(size=120).cumsum(), 2))
    df = _panel(spark, {(1, 1): x, (2, 2): [5.0] * 30, (3, 3): [1.0]})
    acf = autocorrelation(df, 10)
    got = {r.lag: r.acf for r in acf.filter("Store = 1").collect()}
    xa = np.array(x)
    m = xa.mean()
    for k in range(1, 11):
        want = np.sum((xa[k:] - m) * (xa[:-k] - m)) / np.sum((xa - m) ** 2)
        assert got[k] == pytest.approx(want, rel=1e-9)
    assert all(r.acf is None for r in acf.filter("Store = 2").collect())
    assert acf.filter("Store = 3").count() == 0
    pacf = {r.lag: r.pacf for r in partial_autocorrelation(acf, 10).filter("Store = 1").collect()}
    want = durbin_levinson(np.array([got[k] for k in range(1, 11)]), 10)
    assert [pacf[k] for k in range(1, 11)] == pytest.approx(list(want), rel=1e-9)


def test_adf_separates_random_walk_from_stationary_series(spark):
    rng = np.random.default_rng(3)
    walk = rng.normal(size=200).cumsum()
    noise = rng.normal(size=200)
    out = {r.Store: r for r in adf_stationarity(_panel(spark, {(1, 1): walk, (2, 1): noise, (3, 1): [1.0, 2.0]})).collect()}
    assert out[1].status == "ok" and out[1].p_value > 0.05
    assert out[2].status == "ok" and out[2].p_value < 0.01
    assert out[3].status.startswith("failed")


def test_sarima_continues_a_linear_trend():
    t = np.arange(120)
    y = 100.0 + 5.0 * t + np.random.default_rng(4).normal(scale=0.5, size=120)
    fc = sarima_fit_forecast(y, 8)
    assert np.allclose(fc, 100.0 + 5.0 * np.arange(120, 128), atol=6.0)


def test_decomposition_beats_the_mean_on_seasonal_series():
    days = np.array([np.datetime64("2015-01-02") + np.timedelta64(7 * i, "D") for i in range(160)])
    y = 1000.0 + 2.0 * np.arange(160) + 300.0 * np.sin(2 * np.pi * np.arange(160) / 52.18)
    fc = decomposition_fit_forecast(days[:152], y[:152], days[152:], {})
    assert np.mean(np.abs(fc - y[152:])) < 0.5 * np.mean(np.abs(y[:152].mean() - y[152:]))


def _brute_recursive(history, requests, lags, window, score):
    """Plain-Python recursion: one series at a time, one date at a time."""
    out = {}
    for key in {(s, d) for s, d, _ in requests}:
        hist = {day: v for (s, d, day), v in history.items() if (s, d) == key}
        for day in sorted(day for s, d, day in requests if (s, d) == key):
            feats = {f"lag_{k}": hist.get(day - dt.timedelta(days=7 * k)) for k in lags}
            tail = [hist[x] for x in sorted(hist)][-window:]
            feats["mean"] = sum(tail) / len(tail) if tail else None
            feats["std"] = (math.sqrt(sum((v - feats["mean"]) ** 2 for v in tail) / (len(tail) - 1))
                            if len(tail) > 1 else None)
            p = max(score(feats), 0.0)
            hist[day] = p
            out[key + (day,)] = p
    return out


def _side_tables(spark, stores):
    feats = spark.createDataFrame(
        [(s, D0 + dt.timedelta(days=7 * i), 50.0 + i % 7, 3.0, None, None, None, None, None, 200.0, 5.0, False)
         for s in stores for i in range(120)],
        "Store bigint, Date date, Temperature double, Fuel_Price double, MarkDown1 double, MarkDown2 double, "
        "MarkDown3 double, MarkDown4 double, MarkDown5 double, CPI double, Unemployment double, IsHoliday boolean")
    dim = spark.createDataFrame([(s, "A", 1000 * s) for s in stores], "Store bigint, Type string, Size int")
    return feats, dim


def test_seasonal_naive_save_load_is_exact(spark):
    h = _panel(spark, {(1, 1): list(range(60)), (2, 1): [5.0] * 10})
    req = spark.createDataFrame([(1, 1, D0 + dt.timedelta(days=7 * 60)), (2, 1, D0 + dt.timedelta(days=7 * 60)),
                                 (3, 3, D0 + dt.timedelta(days=7 * 60))], "Store bigint, Dept int, Date date")
    m = SeasonalNaiveForecaster().fit(h)
    path = tempfile.mkdtemp(prefix="panelcast-model-") + "/naive"
    m.save(path)
    a = sorted(tuple(r) for r in m.predict(req).collect())
    b = sorted(tuple(r) for r in SeasonalNaiveForecaster.load(spark, path).predict(req).collect())
    assert a == b
