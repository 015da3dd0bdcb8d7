"""Per-series statistical forecasters evaluated on a holdout, many series at a time.

Spark shuffles the history by series and gathers each into one row of arrays. Tasks
take these rows in batches and fit every series independently with a small
numpy routine; a failing fit yields a ``failed: <ErrorKind>`` row instead
of failing the job. A series is one store-department, so its arrays hold at
most one value per period.

Two models are offered:

* seasonal ARIMA (1,1,1)(1,0,1) with period 52, fitted by conditional sum of
  squares with a Nelder-Mead search (no stationarity or invertibility
  constraints, at most 80 iterations); rows are treated as consecutive even
  across gaps;
* a decomposition model in the manner of Taylor and Letham (2018): a
  piecewise-linear trend times (1 + yearly Fourier seasonality + holiday
  effects), fitted by alternating ridge regressions.

Neither reproduces the statsmodels or Prophet libraries digit for digit; both are scored the
same way (holdout forecast clipped at 0, WMAE with holiday weight 5).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.spec import DEFAULT_SPEC, PanelSpec

RESULT_SCHEMA = "Store bigint, Dept int, method string, wmae double, status string"


def weighted_mae(y: np.ndarray, p: np.ndarray, holiday: np.ndarray, weight: float = 5.0) -> float:
    w = np.where(holiday.astype(bool), weight, 1.0)
    return float(np.sum(w * np.abs(y - p)) / np.sum(w))


def per_series_holdout_eval(history: DataFrame, fit_forecast: Callable, method: str, holdout: int = 8,
                            limit: int = 68, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit every series on all but its last rows and score its holdout.

    ``fit_forecast`` takes many series at once, each as (dates, values, future_dates), and
    returns for each its forecasts or the exception that its fit raised.
    Series with at most ``limit`` rows are ``skipped_too_short``.
    """
    keys, t, y, hol = list(spec.keys), spec.time, spec.target, spec.holiday
    weight = spec.holiday_weight
    # Rows without a date come last.
    fields = [F.col(t).isNull().alias("n"), F.col(t).alias("d"), F.col(y).cast("double").alias("y"), F.coalesce(F.col(hol), F.lit(False)).alias("h")]
    series = history.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("_v")).select(
        *keys, F.col("_v.d").alias("d"), F.col("_v.y").alias("y"), F.col("_v.h").alias("h"))

    def score(forecast, actual: np.ndarray, holiday: np.ndarray) -> tuple[float | None, str]:
        if isinstance(forecast, Exception):
            return None, f"failed: {type(forecast).__name__}"
        if forecast.shape != (holdout,) or not np.all(np.isfinite(forecast)):
            return None, "failed: FloatingPointError"
        return weighted_mae(actual, np.maximum(forecast, 0.0), holiday, weight), "ok"

    def run(batches):
        for whole in batches:
            # A thousand series at a time stay small in memory.
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                ends = np.cumsum(np.append(0, batch.column("y").value_lengths().to_numpy()))
                dates, values, holidays = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("d", "y", "h"))
                values = values.astype(float)
                long_enough = np.flatnonzero(np.diff(ends) > limit)
                fits = [(dates[a:b - holdout], values[a:b - holdout], dates[b - holdout:b])
                        for a, b in zip(ends[long_enough], ends[long_enough + 1])]
                results = [(None, "skipped_too_short")] * batch.num_rows
                for i, forecast in zip(long_enough, fit_forecast(fits) if fits else []):
                    held = slice(ends[i + 1] - holdout, ends[i + 1])
                    results[i] = score(forecast, values[held], holidays[held])
                yield pa.record_batch([*[batch.column(k) for k in keys], pa.array([method] * batch.num_rows, pa.string()),
                                       pa.array([r[0] for r in results], pa.float64()), pa.array([r[1] for r in results], pa.string())],
                                      names=[*keys, "method", "wmae", "status"])

    return series.mapInArrow(run, RESULT_SCHEMA)


# -- seasonal ARIMA -------------------------------------------------------------

def _nelder_mead(f: Callable, count: int, size: int, max_iter: int = 80, step: float = 0.1, tol: float = 1e-10) -> np.ndarray:
    """Minimise ``count`` independent functions of ``size`` parameters, each with its own simplex around zero.

    ``f(which, points)`` gives the values of the functions numbered ``which``, each at its own point.
    """
    every = np.arange(count)
    pts = np.repeat(np.vstack([np.zeros(size), step * np.eye(size)])[None], count, axis=0)
    vals = np.column_stack([f(every, pts[:, i]) for i in range(size + 1)])
    active = every
    for _ in range(max_iter):
        order = np.argsort(vals[active], axis=1)
        p, v = np.take_along_axis(pts[active], order[:, :, None], axis=1), np.take_along_axis(vals[active], order, axis=1)
        pts[active], vals[active] = p, v
        going = np.abs(v[:, -1] - v[:, 0]) > tol * (np.abs(v[:, 0]) + tol)
        active, p, v = active[going], p[going], v[going]
        if not len(active):
            break
        centroid, last = p[:, :-1].mean(axis=1), p[:, -1].copy()
        new = centroid + (centroid - last)
        value = f(active, new)
        expand, contract = value < v[:, 0], value >= v[:, -2]
        again = np.flatnonzero(expand | contract)
        factor = np.where(expand, 2.0, -0.5)[again, None]
        other = centroid[again] + factor * (centroid[again] - last[again])
        tried = f(active[again], other)
        better = tried < np.where(expand, value, v[:, -1])[again]
        new[again[better]], value[again[better]] = other[better], tried[better]
        shrink = np.zeros(len(active), bool)
        shrink[again[~better]] = contract[again[~better]]
        p[~shrink, -1], v[~shrink, -1] = new[~shrink], value[~shrink]
        if shrink.any():
            p[shrink, 1:] = p[shrink, :1] + 0.5 * (p[shrink, 1:] - p[shrink, :1])
            for i in range(1, size + 1):
                v[shrink, i] = f(active[shrink], p[shrink, i])
        pts[active], vals[active] = p, v
    return pts[every, np.argmin(vals, axis=1)]


def _sarima_residuals(z: np.ndarray, params: np.ndarray, s: int) -> np.ndarray:
    """One-step residuals of the seasonal ARMA on differenced series, one a column with its own row of ``params``.

    The first s+1 rows of ``z`` must be zero: they stand for the time before the sample.
    """
    phi, theta, big_phi, big_theta = params.T
    first = s + 1
    e = np.zeros_like(z)
    e[first:] = z[first:] - (phi * z[first - 1:-1] + big_phi * z[1:-s] - phi * big_phi * z[:-first])
    # Errors of a season ago are known for a whole season; only the last error is taken step by step.
    for start in range(first, len(z), s):
        end = min(start + s, len(z))
        season, before = big_theta * e[start - s:end - s], theta * big_theta * e[start - first:end - first]
        for t in range(start, end):
            e[t] -= theta * e[t - 1] + season[t - start] + before[t - start]
    return e


def sarima_forecasts(series: list[np.ndarray], steps: int, season: int = 52, max_iter: int = 80) -> np.ndarray:
    """Order (1,1,1)(1,0,1,season) by conditional sum of squares; the level forecasts of each series, one a row.

    The series are fitted independently but step through time together, so they are
    aligned at their ends, with zeros before their first values.
    """
    s, count = season, len(series)
    zs = np.zeros((s + max(map(len, series)), count))
    scale, lengths = np.ones(count), np.array([len(y) - 1 for y in series])
    for i, y in enumerate(series):
        z = np.diff(np.asarray(y, dtype=float))
        scale[i] = np.std(z) or 1.0
        zs[len(zs) - len(z):, i] = z / scale[i]

    def css(which, params):
        e = _sarima_residuals(zs if len(which) == count else zs[:, which], params, s)
        v = np.array([own[-n:] @ own[-n:] for own, n in zip(np.ascontiguousarray(e.T), lengths[which])])
        return np.where(np.isfinite(v), v, 1e300)

    with np.errstate(all="ignore"):
        params = _nelder_mead(css, count, 4, max_iter=max_iter)
        phi, theta, big_phi, big_theta = params.T
        e = np.vstack([_sarima_residuals(zs, params, s), np.zeros((steps, count))])
        zz = np.vstack([zs, np.zeros((steps, count))])
        for t in range(len(zs), len(zz)):
            zz[t] = (phi * zz[t - 1] + big_phi * zz[t - s] - phi * big_phi * zz[t - s - 1]
                     + theta * e[t - 1] + big_theta * e[t - s] + theta * big_theta * e[t - s - 1])
        return (np.array([y[-1] for y in series]) + np.cumsum(zz[len(zs):] * scale, axis=0)).T


def sarima_fit_forecast(values: np.ndarray, steps: int, season: int = 52, max_iter: int = 80) -> np.ndarray:
    """The :func:`sarima_forecasts` of one series."""
    return sarima_forecasts([values], steps, season, max_iter)[0]


def sarima_series_eval(history: DataFrame, holdout: int = 8, season: int = 52,
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-series seasonal ARIMA holdout scores; series of at most holdout+60 rows are skipped."""
    def fit_forecast(series):
        return sarima_forecasts([values for _, values, _ in series], holdout, season)
    return per_series_holdout_eval(history, fit_forecast, "SARIMA", holdout, holdout + 60, spec)


# -- decomposition -----------------------------------------------------------------

def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    x = 2.0 * np.pi * days[:, None] / period * np.arange(1, order + 1)[None, :]
    return np.hstack([np.sin(x), np.cos(x)])


def _ridge(X: np.ndarray, y: np.ndarray, penalty: np.ndarray, w: np.ndarray | None = None) -> np.ndarray:
    w = np.ones(len(y)) if w is None else w
    A = X.T @ (X * w[:, None]) + np.diag(penalty)
    b = X.T @ (w * y)
    return np.linalg.solve(A, b)


def decomposition_design(dates: np.ndarray, future_dates: np.ndarray, holiday_days: dict[str, np.ndarray],
                         n_changepoints: int = 25, yearly_order: int = 10) -> tuple[np.ndarray, ...]:
    """The trend columns and their penalty, and the columns of seasonality and holidays, of all dates.

    A week (the seven days ending on its date) carries a holiday when any of
    the holiday's affected days falls inside it.
    """
    d_all = np.concatenate([dates, future_dates]).astype("datetime64[D]")
    day0 = d_all[0]
    days = (d_all - day0).astype(float)
    n = len(dates)
    span = days[n - 1] - days[0] or 1.0
    t = (days - days[0]) / span

    cps = np.quantile(t[:n], np.linspace(0, 0.8, n_changepoints + 1)[1:]) if n > 2 else np.array([])
    trend_X = np.column_stack([np.ones(len(t)), t] + [np.maximum(t - c, 0.0) for c in cps])
    trend_pen = np.array([1e-6, 1e-6] + [1.0 / 0.05] * len(cps)) * 1e-2

    season_X = _fourier(days + (day0 - np.datetime64("1970-01-01")).astype(float), 365.25, yearly_order)
    hol_cols = []
    for name, hd in sorted(holiday_days.items()):
        hd = np.sort(np.asarray(hd, dtype="datetime64[D]"))
        week_start = d_all - np.timedelta64(6, "D")
        hit = (np.searchsorted(hd, d_all, "right") > np.searchsorted(hd, week_start, "left")).astype(float)
        if hit[:n].any():
            hol_cols.append(hit)
    return trend_X, trend_pen, np.column_stack([season_X] + hol_cols) if hol_cols else season_X


def decomposition_fit_forecast(dates: np.ndarray, values: np.ndarray, future_dates: np.ndarray,
                               holiday_days: dict[str, np.ndarray], iterations: int = 4,
                               design: Callable = decomposition_design) -> np.ndarray:
    """Trend x (1 + yearly seasonality + holidays), fitted by alternating ridge regressions."""
    trend_X, trend_pen, mult_X = design(dates, future_dates, holiday_days)
    n = len(dates)
    y = np.asarray(values, dtype=float)
    y_scale = np.max(np.abs(y)) or 1.0
    ys = y / y_scale
    mult_pen = np.full(mult_X.shape[1], 1.0 / 10.0)

    s = np.zeros(len(trend_X))
    for _ in range(iterations):
        denom = 1.0 + s[:n]
        safe = np.where(np.abs(denom) < 1e-3, 1e-3, denom)
        beta_t = _ridge(trend_X[:n], ys / safe, trend_pen)
        g = trend_X @ beta_t
        gn = np.where(np.abs(g[:n]) < 1e-6, 1e-6, g[:n])
        beta_m = _ridge(mult_X[:n], ys / gn - 1.0, mult_pen, w=gn ** 2)
        s = mult_X @ beta_m
    fc = (trend_X @ beta_t) * (1.0 + s)
    return fc[n:] * y_scale


def decomposition_series_eval(history: DataFrame, holiday_days: DataFrame, holdout: int = 8,
                              spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-series decomposition holdout scores; series of at most holdout+20 rows are skipped.

    ``holiday_days`` (holiday, day) is the expanded holiday calendar. It is a
    fixed calendar (a few holidays a year over a bounded span), so it is
    collected once and shipped to the tasks with the function.
    """
    rows = holiday_days.select("holiday", "day").collect()
    by_name: dict[str, list[dt.date]] = {}
    for r in rows:
        by_name.setdefault(r["holiday"], []).append(r["day"])
    days = {k: np.array(sorted(v), dtype="datetime64[D]") for k, v in by_name.items()}

    def fit_forecast(series):
        # Most series share their dates, and with them the columns of the regressions.
        @lru_cache(maxsize=64)
        def of_dates(fitted: bytes, future: bytes):
            return decomposition_design(np.frombuffer(fitted, "datetime64[D]"), np.frombuffer(future, "datetime64[D]"), days)

        def design(dates, future_dates, _):
            return of_dates(dates.astype("datetime64[D]").tobytes(), future_dates.astype("datetime64[D]").tobytes())

        for dates, values, future_dates in series:
            try:
                yield decomposition_fit_forecast(dates, values, future_dates, days, design=design)
            except Exception as exc:
                yield exc
    return per_series_holdout_eval(history, fit_forecast, "decomposition", holdout, holdout + 20, spec)
