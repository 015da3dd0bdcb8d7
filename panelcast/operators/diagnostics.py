"""Time-series diagnostics of every series: ACF, PACF and the augmented Dickey-Fuller test.

The autocorrelation is plain Spark: one window over the series supplies the
centred value and its lags, one grouped sum per lag gives the numerators.
PACF (Durbin-Levinson on the ACF) and ADF (least squares with a lag order
chosen by AIC) are small numeric routines applied per series through Arrow
batches; a series is one store-department, so each group is at most one row
per period.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.spec import DEFAULT_SPEC, PanelSpec


def autocorrelation(history: DataFrame, max_lag: int = 52, spec: PanelSpec = DEFAULT_SPEC,
                    keys: list[str] | None = None, value: str | None = None, time: str | None = None) -> DataFrame:
    """keys, lag, n, acf for lags 1..min(max_lag, n-1); acf is null for a constant series."""
    keys = list(keys or spec.keys)
    y, t = F.col(value or spec.target), time or spec.time
    w_all = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy(t)
    d = history.select(*keys, t, y.alias("_y")).withColumn("_d", F.col("_y") - F.avg("_y").over(w_all))
    prods = {f"_p{k}": F.col("_d") * F.lag("_d", k).over(w) for k in range(1, max_lag + 1)}
    g = d.withColumns(prods).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.sum(F.col("_d") * F.col("_d")).alias("_den"),
        (F.max("_y") == F.min("_y")).alias("_const"),
        *[F.sum(f"_p{k}").alias(f"_s{k}") for k in range(1, max_lag + 1)])
    nums = F.array(*[F.col(f"_s{k}") for k in range(1, max_lag + 1)])
    out = g.select(*keys, "n", "_den", "_const", F.posexplode(nums).alias("_pos", "_num"))
    return out.select(
        *keys, (F.col("_pos") + 1).cast("int").alias("lag"), "n",
        F.when(F.col("_const"), F.lit(None).cast("double")).otherwise(F.col("_num") / F.col("_den")).alias("acf")
    ).filter(F.col("lag") <= F.col("n") - 1)


def durbin_levinson(acf: np.ndarray, max_lag: int) -> np.ndarray:
    """PACF at lags 1..max_lag from autocorrelations acf[0]=lag 1, ... (Yule-Walker)."""
    r = np.concatenate([[1.0], np.asarray(acf, dtype=float)])
    out = np.full(max_lag, np.nan)
    if max_lag < 1:
        return out[:0]
    phi = np.array([r[1]])
    out[0] = r[1]
    for k in range(2, max_lag + 1):
        num = r[k] - np.dot(phi, r[k - 1:0:-1])
        den = 1.0 - np.dot(phi, r[1:k])
        pkk = num / den if den != 0 else np.nan
        phi = np.concatenate([phi - pkk * phi[::-1], [pkk]])
        out[k - 1] = pkk
    return out


def partial_autocorrelation(acf: DataFrame, max_lag: int = 52, spec: PanelSpec = DEFAULT_SPEC,
                            keys: list[str] | None = None) -> DataFrame:
    """keys, lag, pacf for lags 1..min(max_lag, floor(n/2)-1), from an ``autocorrelation`` table."""
    keys = list(keys or spec.keys)
    per = acf.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.sort_array(F.collect_list(F.struct("lag", "acf"))).alias("_a"),
        F.count_if(F.col("acf").isNull()).alias("_nulls"))
    per = per.filter(F.col("_nulls") == 0).withColumn(
        "_k", F.least(F.lit(max_lag), F.floor(F.col("n") / 2).cast("int") - 1))
    per = per.filter(F.col("_k") >= 1).select(*keys, "_k", F.transform("_a", lambda s: s["acf"]).alias("_acf"))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def pacf_udf(acfs: pd.Series, ks: pd.Series) -> pd.Series:
        return pd.Series([durbin_levinson(np.asarray(a, dtype=float), int(k)).tolist() for a, k in zip(acfs, ks)])

    out = per.select(*keys, F.posexplode(pacf_udf("_acf", "_k")).alias("_pos", "pacf"))
    return out.select(*keys, (F.col("_pos") + 1).cast("int").alias("lag"), "pacf")


# MacKinnon (1994) response-surface coefficients of the Dickey-Fuller
# distribution with a constant, one variable: bounds, the switch point, and
# the polynomial coefficients below and above it.
ADF_C_TAU_MAX = 2.74
ADF_C_TAU_MIN = -18.83
ADF_C_TAU_STAR = -1.61
ADF_C_SMALLP = (2.1659, 1.4412, 0.038269)
ADF_C_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)


def mackinnon_pvalue(stat: float) -> float:
    if stat > ADF_C_TAU_MAX:
        return 1.0
    if stat < ADF_C_TAU_MIN:
        return 0.0
    coefs = ADF_C_SMALLP if stat <= ADF_C_TAU_STAR else ADF_C_LARGEP
    z = sum(c * stat ** i for i, c in enumerate(coefs))
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def _ols(y: np.ndarray, x: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    ssr = float(resid @ resid)
    n, k = x.shape
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n if ssr > 0 else 1e-300) + 1)
    return beta, ssr, -2 * llf + 2 * k, rank


def _adf_design(x: np.ndarray, lags: int, maxlag: int):
    dx = np.diff(x)
    nobs = len(dx) - maxlag
    cols = [x[maxlag:-1]]
    for i in range(1, lags + 1):
        cols.append(dx[maxlag - i:len(dx) - i])
    X = np.column_stack(cols + [np.ones(nobs)])
    return dx[maxlag:], X


def adf_test(x: np.ndarray) -> tuple[float, float, int, int]:
    """(statistic, p-value, used lag, observations) with a constant; lag by AIC up to 12*(n/100)^(1/4)."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = min(n // 2 - 2, maxlag)
    if maxlag < 0:
        raise ValueError("series too short for the test")
    best, best_lag = None, 0
    for lag in range(0, maxlag + 1):
        y, X = _adf_design(x, lag, maxlag)
        _, _, aic, _ = _ols(y, X)
        if best is None or aic < best:
            best, best_lag = aic, lag
    y, X = _adf_design(x, best_lag, best_lag)
    beta, ssr, _, rank = _ols(y, X)
    dof = len(y) - X.shape[1]
    if dof <= 0 or rank < X.shape[1]:
        raise ValueError("degenerate regression")
    cov = ssr / dof * np.linalg.inv(X.T @ X)
    stat = float(beta[0] / math.sqrt(cov[0, 0]))
    return stat, mackinnon_pvalue(stat), best_lag, len(y)


ADF_SCHEMA = "Store bigint, Dept int, n int, adf_stat double, p_value double, used_lag int, nobs int, status string"


def adf_stationarity(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: the ADF statistic, its p-value and the chosen lag; failures are isolated."""
    keys = list(spec.keys)
    y, t = spec.target, spec.time

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(t)
        row = {k: pdf[k].iloc[0] for k in keys}
        row["n"] = len(pdf)
        try:
            stat, p, lag, nobs = adf_test(pdf[y].to_numpy())
            row.update(adf_stat=stat, p_value=p, used_lag=lag, nobs=nobs, status="ok")
        except Exception as exc:
            row.update(adf_stat=None, p_value=None, used_lag=None, nobs=None,
                       status=f"failed: {type(exc).__name__}")
        return pd.DataFrame([row])

    return history.select(*keys, t, y).groupBy(*keys).applyInPandas(run, ADF_SCHEMA)
