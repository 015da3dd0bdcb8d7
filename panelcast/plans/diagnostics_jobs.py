"""Jobs that run autocorrelation and stationarity diagnostics on every series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.diagnostics import adf_stationarity as _adf, autocorrelation as _acf, \
    partial_autocorrelation as _pacf
from panelcast.plans import common
from panelcast.spec import DEFAULT_SPEC as S


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ACF of every series at lags 1 to 52 with the series' own mean."""
    return _acf(common.history(spark, data_dir), 52)


def partial_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unadjusted Yule-Walker PACF of every series from its ACF."""
    return _pacf(_acf(common.history(spark, data_dir), 52), 52)


def adf_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADF statistic and p-value of every series (constant, lag order by AIC)."""
    return _adf(common.history(spark, data_dir))


def weekly_mean_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ACF and PACF of the cross-series weekly mean (lags 1-52) and of its 52-week difference (1-40)."""
    h = common.history(spark, data_dir)
    mean = h.groupBy(S.time).agg(F.avg(S.target).alias("v")).withColumn("series", F.lit("mean"))
    w = Window.partitionBy("series").orderBy(S.time)
    diff = (mean.withColumn("v", F.col("v") - F.lag("v", 52).over(w)).filter(F.col("v").isNotNull())
            .withColumn("series", F.lit("diff_52")))
    parts = []
    for frame, lags in ((mean, 52), (diff, 40)):
        acf = _acf(frame, lags, keys=["series"], value="v", time=S.time)
        pacf = _pacf(acf, lags, keys=["series"])
        parts.append(acf.join(pacf, ["series", "lag"], "left").select("series", "lag", "acf", "pacf"))
    return parts[0].unionByName(parts[1])
