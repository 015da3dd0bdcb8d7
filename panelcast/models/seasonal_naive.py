"""Same-week-last-year forecaster with hierarchical median fallbacks.

A request gets the value of its series exactly 364 days (52 weeks) earlier;
without one, the series median, then the department median, the store median
and the global median of the fitted history. Negative values are clipped to
zero. It is not recursive: forecasts are never fed back as history.

The lag is an equi-join on (keys, time shifted by 364 days), so requests and
history shuffle once on the series keys; the medians come from one
grouping-sets aggregation.
"""

from __future__ import annotations

import time as _time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.persist import read_metadata, write_metadata
from panelcast.operators.metrics import clip_negative
from panelcast.operators.stats import attach_levels, hierarchical_stats
from panelcast.session import cut_lineage
from panelcast.spec import DEFAULT_SPEC, PanelSpec

SEASON_DAYS = 364

_FALLBACK = {
    "_m_sd": ("store_dept", "median"),
    "_m_d": ("dept", "median"),
    "_m_s": ("store", "median"),
    "_m_g": ("global", "median"),
}


def seasonal_naive(history: DataFrame, requests: DataFrame, stats: DataFrame | None = None,
                   spec: PanelSpec = DEFAULT_SPEC, by: tuple[str, ...] = (),
                   season_days: int = SEASON_DAYS, clip: bool = True,
                   output: str | None = None) -> DataFrame:
    """Forecast every request row; adds the forecast column and ``source``.

    ``by`` names columns present in both inputs (a fold number) that keep
    independent fits apart in one plan. ``output`` names the forecast column
    (the spec's target by default).
    """
    output = output or spec.target
    if stats is None:
        # Four fallback levels read the statistics: materialise them once.
        stats = cut_lineage(hierarchical_stats(history, spec, by=by))
    lagged = history.select(
        *by, *spec.keys, F.date_add(F.col(spec.time), season_days).alias(spec.time),
        F.col(spec.target).alias("_lag"))
    out = requests.join(lagged, [*by, *spec.keys, spec.time], "left")
    out = attach_levels(out, stats, _FALLBACK, spec, by)
    value = F.coalesce("_lag", "_m_sd", "_m_d", "_m_s", "_m_g")
    source = (F.when(F.col("_lag").isNotNull(), "lag_52").when(F.col("_m_sd").isNotNull(), "store_dept")
              .when(F.col("_m_d").isNotNull(), "dept").when(F.col("_m_s").isNotNull(), "store")
              .otherwise("global"))
    value = clip_negative(value) if clip else value
    return (out.withColumn(output, value).withColumn("source", source)
            .drop("_lag", *_FALLBACK))


class SeasonalNaiveForecaster:
    """Fit keeps the history and its hierarchical statistics; predict is ``seasonal_naive``."""

    name = "seasonal_naive"

    def __init__(self, spec: PanelSpec = DEFAULT_SPEC, season_days: int = SEASON_DAYS, clip: bool = True):
        self.spec = spec
        self.season_days = season_days
        self.clip = clip
        self.history_: DataFrame | None = None
        self.stats_: DataFrame | None = None
        self.side_tables_: dict[str, DataFrame] = {}
        self.fitted_at_: str | None = None

    def fit(self, history: DataFrame, covariates: DataFrame | None = None,
            stores: DataFrame | None = None) -> "SeasonalNaiveForecaster":
        """Keep the history and its statistics; covariate and store tables are kept
        with the model so a saved copy carries every table it was fitted with."""
        s = self.spec
        self.history_ = history.select(*s.series_time, s.target)
        self.side_tables_ = {n: t for n, t in (("covariates", covariates), ("stores", stores)) if t is not None}
        self.stats_ = cut_lineage(hierarchical_stats(self.history_, s))
        self.fitted_at_ = _time.strftime("%Y-%m-%dT%H:%M:%SZ", _time.gmtime())
        return self

    def _check(self):
        if self.history_ is None:
            raise RuntimeError("the forecaster is not fitted")

    def predict(self, requests: DataFrame) -> DataFrame:
        self._check()
        return seasonal_naive(self.history_, requests, self.stats_, self.spec,
                              season_days=self.season_days, clip=self.clip)

    def params(self) -> dict:
        return {"season_days": self.season_days, "clip": self.clip}

    def save(self, path: str) -> str:
        """Write state tables and metadata below ``path`` (a new folder)."""
        self._check()
        spark = self.history_.sparkSession
        self.history_.write.mode("errorifexists").parquet(f"{path}/history")
        self.stats_.write.mode("errorifexists").parquet(f"{path}/stats")
        for name, table in self.side_tables_.items():
            table.write.mode("errorifexists").parquet(f"{path}/side/{name}")
        meta = {"model": self.name, "fitted_at": self.fitted_at_, "params": self.params(),
                "side_tables": sorted(self.side_tables_),
                "spec": {"keys": list(self.spec.keys), "time": self.spec.time,
                         "target": self.spec.target, "holiday": self.spec.holiday}}
        write_metadata(spark, f"{path}/metadata", meta)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SeasonalNaiveForecaster":
        meta = read_metadata(spark, f"{path}/metadata")
        spec = PanelSpec(keys=tuple(meta["spec"]["keys"]), time=meta["spec"]["time"],
                         target=meta["spec"]["target"], holiday=meta["spec"]["holiday"])
        obj = cls(spec, **meta["params"])
        obj.history_ = spark.read.parquet(f"{path}/history")
        obj.stats_ = spark.read.parquet(f"{path}/stats")
        obj.side_tables_ = {n: spark.read.parquet(f"{path}/side/{n}") for n in meta.get("side_tables", [])}
        obj.fitted_at_ = meta["fitted_at"]
        return obj

