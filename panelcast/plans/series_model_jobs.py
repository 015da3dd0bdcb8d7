"""Jobs that fit per-series statistical models on every series and score their holdouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.series_models import decomposition_series_eval as _decomp, sarima_series_eval as _sarima
from panelcast.plans import common
from panelcast.plans.series_jobs import expand_holidays
from panelcast.sources.tables import read_table


def sarima_series_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA per series on all but its last 8 rows, scored on those 8 rows."""
    return _sarima(common.history(spark, data_dir), 8, 52)


def decomposition_series_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, yearly seasonality and holiday model per series, scored on its last 8 rows."""
    days = expand_holidays(read_table(spark, data_dir, "holiday_calendar"))
    return _decomp(common.history(spark, data_dir), days, 8)
