"""panelcast: panel time-series analytics and forecasting on Spark.

The library turns a weekly sales feed (one row per store, department and week)
into a clean history, derives calendar, lag, rolling and aggregate features,
fits forecasters that run distributed over every series, backtests them on
chronological folds and publishes validated forecast tables.

Every operator is a ``DataFrame -> DataFrame`` function; jobs in
``panelcast.plans`` read a folder of tables and return result DataFrames.
"""

from panelcast.spec import PanelSpec, DEFAULT_SPEC

__all__ = ["PanelSpec", "DEFAULT_SPEC"]
