"""Jobs that select, reshape, profile and summarise the history's series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import series_id, split_submission_id
from panelcast.models.seasonal_naive import seasonal_naive
from panelcast.operators.features import light_features
from panelcast.operators.folds import date_range_split as _split, distinct_dates, expanding_folds, \
    series_holdout_split
from panelcast.operators.metrics import clip_negative, holiday_weight, prediction_summary
from panelcast.operators.profile import (date_span as _span, describe_columns, head_tail, min_length_filter,
                                         null_census as _nulls, series_census as _census, top_series as _top)
from panelcast.operators.stats import approx_quartiles
from panelcast.plans import common
from panelcast.sources.tables import read_table
from panelcast.spec import DEFAULT_SPEC

S = DEFAULT_SPEC
KEY = list(S.series_time)


def filter_series(history: DataFrame, stores=None, depts=None, pairs=None) -> DataFrame:
    """Rows meeting every given selection: Store in stores, Dept in depts, (Store, Dept) in pairs.

    A pair list becomes a left-semi join against a small key table.
    """
    out = history
    if stores is not None:
        out = out.filter(F.col(S.store).isin(list(stores))) if stores else out.limit(0)
    if depts is not None:
        out = out.filter(F.col(S.dept).isin(list(depts))) if depts else out.limit(0)
    if pairs is not None:
        if not pairs:
            return out.limit(0)
        spark = history.sparkSession
        keys = spark.createDataFrame([(int(s), int(d)) for s, d in pairs], "Store bigint, Dept int")
        out = out.join(keys, [S.store, S.dept], "left_semi")
    return out


def series_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the three smallest stores, for department 92 and every code below 20."""
    h = common.history(spark, data_dir)
    stores = [r[0] for r in h.select(S.store).distinct().orderBy(S.store).limit(3).collect()]
    depts = [92, *range(1, 20)]
    return filter_series(h, stores=stores, depts=depts)


def date_range_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation rows of the last 8-week fold; validation rows lose their target."""
    h = common.history(spark, data_dir)
    f = expanding_folds(distinct_dates(h), 3, 8)[-1]
    return _split(h, f.train_start, f.train_end, f.valid_start, f.valid_end)


def series_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text series id ``Store_Dept`` for each history row."""
    h = common.history(spark, data_dir)
    return h.select(*KEY, series_id(S.store, S.dept).alias("unique_id"))


def series_id_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store, department and date parsed back from each submission id."""
    t = read_table(spark, data_dir, "submission_template")
    store, dept, date = split_submission_id("Id")
    return t.select("Id", store.alias("Store"), dept.alias("Dept"), date.alias("Date"))


def to_long_format(df: DataFrame, extra=("IsHoliday",)) -> DataFrame:
    return df.select(series_id(S.store, S.dept).alias("unique_id"), F.col(S.time).alias("ds"),
                     F.col(S.target).alias("y"), *extra)


def _long(spark, data_dir):
    return to_long_format(common.history(spark, data_dir))


def long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history as unique_id, ds, y and holiday flag; feature tables keep the same rows."""
    return _long(spark, data_dir)


def min_length_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-format rows of series with at least 91 history rows."""
    return min_length_filter(_long(spark, data_dir), 91, ["unique_id"])


def series_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series kept and dropped, and rows kept, for minimum lengths 52 and 91."""
    return _census(common.history(spark, data_dir), [52, 91])


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five series with the largest total sales."""
    return _top(common.history(spark, data_dir), 5)


def panel_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last five history rows in series-then-date order."""
    return head_tail(common.history(spark, data_dir), 5)


def seasonal_naive_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    h = common.history(spark, data_dir)
    req = common.requests(spark, data_dir)
    return seasonal_naive(h, req)


def history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows followed by seasonal-naive forecast rows, as one table."""
    h = common.history(spark, data_dir).select(F.lit("history").alias("source"), *KEY, S.target)
    fc = seasonal_naive_requests(spark, data_dir).select(F.lit("forecast").alias("source"), *KEY, S.target)
    return h.unionByName(fc)


def weekly_mean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly sales across series for each history date."""
    return common.history(spark, data_dir).groupBy(S.time).agg(
        F.count(F.lit(1)).cast("bigint").alias("series"), F.avg(S.target).alias("mean_sales"))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly sales in holiday weeks and in other weeks."""
    return common.history(spark, data_dir).groupBy(S.holiday).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg(S.target).alias("mean_sales"))


def clip_negative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-week-last-year value per request, raw and clipped at zero (missing stays missing)."""
    h = common.history(spark, data_dir)
    lagged = h.select(*S.keys, F.date_add(S.time, 364).alias(S.time), F.col(S.target).alias("raw"))
    req = common.requests(spark, data_dir).select(*KEY)
    out = req.join(lagged, KEY, "left")
    return out.select(*KEY, "raw", clip_negative("raw").alias("clipped"))


def holiday_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and scoring weight of each history row: 5 in holiday weeks, else 1."""
    h = common.history(spark, data_dir)
    return h.select(*KEY, holiday_weight(S.holiday, S.holiday_weight).alias("weight"))


def prediction_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows predicted and min, max and mean of the seasonal-naive request forecasts."""
    return prediction_summary(seasonal_naive_requests(spark, data_dir), S.target)


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive forecast of every request row with the source of its value."""
    return seasonal_naive_requests(spark, data_dir).select(*KEY, S.target, "source")


def series_holdout_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """fit, holdout (last 8 rows) or skipped (68 rows or fewer) for each history row."""
    return series_holdout_split(common.history(spark, data_dir), 8, 68).select(*KEY, "part")


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of Store, Dept and Weekly_Sales."""
    return describe_columns(common.history(spark, data_dir), [S.store, S.dept, S.target])


def null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (null or NaN) values per column of the covariate table as delivered."""
    return _nulls(read_table(spark, data_dir, "store_features"))


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date and distinct dates of each dated table."""
    parts = [_span(read_table(spark, data_dir, t), t)
             for t in ("weekly_sales", "forecast_requests", "store_features")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of weekly sales per department within a 0.1% rank error."""
    return approx_quartiles(common.history(spark, data_dir), S.dept, relative_error=0.001)


def holiday_day_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per holiday and affected day of the holiday calendar."""
    cal = read_table(spark, data_dir, "holiday_calendar")
    return expand_holidays(cal)


def expand_holidays(cal: DataFrame) -> DataFrame:
    off = F.explode(F.sequence(F.col("lower_window"), F.col("upper_window"))).alias("offset")
    return cal.select("holiday", "ds", off).select(
        "holiday", "ds", F.col("offset").cast("int").alias("offset"),
        F.date_add(F.col("ds"), F.col("offset")).alias("day"))
