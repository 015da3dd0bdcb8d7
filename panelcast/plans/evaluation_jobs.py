"""Jobs that backtest forecasters and summarise their errors."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.folds import Fold, distinct_dates, expanding_folds, fold_rows, folds_frame, series_positions
from panelcast.operators.metrics import clip_negative, mae as _mae, metric_report as _report, \
    metric_report_exprs, model_comparison as _compare, wmae_expr
from panelcast.operators.metrics import fold_summary as _fold_summary
from panelcast.plans import common
from panelcast.plans.backtest import (fold_statistics, seasonal_naive_backtest as _snb, seasonal_naive_fold_forecasts,
                                      seasonal_naive_scores)
from panelcast.spec import DEFAULT_SPEC as S

log = logging.getLogger("panelcast")


def seasonal_naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive forecast scored on the last three 8-week expanding folds."""
    return _snb(common.history(spark, data_dir, materialize=True), 3, 8)


def expanding_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three 8-week expanding folds over the distinct dates of the history."""
    h = common.history(spark, data_dir, materialize=True)
    return folds_frame(spark, expanding_folds(distinct_dates(h), 3, 8))


def naive_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows of the three 8-week folds: fold, keys, date, flag, actual y and forecast p."""
    h = common.history(spark, data_dir, materialize=True)
    folds = expanding_folds(distinct_dates(h), 3, 8)
    fc = seasonal_naive_fold_forecasts(h, folds)
    return fc.select("fold", *S.series_time, S.holiday, F.col("actual").alias("y"), F.col("forecast").alias("p"))


def mae_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the seasonal-naive forecasts per fold."""
    return _mae(naive_fold_predictions(spark, data_dir), "y", "p", ("fold",))


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold: WMAE, MAE and the error on holiday rows alone."""
    return _report(naive_fold_predictions(spark, data_dir), "y", "p", S.holiday, ("fold",))


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of fold WMAE and mean fold MAE of the seasonal-naive backtest."""
    return _fold_summary(seasonal_naive_backtest(spark, data_dir))


def parameter_sweep(spark: SparkSession, data_dir: str, settings=(4, 8, 13), n_folds: int = 3) -> DataFrame:
    """Seasonal-naive backtest summary per validation length; a setting whose folds
    cannot be formed is reported and skipped while the others run."""
    h = common.history(spark, data_dir, materialize=True)
    dates, folds, weeks = distinct_dates(h), [], []
    for v in settings:
        try:
            made = expanding_folds(dates, n_folds, v)
        except ValueError as exc:
            log.error("parameter sweep: validation_weeks=%s skipped: %s", v, exc)
            continue
        # Folds are numbered through all settings, so that one plan scores them together.
        weeks += [(len(folds) + f.fold, v) for f in made]
        folds += [replace(f, fold=len(folds) + f.fold) for f in made]
    if not folds:
        raise ValueError("no sweep setting could form its folds")
    setting = F.broadcast(spark.createDataFrame(weeks, "fold int, validation_weeks int"))
    return _fold_summary(seasonal_naive_scores(h, folds).join(setting, "fold"), ("validation_weeks",))


def lag_row_series_eval(history: DataFrame, holdout: int = 8, limit: int = 68, season_rows: int = 52,
                        method: str = "seasonal_naive") -> DataFrame:
    """Per series: forecast its last ``holdout`` rows by the value ``season_rows`` rows earlier,
    clipped at 0, scored by WMAE; series of at most ``limit`` rows are skipped."""
    w = Window.partitionBy(*S.keys).orderBy(S.time)
    pos = series_positions(history).withColumn("_p", clip_negative(F.lag(S.target, season_rows).over(w)))
    hold = pos.filter(F.col("_pos_from_end") <= holdout)
    per = hold.groupBy(*S.keys).agg(F.first("_n").alias("_n"),
                                    wmae_expr(S.target, "_p", S.holiday, S.holiday_weight).alias("_w"))
    ok = F.col("_n") > limit
    return per.select(*S.keys, F.lit(method).alias("method"),
                      F.when(ok, F.col("_w")).alias("wmae"),
                      F.when(ok, "ok").otherwise("skipped_too_short").alias("status"))


def series_score_summary(results: DataFrame) -> DataFrame:
    """Per method: ok, skipped and failed series and the mean WMAE of ok series."""
    st = F.col("status")
    return results.groupBy("method").agg(
        F.count_if(st == "ok").cast("bigint").alias("series_ok"),
        F.count_if(st == "skipped_too_short").cast("bigint").alias("series_skipped"),
        F.count_if(st.startswith("failed")).cast("bigint").alias("series_failed"),
        F.avg(F.when(st == "ok", F.col("wmae"))).alias("mean_wmae"))


def mean_series_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-series WMAE of the 52-rows-back forecast over series that were scored."""
    return series_score_summary(lag_row_series_eval(common.history(spark, data_dir, materialize=True), 8, 68))


def series_median_fold_results(history: DataFrame, folds: list[Fold], stats: DataFrame) -> DataFrame:
    """Backtest of the store-department median forecast, read from the statistics of the folds: fold and wmae per fold."""
    med = stats.filter("level = 'store_dept'").select("fold", *S.keys, F.col("median").alias("forecast"))
    fc = fold_rows(history, folds, "valid").select("fold", *S.series_time, S.holiday, F.col(S.target).alias("actual")) \
        .join(med, ["fold", *S.keys], "left")
    return fc.groupBy("fold").agg(*metric_report_exprs("actual", "forecast", S.holiday, S.holiday_weight))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the seasonal-naive and series-median backtests by mean fold WMAE."""
    h = common.history(spark, data_dir, materialize=True)
    folds = expanding_folds(distinct_dates(h), 3, 8)
    stats = fold_statistics(h, folds)
    naive = seasonal_naive_scores(h, folds, stats=stats).select(F.lit("seasonal_naive").alias("model"), "fold", "wmae")
    med = series_median_fold_results(h, folds, stats).select(F.lit("series_median").alias("model"), "fold", "wmae")
    return _compare(naive.unionByName(med)).select("model", "folds", "cv_wmae_mean", "rank", "is_best")


def department_backtest_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal-naive fold errors per department: where the baseline fails (returns, holiday peaks)."""
    p = naive_fold_predictions(spark, data_dir)
    return p.groupBy("fold", S.dept).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        *metric_report_exprs("y", "p", S.holiday, S.holiday_weight))
