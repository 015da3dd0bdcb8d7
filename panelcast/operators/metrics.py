"""Forecast error metrics as grouped aggregates.

WMAE weighs holiday weeks by the spec's holiday weight (5 by default):
``sum(w * |y - p|) / sum(w)``. Two null rules are offered: ``strict`` (any
missing actual or forecast makes the group's result missing) and ``skip``
(a missing error adds nothing while its weight still counts). Flags given as
0/1 integers mean the same as booleans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def holiday_flag(c: Column | str) -> Column:
    """A boolean holiday flag from a boolean or 0/1 column."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("boolean")


def holiday_weight(flag: Column | str, weight: float = 5.0) -> Column:
    """``weight`` on holiday rows, 1.0 otherwise."""
    return F.when(holiday_flag(flag), F.lit(float(weight))).otherwise(F.lit(1.0))


def clip_negative(c: Column | str) -> Column:
    """0.0 where negative; missing stays missing (unlike ``greatest``)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def wmae_expr(y: str, p: str, flag: str, weight: float = 5.0, nulls: str = "strict") -> Column:
    w = holiday_weight(flag, weight)
    err = F.abs(F.col(y) - F.col(p))
    num = F.sum(F.coalesce(w * err, F.lit(0.0)))
    value = F.try_divide(num, F.sum(w))
    if nulls == "skip":
        return value
    missing = F.count_if(F.col(y).isNull() | F.col(p).isNull())
    return F.when(missing > 0, F.lit(None).cast("double")).otherwise(value)


def wmae(df: DataFrame, y: str, p: str, flag: str, by: tuple[str, ...] = (),
         weight: float = 5.0, nulls: str = "strict") -> DataFrame:
    """WMAE per group: by..., rows, wmae."""
    g = df.groupBy(*by) if by else df.groupBy()
    return g.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                 wmae_expr(y, p, flag, weight, nulls).alias("wmae"))


def mae(df: DataFrame, y: str, p: str, by: tuple[str, ...] = ()) -> DataFrame:
    g = df.groupBy(*by) if by else df.groupBy()
    return g.agg(F.avg(F.abs(F.col(y) - F.col(p))).alias("mae"))


def metric_report_exprs(y: str, p: str, flag: str, weight: float = 5.0) -> list[Column]:
    err = F.abs(F.col(y) - F.col(p))
    return [
        wmae_expr(y, p, flag, weight, "strict").alias("wmae"),
        F.avg(err).alias("mae"),
        F.avg(F.when(holiday_flag(flag), err)).alias("holiday_wmae_part"),
    ]


def metric_report(df: DataFrame, y: str, p: str, flag: str, by: tuple[str, ...] = (),
                  weight: float = 5.0) -> DataFrame:
    """by..., wmae, mae and holiday_wmae_part (plain MAE on holiday rows; null if none)."""
    g = df.groupBy(*by) if by else df.groupBy()
    return g.agg(*metric_report_exprs(y, p, flag, weight))


def fold_summary(folds: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Folds weigh equally: count, mean and population std of wmae, mean of mae."""
    g = folds.groupBy(*by) if by else folds.groupBy()
    return g.agg(
        F.count(F.lit(1)).cast("bigint").alias("folds"),
        F.avg("wmae").alias("cv_wmae_mean"),
        F.stddev_pop("wmae").alias("cv_wmae_std"),
        F.avg("mae").alias("cv_mae_mean"))


def prediction_summary_exprs(column: str) -> list[Column]:
    """rows_predicted (nulls included) and min, max, mean of the non-null forecasts, as aggregates."""
    c = F.col(column)
    return [F.count(F.lit(1)).cast("bigint").alias("rows_predicted"), F.min(c).alias("prediction_min"),
            F.max(c).alias("prediction_max"), F.avg(c).alias("prediction_mean")]


def prediction_summary(forecasts: DataFrame, column: str) -> DataFrame:
    """The aggregates of :func:`prediction_summary_exprs` over a forecast table, in one row."""
    return forecasts.agg(*prediction_summary_exprs(column))


def model_comparison(results: DataFrame) -> DataFrame:
    """Rank models (columns model, fold, wmae) by mean fold WMAE; rank 1 is best.

    A model with a missing WMAE on any fold gets a null mean and no rank.
    The per-model table is one row per model, so ranking it is cheap.
    """
    per_model = results.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.when(F.count_if(F.col("wmae").isNull()) > 0, F.lit(None).cast("double"))
        .otherwise(F.avg("wmae")).alias("cv_wmae_mean"))
    ranked = per_model.withColumn(
        "rank",
        F.when(F.col("cv_wmae_mean").isNotNull(),
               F.rank().over(_rank_window())).cast("int"))
    return ranked.withColumn("is_best", F.coalesce(F.col("rank") == 1, F.lit(False)))


def _rank_window():
    return Window.orderBy(F.col("cv_wmae_mean").asc_nulls_last())
