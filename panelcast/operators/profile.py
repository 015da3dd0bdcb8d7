"""Profiles of panel tables: describe, null census, date spans, series lengths, top series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.quantiles import exact_quantiles
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def _unpivot_rows(row_df: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """Turn a one-row frame with ``<name>__<field>`` columns into one row per name."""
    parts = []
    for n in names:
        parts.append(row_df.select(F.lit(n).alias("column"),
                                   *[F.col(f"`{n}__{f}`").alias(f) for f in fields]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column.

    Quartiles are read from values sorted across all tasks; the rest is one aggregate.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).cast("bigint").alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    rows = _unpivot_rows(df.agg(*aggs), columns, ["count", "mean", "std", "min", "max"])
    at = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    quartiles = exact_quantiles(df, columns, tuple(at.values())).groupBy("column").agg(
        *[F.max(F.when(F.col("quantile") == q, F.col("value"))).alias(name) for name, q in at.items()])
    return rows.join(quartiles, "column", "left").select("column", "count", "mean", "std", "min", *at, "max")


def null_census(df: DataFrame) -> DataFrame:
    """Rows with a null (or NaN, for floating columns) value, per column, in one pass."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cond = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
        aggs.append(F.count_if(cond).cast("bigint").alias(f"{f.name}__missing"))
    return _unpivot_rows(df.agg(*aggs), df.columns, ["missing"])


def date_span(df: DataFrame, name: str, date: str = "Date") -> DataFrame:
    d = F.col(date)
    return df.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"),
                  F.countDistinct(d).cast("bigint").alias("dates")) \
        .select(F.lit(name).alias("table"), "first_date", "last_date", "dates")


def series_lengths(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return history.groupBy(*spec.keys).agg(F.count(F.lit(1)).cast("bigint").alias("length"))


def series_census(history: DataFrame, min_lens: list[int], spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per minimum length: series total, kept and dropped, and rows of kept series.

    The thresholds form a short literal list, so crossing them with the
    per-series lengths multiplies that table by a small constant.
    """
    lengths = series_lengths(history, spec)
    spark = history.sparkSession
    mins = F.broadcast(spark.createDataFrame([(int(m),) for m in min_lens], "min_len int"))
    return lengths.crossJoin(mins).groupBy("min_len").agg(
        F.count(F.lit(1)).cast("bigint").alias("series_total"),
        F.count_if(F.col("length") >= F.col("min_len")).cast("bigint").alias("series_kept"),
        F.count_if(F.col("length") < F.col("min_len")).cast("bigint").alias("series_dropped"),
        F.coalesce(F.sum(F.when(F.col("length") >= F.col("min_len"), F.col("length"))), F.lit(0))
        .cast("bigint").alias("rows_kept"))


def min_length_filter(df: DataFrame, min_len: int, keys: list[str]) -> DataFrame:
    """Rows of series with at least ``min_len`` rows (a count over the series window)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn("_n", n).filter(F.col("_n") >= min_len).drop("_n")


def top_series(history: DataFrame, n: int = 5, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The n series with the largest total target; ties by keys ascending.

    Aggregates per series, then a top-k (``TakeOrderedAndProject``) keeps only
    n rows per task before the final merge.
    """
    totals = history.groupBy(*spec.keys).agg(F.sum(spec.target).alias("total_sales"))
    order = [F.col("total_sales").desc(), *[F.col(k).asc() for k in spec.keys]]
    top = totals.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *spec.keys, "total_sales")


def head_tail(history: DataFrame, n: int = 5, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """First and last n rows in series-then-date order, with their positions."""
    asc = [F.col(c).asc() for c in spec.series_time]
    desc = [F.col(c).desc() for c in spec.series_time]
    cols = history.columns
    head = history.orderBy(*asc).limit(n).withColumn(
        "position", F.row_number().over(Window.orderBy(*asc)).cast("int")).withColumn("end", F.lit("head"))
    tail = history.orderBy(*desc).limit(n).withColumn(
        "position", F.row_number().over(Window.orderBy(*desc)).cast("int")).withColumn("end", F.lit("tail"))
    return head.unionByName(tail).select("end", "position", *cols)
