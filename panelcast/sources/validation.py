"""Ingest rules for the raw tables, counted before any feature work.

Each rule is one aggregate (or anti-join count) over a table as delivered, so
the whole report is a handful of scans and shuffles, never a row-by-row loop.
The report has one row per (table, rule), with 0 when nothing breaks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import submission_id

FRIDAY = 6  # dayofweek(): 1 = Sunday ... 7 = Saturday


def _count(df: DataFrame, table: str, rule: str, cond=None) -> DataFrame:
    c = F.count_if(cond) if cond is not None else F.count(F.lit(1))
    return df.agg(c.cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _repeats(df: DataFrame, table: str) -> DataFrame:
    """Rows beyond the first of each set of identical rows."""
    g = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations")) \
        .select(F.lit(table).alias("table_name"), F.lit("repeated_row").alias("rule"), "violations")


def _unknown_store(df: DataFrame, stores: DataFrame, table: str) -> DataFrame:
    known = stores.select("Store").filter(F.col("Store").isNotNull()).distinct()
    return _count(df.join(known, "Store", "left_anti"), table, "unknown_store")


def raw_input_report(t: dict[str, DataFrame]) -> DataFrame:
    ws, fr, st = t["weekly_sales"], t["forecast_requests"], t["stores"]
    sf, sub = t["store_features"], t["submission_template"]
    key = ["Store", "Dept", "Date"]
    parts = [
        _count(ws, "weekly_sales", "null_key",
               F.col("Store").isNull() | F.col("Dept").isNull() | F.col("Date").isNull()),
        _count(ws, "weekly_sales", "not_friday", F.dayofweek("Date") != FRIDAY),
        _count(ws, "weekly_sales", "missing_target",
               F.col("Weekly_Sales").isNull() | F.isnan("Weekly_Sales")),
        _repeats(ws, "weekly_sales"),
    ]
    latest = ws.groupBy(*key).agg(F.max("loaded_at").alias("_latest"))
    parts.append(_count(ws.join(latest, key, "inner"), "weekly_sales", "restated_key",
                        F.col("loaded_at") < F.col("_latest")))
    parts.append(_unknown_store(ws, st, "weekly_sales"))

    parts.append(_unknown_store(fr, st, "forecast_requests"))
    dup = fr.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
    parts.append(dup.select(F.lit("forecast_requests").alias("table_name"),
                            F.lit("duplicate_key").alias("rule"), "violations"))
    last = ws.agg(F.max("Date").alias("_last"))
    parts.append(_count(fr.crossJoin(last), "forecast_requests", "not_after_history",
                        F.col("Date") <= F.col("_last")))

    parts.append(_repeats(sf, "store_features"))
    parts.append(_unknown_store(sf, st, "store_features"))

    parts.append(_count(st, "stores", "unknown_type",
                        F.col("Type").isNull() | ~F.col("Type").isin("A", "B", "C")))

    ids = fr.select(submission_id("Store", "Dept", "Date").alias("Id")).distinct()
    parts.append(_count(sub.join(ids, "Id", "left_anti"), "submission_template", "id_without_request"))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
