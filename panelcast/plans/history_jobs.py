"""Jobs that load, validate and resolve the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.history import (current_rows, history_columns, history_gaps as _gaps, latest_versions,
                                          merge_deliveries, resolve_history)
from panelcast.session import new_output_dir
from panelcast.sources.tables import load_tables, read_csv_table, read_sales_text, read_table, table_census, write_table
from panelcast.sources.validation import raw_input_report
from panelcast.spec import DEFAULT_SPEC


def load_table_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six raw tables with their schemas and report rows and columns of each."""
    return table_census(spark, load_tables(spark, data_dir))


def sales_history_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the feed, write the history and the quarantine, and return the written history."""
    return write_resolved(read_table(spark, data_dir, "weekly_sales"))


def sales_text_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Load a feed delivered as text, resolve it and write it as :func:`sales_history_resolved` does."""
    return write_resolved(read_sales_text(spark, path))


def write_resolved(feed: DataFrame) -> DataFrame:
    spark = feed.sparkSession
    kept, quarantine = resolve_history(feed)
    out = new_output_dir(spark, "sales_history")
    write_table(kept, f"{out}/history")
    write_table(quarantine, f"{out}/quarantine")
    return history_columns(spark.read.parquet(f"{out}/history"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of weeks missing inside a series, with the weeks that came without a usable value."""
    return _gaps(read_table(spark, data_dir, "weekly_sales"))


def sales_upsert_merge(spark: SparkSession, data_dir: str,
                       split_at: dt.datetime = dt.datetime(2021, 6, 1)) -> DataFrame:
    """Store the history of deliveries before ``split_at``, then upsert the later ones into it."""
    raw = read_table(spark, data_dir, "weekly_sales")
    split = F.lit(split_at.isoformat(sep=" ")).cast("timestamp_ntz")
    before, batch = raw.filter(F.col("loaded_at") < split), raw.filter(F.col("loaded_at") >= split)
    out = new_output_dir(spark, "sales_upsert")
    write_table(latest_versions(before), f"{out}/stored")
    merged = merge_deliveries(spark.read.parquet(f"{out}/stored"), batch)
    write_table(merged, f"{out}/merged")
    return current_rows(spark.read.parquet(f"{out}/merged")).select(
        *DEFAULT_SPEC.series_time, DEFAULT_SPEC.target, DEFAULT_SPEC.holiday, "action")


def raw_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows breaking each ingest rule and write the report."""
    report = raw_input_report(load_tables(spark, data_dir, (
        "weekly_sales", "forecast_requests", "submission_template", "store_features", "stores")))
    out = new_output_dir(spark, "raw_input_validation")
    write_table(report.coalesce(1), out)
    return spark.read.parquet(out)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw tables as headed CSV and read them back with their declared schemas.

    Returns the census of the tables as read back, which must equal the
    census of the Parquet originals.
    """
    frames = load_tables(spark, data_dir)
    out = new_output_dir(spark, "csv_tables")
    for name, df in frames.items():
        write_table(df, f"{out}/{name}", fmt="csv")
    return table_census(spark, {name: read_csv_table(spark, f"{out}/{name}", name) for name in frames})
