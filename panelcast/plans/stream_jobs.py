"""Jobs that run the sales feed as a stream and return the state it keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import new_output_dir
from panelcast.streaming.feed import ChangeLog, resolved_history, run_sales_stream, weekly_means

# The feed's file in a table folder, and any later deliveries named after it.
FEED_FILES = "weekly_sales.parquet*"


def sales_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the resolved history (checkpointed state, upsert per batch)."""
    out = new_output_dir(spark, "sales_stream")
    run_sales_stream(spark, data_dir, f"{out}/checkpoint", f"{out}/history", pattern=FEED_FILES)
    return resolved_history(ChangeLog(spark, f"{out}/history", partition_by="Date"))


def weekly_mean_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep each week's cross-series mean sales current."""
    out = new_output_dir(spark, "weekly_mean_stream")
    run_sales_stream(spark, data_dir, f"{out}/checkpoint", f"{out}/history",
                     weekly_means=f"{out}/weekly_means", pattern=FEED_FILES)
    return weekly_means(ChangeLog(spark, f"{out}/weekly_means"))
