"""Inputs shared by the jobs: the resolved history and the typed side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.history import history_columns, resolve_history
from panelcast.session import new_output_dir
from panelcast.sources.tables import read_table
from panelcast.spec import DEFAULT_SPEC


def history(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """H: the resolved history of the sales feed in ``data_dir`` (latest delivery wins).

    It stays part of the caller's plan, so filters and unused columns reach the
    scan. Jobs that read it several times (folds, model fits) ask for
    ``materialize``: it is then written once as Parquet and read from there.
    """
    kept, _ = resolve_history(read_table(spark, data_dir, "weekly_sales"), DEFAULT_SPEC)
    h = history_columns(kept, DEFAULT_SPEC)
    if not materialize:
        return h
    path = new_output_dir(spark, "resolved-history")
    h.write.parquet(path)
    return spark.read.parquet(path)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_features")


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stores")
