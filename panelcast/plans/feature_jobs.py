"""Jobs that derive feature tables from the resolved history and the side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import (CALENDAR_PARTS, HOLIDAY_WINDOWS, add_calendar_parts, add_cyclical,
                                          add_holiday_windows)
from panelcast.functions.columns import store_type_ordinal
from panelcast.operators.enrich import enrich, enriched_columns
from panelcast.operators.features import base_features, light_features, training_matrix
from panelcast.operators.impute import (fit_medians, global_median_fill, markdown_flags_zero_fill,
                                        numeric_columns, store_median_fill, zero_fill)
from panelcast.operators.lags import add_calendar_lags, add_rolling, add_row_lags, seasonal_difference, \
    tail_statistics
from panelcast.operators.stats import aggregate_lookup, hierarchical_stats
from panelcast.plans import common
from panelcast.session import cut_lineage, new_output_dir, stored
from panelcast.sources.tables import write_table
from panelcast.spec import DEFAULT_SPEC, MARKDOWN_COLUMNS, STORE_MEDIAN_COLUMNS

S = DEFAULT_SPEC
KEY = list(S.series_time)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer calendar parts of each history date and the 0/1 holiday flag."""
    h = add_calendar_parts(common.history(spark, data_dir))
    return h.select(*KEY, *CALENDAR_PARTS, S.holiday)


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of the ISO week (52-week cycle) and month (12-month cycle)."""
    h = add_cyclical(common.history(spark, data_dir))
    d = F.col(S.time)
    return h.select(*KEY, F.weekofyear(d).alias("week"), F.month(d).alias("month"),
                    "week_sin", "week_cos", "month_sin", "month_cos")


def holiday_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 retail holiday-window flags by ISO week of each history row."""
    h = add_holiday_windows(common.history(spark, data_dir))
    return h.select(*KEY, F.weekofyear(S.time).alias("week"), *HOLIDAY_WINDOWS)


def _enriched(spark, data_dir, strict=False):
    return enrich(common.history(spark, data_dir), common.covariates(spark, data_dir),
                  common.stores(spark, data_dir), strict=strict).select(*enriched_columns())


def covariate_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row with its store-week covariates and its store's type and size."""
    return _enriched(spark, data_dir)


def strict_covariate_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """As covariate enrichment, but covariates attach only where the holiday flags agree."""
    return _enriched(spark, data_dir, strict=True)


def markdown_flags_zero_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-markdown flags and zero-filled markdowns of the enriched history."""
    e = markdown_flags_zero_fill(_enriched(spark, data_dir))
    return e.select(*KEY, *MARKDOWN_COLUMNS, *[f"{c}_missing" for c in MARKDOWN_COLUMNS])


def store_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, fuel price, CPI, unemployment and size filled by store, then overall, medians."""
    e = store_median_fill(_enriched(spark, data_dir))
    return e.select(*KEY, *STORE_MEDIAN_COLUMNS)


def store_type_ordinal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's format code and its ordinal (A, B, C to 0, 1, 2; else -1)."""
    return common.stores(spark, data_dir).select("Store", "Type", store_type_ordinal("Type").alias("TypeOrdinal"))


def global_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero markdowns and overall-median CPI and unemployment on the enriched history."""
    e = global_median_fill(zero_fill(_enriched(spark, data_dir)), ("CPI", "Unemployment"))
    return e.select(*KEY, *MARKDOWN_COLUMNS, "CPI", "Unemployment")


def base_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base feature table of the history."""
    return base_features(common.history(spark, data_dir), common.covariates(spark, data_dir),
                         common.stores(spark, data_dir))


def light_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The light feature table of the history."""
    return light_features(common.history(spark, data_dir), common.covariates(spark, data_dir),
                          common.stores(spark, data_dir))


def processed_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light feature tables of history and requests, each written as its own table."""
    cov, st = common.covariates(spark, data_dir), common.stores(spark, data_dir)
    train = light_features(common.history(spark, data_dir), cov, st)
    req = common.requests(spark, data_dir).withColumn(S.target, F.lit(None).cast("double")) \
        .select(*KEY, S.target, S.holiday)
    test = light_features(req, cov, st)
    out = new_output_dir(spark, "processed_tables")
    write_table(train, f"{out}/train")
    write_table(test, f"{out}/test")
    return (spark.read.parquet(f"{out}/train").select(F.lit("train").alias("split"), "*")
            .unionByName(spark.read.parquet(f"{out}/test").select(F.lit("test").alias("split"), "*")))


def row_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target of the k-th earlier row of the series, k in 1, 2, 3, 4, 8, 13, 26, 52."""
    h = add_row_lags(common.history(spark, data_dir))
    return h.select(*KEY, *[f"lag_{k}" for k in S.lags])


def calendar_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target exactly k weeks earlier in the series, null when that week is absent."""
    h = add_calendar_lags(common.history(spark, data_dir))
    return h.select(*KEY, *[f"lag_{k}" for k in S.lags])


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the previous n rows of the series (row itself excluded), n in 4, 8, 13, 26."""
    h = add_rolling(common.history(spark, data_dir), stats=("mean",))
    return h.select(*KEY, *[f"rolling_mean_{n}" for n in S.windows])


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample std of the previous n rows of the series (row itself excluded)."""
    h = add_rolling(common.history(spark, data_dir), stats=("std",))
    return h.select(*KEY, *[f"rolling_std_{n}" for n in S.windows])


def tail_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request row, mean and sample std of its series' last n history values."""
    tails = tail_statistics(common.history(spark, data_dir))
    req = common.requests(spark, data_dir).select(*KEY)
    cols = [f"rolling_{s}_{n}" for n in S.windows for s in ("mean", "std")]
    return req.join(tails, list(S.keys), "left").select(*KEY, *cols)


def seasonal_difference_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target minus the target 52 rows earlier in the series."""
    return seasonal_difference(common.history(spark, data_dir), 52)


def hierarchical_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median of weekly sales by series, store, department and overall."""
    return hierarchical_stats(common.history(spark, data_dir))


def approx_hierarchical_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """As hierarchical statistics, with medians within a 0.1% rank error (bounded memory)."""
    return hierarchical_stats(common.history(spark, data_dir), median="approx", relative_error=0.001)


def aggregate_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series, store, department and global means and medians for each request row."""
    stats = cut_lineage(hierarchical_stats(common.history(spark, data_dir)))
    req = common.requests(spark, data_dir).select(*KEY)
    out = aggregate_lookup(req, stats)
    return out.select(*KEY, "store_dept_mean", "store_dept_median", "store_mean", "store_median",
                      "dept_mean", "dept_median", "global_mean", "global_median")


def training_matrix_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    h = common.history(spark, data_dir, materialize=True)
    stats = stored(hierarchical_stats(h), "series-statistics")
    return training_matrix(h, common.covariates(spark, data_dir), common.stores(spark, data_dir), stats)


def fitted_median_imputer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill value of each numeric feature of the training matrix: its exact median, else 0."""
    m = training_matrix_unfilled(spark, data_dir)
    cols = numeric_columns(m, exclude=(*S.keys, S.target))
    fills = fit_medians(m, cols)
    out = new_output_dir(spark, "fill_values")
    write_table(fills.coalesce(1), out)
    return spark.read.parquet(out)
