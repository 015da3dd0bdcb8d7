"""Publishing forecasts as the submission table and checking it against the template."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import submission_id
from panelcast.sources.tables import write_table
from panelcast.spec import DEFAULT_SPEC, PanelSpec


def publish_submission(template: DataFrame, forecasts: DataFrame, column: str,
                       spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per template Id with the forecast of that id (null if none).

    Forecasts are matched to the template by id, never by position; the
    template's own values are ignored and ids outside it are not output.
    """
    fc = forecasts.select(submission_id(spec.store, spec.dept, spec.time).alias("Id"),
                          F.col(column).cast("double").alias(spec.target))
    return template.select("Id").join(fc, "Id", "left")


def complete_submission(template: DataFrame, forecasts: DataFrame, fallback: DataFrame, name: str = "window",
                        spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per template Id: the forecast and the source ``name``, or value and source of ``fallback`` where there is none."""
    keys = list(spec.series_time)
    made = forecasts.select(*keys, F.col(spec.target).alias("made"))
    both = fallback.join(made, keys, "left").select(
        submission_id(spec.store, spec.dept, spec.time).alias("Id"), F.coalesce("made", spec.target).alias(spec.target),
        F.when(F.col("made").isNotNull(), name).otherwise(F.col("source")).alias("source"))
    return template.select("Id").join(both, "Id", "left")


def write_if_valid(template: DataFrame, submission: DataFrame, path: str, spec: PanelSpec = DEFAULT_SPEC) -> bool:
    """Write Id and value below ``path`` if rows, ids and values are complete; the report of the check is written either way."""
    report = validate_submission(template, submission, spec).collect()
    write_table(template.sparkSession.createDataFrame(report), f"{path}/report")
    if report[0]["valid"]:
        write_table(submission.select("Id", spec.target), f"{path}/submission")
    return report[0]["valid"]


def validate_submission(template: DataFrame, submission: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One report row: row counts, missing and extra ids, null forecasts and ``valid``."""
    t_ids = template.select("Id").distinct()
    s_ids = submission.select("Id").distinct()
    counts = template.agg(F.count(F.lit(1)).cast("bigint").alias("template_rows")).crossJoin(
        submission.agg(F.count(F.lit(1)).cast("bigint").alias("submission_rows"),
                       F.count_if(F.col(spec.target).isNull()).cast("bigint").alias("null_forecasts")))
    missing = t_ids.join(s_ids, "Id", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("missing_ids"))
    extra = s_ids.join(t_ids, "Id", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("extra_ids"))
    report = counts.crossJoin(missing).crossJoin(extra)
    valid = ((F.col("template_rows") == F.col("submission_rows")) & (F.col("missing_ids") == 0)
             & (F.col("extra_ids") == 0) & (F.col("null_forecasts") == 0))
    return report.select("template_rows", "submission_rows", "missing_ids", "extra_ids", "null_forecasts",
                         valid.alias("valid"))
