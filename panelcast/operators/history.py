"""Resolve the raw sales feed into a clean history and merge later deliveries.

The feed repeats rows, re-sends restated weeks with a later ``loaded_at`` and
delivers some rows late. The resolved history keeps, per (keys, time), the
version with the latest ``loaded_at``; keys whose latest value is missing are
set aside in a quarantine table instead of being kept or guessed.

Both steps are hash aggregations on the full key (store, department, week),
so map-side partial aggregation collapses repeats before the shuffle and no
single key can hold more than its own few versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.spec import DEFAULT_SPEC, PanelSpec

LOADED_AT = "loaded_at"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def latest_versions(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                    loaded_at: str = LOADED_AT) -> DataFrame:
    """One row per (keys, time): the values of the row with the latest load time.

    NaN targets count as null. The result keeps ``loaded_at`` and may hold a
    null target (a withdrawn or missing value).
    """
    latest = lambda c: F.max_by(c, F.col(loaded_at))
    return raw.groupBy(*spec.series_time).agg(
        F.max(loaded_at).alias(loaded_at),
        latest(nan_to_null(spec.target)).alias(spec.target),
        latest(F.col(spec.holiday)).alias(spec.holiday))


def resolve_history(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                    loaded_at: str = LOADED_AT) -> tuple[DataFrame, DataFrame]:
    """Split the latest version of each key into (history, quarantine).

    history: keys, time, target, holiday flag and ``loaded_at`` of kept keys.
    quarantine: keys whose latest target is missing, with reason ``missing_target``.
    """
    latest = latest_versions(raw, spec, loaded_at)
    history = latest.filter(F.col(spec.target).isNotNull()).select(
        *spec.series_time, spec.target, spec.holiday, loaded_at)
    quarantine = latest.filter(F.col(spec.target).isNull()).select(
        *spec.series_time, loaded_at, F.lit("missing_target").alias("reason"))
    return history, quarantine


def history_columns(history: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The public columns of a resolved history."""
    return history.select(*spec.series_time, spec.target, spec.holiday)


def merge_deliveries(stored: DataFrame, batch: DataFrame, spec: PanelSpec = DEFAULT_SPEC,
                     loaded_at: str = LOADED_AT) -> DataFrame:
    """Upsert a batch of raw deliveries into a stored history.

    ``stored`` holds keys, time, target, flag and ``loaded_at``; ``batch`` is
    raw feed rows. Per key the later ``loaded_at`` wins (a batch row wins
    ties). A winning missing target withdraws the key: its row stays, without a
    target, so that an older batch replayed later does not bring it back;
    :func:`current_rows` leaves such rows out. The result carries ``action``: kept
    (no batch row for the key), updated (the key had a value) or inserted.
    """
    keys = list(spec.series_time)
    incoming = latest_versions(batch, spec, loaded_at)
    s_cols = [F.col(f"s.{c}").alias(f"s_{c}") for c in (spec.target, spec.holiday, loaded_at)]
    b_cols = [F.col(f"b.{c}").alias(f"b_{c}") for c in (spec.target, spec.holiday, loaded_at)]
    s = stored.select(*keys, spec.target, spec.holiday, loaded_at, F.lit(True).alias("_in_s")).alias("s")
    b = incoming.select(*keys, spec.target, spec.holiday, loaded_at, F.lit(True).alias("_in_b")).alias("b")
    joined = s.join(b, keys, "full_outer").select(
        *keys, *s_cols, *b_cols,
        F.coalesce(F.col("s._in_s"), F.lit(False)).alias("_in_s"),
        F.coalesce(F.col("b._in_b"), F.lit(False)).alias("_in_b"))
    batch_wins = F.col("_in_b") & (~F.col("_in_s") | (F.col(f"b_{loaded_at}") >= F.col(f"s_{loaded_at}")))
    out = joined.select(
        *keys,
        *[F.when(batch_wins, F.col(f"b_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
          for c in (spec.target, spec.holiday, loaded_at)],
        F.when(~F.col("_in_b"), "kept").when(F.col(f"s_{spec.target}").isNotNull(), "updated")
        .otherwise("inserted").alias("action"),
    )
    return out


def current_rows(stored: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The rows of a stored history that have not been withdrawn."""
    return stored.filter(F.col(spec.target).isNotNull())


def history_gaps(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC, loaded_at: str = LOADED_AT) -> DataFrame:
    """Runs of missing periods inside each series: keys, gap_start, gap_end, weeks and unusable_weeks.

    A period counts as unusable if it was delivered but its latest value is missing; the
    others were never delivered. Unusable deliveries are counted on the way through a series in
    time order, so that two usable neighbours tell the gap between them and what was delivered in it.
    """
    latest = latest_versions(raw, spec, loaded_at).select(*spec.series_time, F.col(spec.target).isNotNull().alias("usable"))
    in_order = Window.partitionBy(*spec.keys).orderBy(spec.time)
    step = spec.step_days
    # The usable rows stay in order, so both steps share one sort and no series is grouped again.
    neighbours = (latest.withColumn("unusable", F.count_if(~F.col("usable")).over(in_order)).filter("usable")
                  .withColumns({"after": F.lead(spec.time).over(in_order), "unusable_after": F.lead("unusable").over(in_order)}))
    return (neighbours.withColumn("weeks", (F.datediff("after", spec.time) / step - 1).cast("int")).filter("weeks > 0")
            .select(*spec.keys, F.date_add(spec.time, step).alias("gap_start"), F.date_sub("after", step).alias("gap_end"), "weeks",
                    (F.col("unusable_after") - F.col("unusable")).cast("int").alias("unusable_weeks")))
