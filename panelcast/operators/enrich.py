"""Attach store-week covariates and the store dimension to panel rows.

Both are left equi-joins on unique keys, so every panel row is kept exactly
once. The covariate feed repeats rows; it is reduced to one row per
(store, week) first. The store dimension and covariates grow with the number
of stores, so no broadcast is forced: adaptive execution broadcasts them only
when their measured size is under the session threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from panelcast.operators.history import nan_to_null
from panelcast.spec import COVARIATE_COLUMNS, DEFAULT_SPEC, PanelSpec


def extra_covariates(features: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    """Numeric columns of the covariate table beyond the declared ones; they become features too."""
    known = {spec.store, spec.time, spec.holiday, *COVARIATE_COLUMNS}
    return [f.name for f in features.schema.fields if f.name not in known and isinstance(f.dataType, NumericType)]


def clean_covariates(features: DataFrame, keep_flag: bool = False,
                     spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (store, date): NaN as null, exact repeats once."""
    cols = [F.col(spec.store), F.col(spec.time)]
    cols += [nan_to_null(c).alias(c) for c in COVARIATE_COLUMNS]
    cols += [nan_to_null(F.col(c).cast("double")).alias(c) for c in extra_covariates(features, spec)]
    if keep_flag:
        cols.append(F.col(spec.holiday))
    return features.select(*cols).dropDuplicates([spec.store, spec.time] + ([spec.holiday] if keep_flag else []))


def enrich(panel: DataFrame, features: DataFrame, stores: DataFrame, strict: bool = False,
           spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Panel rows with the covariates (the nine declared ones and any further numeric column), then Type and Size of their store.

    ``strict`` also requires the holiday flags of panel and covariate rows to
    agree; a disagreeing row keeps its store columns but gets no covariates.
    """
    cov = clean_covariates(features, keep_flag=strict, spec=spec)
    on = [spec.store, spec.time] + ([spec.holiday] if strict else [])
    dim = stores.select(spec.store, "Type", "Size")
    return panel.join(cov, on, "left").join(dim, spec.store, "left")


def enriched_columns(spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    return [*spec.series_time, spec.target, spec.holiday, *COVARIATE_COLUMNS, "Type", "Size"]
