"""Window arrays and approximate quantiles checked against plain Python on the small tables."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from panelcast.plans import feature_jobs, series_jobs


def _history(data_dir):
    rows = duckdb.connect().execute(f"""
        SELECT Store, Dept, Date, Weekly_Sales FROM (
          SELECT *, row_number() OVER (PARTITION BY Store, Dept, Date ORDER BY loaded_at DESC) rn
          FROM read_parquet('{data_dir}/weekly_sales.parquet')) WHERE rn = 1""").fetchall()
    series = {}
    for s, d, day, v in rows:
        if v is not None and v == v:
            series.setdefault((s, d), []).append((day, v))
    return {k: sorted(v) for k, v in series.items()}


def _rank_ok(values, q, x):
    vals = sorted(values)
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(vals) if v == x]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_medians_within_rank_error(spark, sf_small):
    series = _history(sf_small)
    rows = feature_jobs.approx_hierarchical_medians(spark, sf_small).collect()
    for r in rows:
        if r.level == "store_dept":
            vals = [v for _, v in series[(r.Store, r.Dept)]]
        elif r.level == "store":
            vals = [v for (s, _), xs in series.items() if s == r.Store for _, v in xs]
        elif r.level == "dept":
            vals = [v for (_, d), xs in series.items() if d == r.Dept for _, v in xs]
        else:
            vals = [v for xs in series.values() for _, v in xs]
        assert r.rows == len(vals)
        assert r.mean == pytest.approx(np.mean(vals))
        assert _rank_ok(vals, 0.5, r.median), r


def test_approx_quartiles_within_rank_error(spark, sf_small):
    series = _history(sf_small)
    for r in series_jobs.approx_sales_quartiles(spark, sf_small).collect():
        vals = [v for (_, d), xs in series.items() if d == r.Dept for _, v in xs]
        assert r.rows == len(vals) and r.q25 <= r.q50 <= r.q75
        for q, x in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, q, x)
