"""The two-pass exact median equals numpy's median, with ties, big groups and nulls."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelcast.operators.quantiles import exact_median_by, exact_median_columns


def test_two_pass_median_matches_numpy(spark):
    rng = np.random.default_rng(11)
    rows = []
    groups = {1: rng.normal(size=5001), 2: np.round(rng.normal(size=4000), 1),
              3: np.concatenate([np.zeros(3000), rng.normal(size=1000)]), 4: np.array([7.0]),
              5: np.array([1.0, 2.0, 3.0, 10.0])}
    for g, vals in groups.items():
        rows += [(g, float(v)) for v in vals]
    rows += [(5, None), (6, None)]
    df = spark.createDataFrame(rows, "g int, v double").repartition(7)
    got = {r.g: r.median for r in exact_median_by(df, ["g"], "v", accuracy=100).collect()}
    for g, vals in groups.items():
        assert got[g] == pytest.approx(float(np.median(vals)), rel=1e-12, abs=1e-12)
    assert 6 not in got


def test_median_columns_one_row_even_when_empty(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0)], "a double, b double")
    row = exact_median_columns(df, ["a", "b"]).collect()
    assert len(row) == 1 and row[0].a is None and row[0].b == 2.0
    empty = exact_median_columns(df.filter(F.lit(False)), ["a", "b"]).collect()
    assert len(empty) == 1 and empty[0].a is None


def test_rows_of_several_groups_are_counted_once(spark):
    rng = np.random.default_rng(5)
    rows = [(k % 3, float(v)) for k, v in enumerate(rng.lognormal(3, 2, 3000) * rng.choice([-1, 1], 3000))]
    groups = F.array(F.struct(F.col("kind").alias("g")), F.struct(F.lit(9).alias("g")))
    medians = exact_median_by(spark.createDataFrame(rows, "kind int, v double"), ["g"], "v", kinds=["kind"], groups=groups)
    got = {r.g: (r.rows, r["mean"], r["median"]) for r in medians.collect()}
    for g in (0, 1, 2, 9):
        values = [v for kind, v in rows if g in (kind, 9)]
        assert got[g] == pytest.approx((len(values), np.mean(values), np.median(values)), rel=1e-9)


def test_column_medians_count_each_row_as_often_as_it_occurs(spark):
    """Made-up rows of two groups with ties, signs, missing values and a column without any."""
    rng = np.random.default_rng(5)
    rows = [(int(g), float(a), None if a > 40 else float(b), None, int(n))
            for g, a, b, n in zip(rng.integers(0, 2, 400), rng.integers(-50, 50, 400), rng.normal(0, 1000, 400), rng.integers(1, 30, 400))]
    df = spark.createDataFrame(rows, "g int, a double, b double, c double, n long").repartition(5)
    for keys, groups in (([], [None]), (["g"], [0, 1])):
        got = {r["g"] if keys else None: r for r in exact_median_columns(df, ["a", "b", "c"], keys, "n").collect()}
        for group in groups:
            mine = [r for r in rows if group is None or r[0] == group]
            for place, name in ((1, "a"), (2, "b")):
                assert got[group][name] == np.median([r[place] for r in mine if r[place] is not None for _ in range(r[4])])
            assert got[group]["c"] is None
