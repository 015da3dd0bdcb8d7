"""The streaming history equals the batch resolution, across batch sizes and a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelcast.operators.history import history_columns, resolve_history
from panelcast.sources.tables import read_table
from panelcast.streaming.feed import ChangeLog, resolved_history, run_sales_stream, weekly_means


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed_parts(spark, data_root):
    """The odd feed cut into four files by load time, oldest first, in a fresh folder."""
    raw = read_table(spark, os.path.join(data_root, "odd"), "weekly_sales")
    stamps = raw.select(F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("t"))
    qs = stamps.approxQuantile("t", [0.25, 0.5, 0.75], 0.0)
    folder = tempfile.mkdtemp(prefix="panelcast-feed-")
    t = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    cuts = [None, *qs, None]
    paths = []
    for i in range(4):
        cond = F.lit(True)
        if cuts[i] is not None:
            cond = cond & (t > F.lit(cuts[i]))
        if cuts[i + 1] is not None:
            cond = cond & (t <= F.lit(cuts[i + 1]))
        path = os.path.join(folder, f"part{i}")
        raw.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return raw, paths


def _stage(paths, upto, folder):
    """Deliver the first ``upto`` parts into the watched folder (one file each)."""
    for i in range(upto):
        target = os.path.join(folder, f"part{i}.parquet")
        if os.path.exists(target):
            continue
        src = [f for f in os.listdir(paths[i]) if f.endswith(".parquet")][0]
        os.link(os.path.join(paths[i], src), target)


def test_stream_equals_batch_after_restart(spark, feed_parts):
    raw, paths = feed_parts
    watched = tempfile.mkdtemp(prefix="panelcast-watched-")
    work = tempfile.mkdtemp(prefix="panelcast-stream-")
    ck, table, means = f"{work}/ck", f"{work}/history", f"{work}/means"

    _stage(paths, 2, watched)
    run_sales_stream(spark, watched, ck, table, weekly_means=means, max_files_per_trigger=1)
    _stage(paths, 4, watched)
    run_sales_stream(spark, watched, ck, table, weekly_means=means, max_files_per_trigger=1)

    log = ChangeLog(spark, table, partition_by="Date")
    assert len(log.committed()) >= 4
    expected, _ = resolve_history(raw)
    assert _rows(resolved_history(log)) == _rows(history_columns(expected))

    batch_means = history_columns(expected).groupBy("Date").agg(
        F.count(F.lit(1)).cast("bigint").alias("series"), F.avg("Weekly_Sales").alias("mean_sales"))
    got = {r.Date: (r.series, r.mean_sales) for r in weekly_means(ChangeLog(spark, means)).collect()}
    want = {r.Date: (r.series, r.mean_sales) for r in batch_means.collect()}
    assert got.keys() == want.keys()
    for d, (n, m) in want.items():
        assert got[d][0] == n and got[d][1] == pytest.approx(m, rel=1e-9)


def test_single_batch_equals_batch(spark, feed_parts):
    raw, paths = feed_parts
    watched = tempfile.mkdtemp(prefix="panelcast-watched-")
    work = tempfile.mkdtemp(prefix="panelcast-stream-")
    _stage(paths, 4, watched)
    run_sales_stream(spark, watched, f"{work}/ck", f"{work}/history")
    expected, _ = resolve_history(raw)
    assert _rows(resolved_history(ChangeLog(spark, f"{work}/history", partition_by="Date"))) == \
        _rows(history_columns(expected))


def test_compaction_keeps_the_result(spark, feed_parts):
    raw, paths = feed_parts
    watched = tempfile.mkdtemp(prefix="panelcast-watched-")
    work = tempfile.mkdtemp(prefix="panelcast-stream-")
    _stage(paths, 4, watched)
    run_sales_stream(spark, watched, f"{work}/ck", f"{work}/history", weekly_means=f"{work}/means",
                     max_files_per_trigger=1, compact_every=2)
    log = ChangeLog(spark, f"{work}/history", partition_by="Date")
    kinds = [k for _, _, k in log.committed()]
    assert kinds[0] == "snapshot" and len(kinds) == 2
    expected, _ = resolve_history(raw)
    assert _rows(resolved_history(log)) == _rows(history_columns(expected))
    means = {r.Date: (r.series, r.mean_sales) for r in weekly_means(ChangeLog(spark, f"{work}/means")).collect()}
    assert sum(n for n, _ in means.values()) == history_columns(expected).count()
