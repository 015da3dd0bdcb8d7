"""Keep the resolved sales history current while the sales feed streams in.

The stream keeps, in Structured Streaming's checkpointed state store, the
latest delivery of every (store, department, week) key: a ``max_by`` on
``loaded_at`` in update mode. Late rows are never dropped (there is no
watermark); a restated key simply replaces its older version, and the result
does not depend on how rows are cut into micro-batches.

Each micro-batch hands the keys it changed to ``foreachBatch``, which appends
them to a change log: one folder per batch attempt, then one commit record
naming that folder, written only after the data is complete. Readers take the
committed attempts, keep each key's version from the latest batch and drop
keys whose latest value is missing. Nothing is ever overwritten or deleted,
so a restart from the checkpoint (which replays an uncommitted batch with
the same data) can neither lose nor double a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.history import LOADED_AT, nan_to_null
from panelcast.sources.tables import SCHEMAS
from panelcast.spec import DEFAULT_SPEC, PanelSpec

S = DEFAULT_SPEC
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def latest_state(stream: DataFrame, spec: PanelSpec = S) -> DataFrame:
    """Streaming aggregate: latest version per key (update mode emits changed keys)."""
    chosen = F.max_by(F.struct(F.col(LOADED_AT).alias(LOADED_AT),
                               nan_to_null(spec.target).alias(spec.target),
                               F.col(spec.holiday).alias(spec.holiday)), F.col(LOADED_AT))
    return stream.groupBy(*spec.series_time).agg(chosen.alias("_v")).select(*spec.series_time, "_v.*")


class ChangeLog:
    """Append-only table of per-batch changes with a commit record per finished attempt."""

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by

    def append(self, batch_id: int, changes: DataFrame, kind: str = "batch") -> str:
        """Write one batch's changes, then its commit record; returns the data folder.

        With ``partition_by`` (the week), each batch's files are split by that
        column, so readers that ask for a few weeks skip all other files.
        """
        attempt = f"{self.root}/changes/batch={batch_id}/{kind}={uuid.uuid4().hex}"
        writer = changes.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(attempt)
        self.spark.createDataFrame([(int(batch_id), attempt, kind)], "batch_id bigint, path string, kind string") \
            .coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/{uuid.uuid4().hex}")
        return attempt

    def committed(self) -> list[tuple[int, str, str]]:
        """Committed (batch, folder, kind) from the latest snapshot on, one attempt per batch."""
        try:
            rows = self.spark.read.schema("batch_id bigint, path string, kind string") \
                .json(f"{self.root}/commits/*").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
                return []
            raise
        snapshots = [(r["batch_id"], r["path"]) for r in rows if r["kind"] == "snapshot"]
        start = max(snapshots)[0] if snapshots else None
        chosen: dict[int, tuple[str, str]] = {}
        if start is not None:
            chosen[start] = (min(p for b, p in snapshots if b == start), "snapshot")
        for r in rows:
            b, kind = r["batch_id"], r["kind"] or "batch"
            if kind == "snapshot" or (start is not None and b <= start):
                continue
            if b not in chosen or r["path"] < chosen[b][0]:
                chosen[b] = (r["path"], kind)
        return sorted((b, p, k) for b, (p, k) in chosen.items())

    def changes(self, only: list | None = None) -> DataFrame | None:
        """Committed changes since the latest snapshot (the snapshot included); ``only``
        keeps the listed values of the partition column."""
        parts = []
        for b, p, _ in self.committed():
            part = self.spark.read.parquet(p)
            if only is not None and self.partition_by:
                part = part.filter(F.col(self.partition_by).isin(list(only)))
            parts.append(part.withColumn("_batch", F.lit(b)))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self, keys: list[str], only: list | None = None) -> DataFrame | None:
        """The latest change of every key (by batch)."""
        ch = self.changes(only)
        if ch is None:
            return None
        w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
        return ch.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "_batch")

    def compact(self, keys: list[str]) -> str | None:
        """Write the current state as a snapshot, so readers skip every earlier batch.

        The snapshot is a new folder with its own commit record; earlier
        batches stay where they are (nothing is deleted).
        """
        done = self.committed()
        cur = self.current(keys)
        if cur is None:
            return None
        return self.append(done[-1][0], cur, kind="snapshot")


def resolved_history(log: ChangeLog, spec: PanelSpec = S, dates: list | None = None) -> DataFrame | None:
    """The current history; ``dates`` limits it to those weeks (reading only their files)."""
    cur = log.current(list(spec.series_time), dates)
    if cur is None:
        return None
    return cur.filter(F.col(spec.target).isNotNull()).select(*spec.series_time, spec.target, spec.holiday)


def run_sales_stream(spark: SparkSession, source: str, checkpoint: str, table: str,
                     weekly_means: str | None = None, max_files_per_trigger: int | None = None,
                     pattern: str | None = None, compact_every: int = 50, spec: PanelSpec = S) -> None:
    """Process everything available in ``source`` (a folder of feed files) and stop.

    ``pattern`` restricts the folder to matching file names (a glob such as
    ``weekly_sales.parquet*``). Every ``compact_every`` batches the change logs
    are compacted into snapshots. ``table`` receives the history change log;
    with ``weekly_means`` set, each batch also appends the recomputed means
    of the dates it touched. Re-running with the same checkpoint continues
    where the last run stopped.
    """
    provider = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(provider, None):
        # One state row per key of the whole history: keep it in RocksDB on
        # local disk, checkpointed incrementally, not in executor memory.
        spark.conf.set(provider, ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(SCHEMAS["weekly_sales"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if pattern:
        stream = reader.option("basePath", source).parquet(f"{source.rstrip('/')}/{pattern}")
    else:
        stream = reader.parquet(source)
    history_log = ChangeLog(spark, table, partition_by=spec.time)
    means_log = ChangeLog(spark, weekly_means) if weekly_means else None

    def upsert(batch: DataFrame, batch_id: int) -> None:
        written = history_log.append(batch_id, batch)
        if means_log is not None:
            # The weeks a batch touches are a short list (one per week of the
            # calendar at most), so they are collected and used to read only
            # those weeks' files of the history.
            weeks = [r[0] for r in spark.read.parquet(written).select(spec.time).distinct().collect()]
            dates = spark.createDataFrame([(w,) for w in weeks], f"{spec.time} date")
            hist = resolved_history(history_log, spec, weeks)
            means = dates.join(hist, spec.time, "left").groupBy(spec.time).agg(
                F.count(spec.target).cast("bigint").alias("series"),
                F.avg(spec.target).alias("mean_sales"))
            means_log.append(batch_id, means)
        if compact_every and batch_id and batch_id % compact_every == 0:
            history_log.compact(list(spec.series_time))
            if means_log is not None:
                means_log.compact([spec.time])

    query = (latest_state(stream, spec).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(upsert)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def weekly_means(log: ChangeLog, spec: PanelSpec = S) -> DataFrame | None:
    """Latest weekly means; dates whose every key was withdrawn drop out."""
    cur = log.current([spec.time])
    if cur is None:
        return None
    return cur.filter(F.col("series") > 0).select(spec.time, "series", "mean_sales")
