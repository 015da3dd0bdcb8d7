"""Mix sources to target weights by balanced sampling with the cube method.

Every source has a target number of words. A document is taken as many whole
times as its source's target holds the source, and once more with the remaining
probability. The cube method decides who is taken once more: it moves the
probabilities of three documents at a time along a direction that changes neither
the expected words nor the expected number of documents, until one of them is 0
or 1. That runs in blocks of bounded size. What stays undecided, two documents a
block at most, goes on to the next pass in fewer blocks, until a source has one
block. There the largest documents, which few others could make up for at the end,
are decided first, and the rest is aimed at the words still wanted. The last undecided
documents and a dozen others are set together so that the source comes nearest to
its target.

Choices depend on ids and sizes alone: reruns agree. Missing and blank texts have size 0
and are never taken; a missing source is a source of its own.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import WORD, corpus_table
from panelcast.session import new_output_dir

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_ROWS = 2_000
LANDING_ROWS = 12
COLUMNS = ["doc_id", "source", "size", "source_size", "source_docs", "target", "copies", "chance"]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Target words of each source: shares of the whole by weight, ``most`` times its own size at most.

    With the limits in order of limit over weight, sources reach their limit from the
    front; the first one that does not sets the level that all later ones get by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    ranked = totals.withColumn("place", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    ranked = ranked.withColumn("weight", weight).withColumn("most", F.col("source_size") * most)
    order = Window.orderBy(F.col("most") / F.col("weight"), "place")
    upto = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(upto), F.lit(0)))
             / F.sum("weight").over(onward))
    levels = ranked.withColumn("level", level)
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("most_by_weight", "place", "level")))
    return (levels.withColumn("most_by_weight", F.col("most") / F.col("weight"))
            .withColumn("level", first.over(everything)["level"])
            .select("source", "source_size", "source_docs",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _decide_largest(sizes: np.ndarray, chances: np.ndarray, number: int, draw) -> np.ndarray:
    """Decide the first ``number`` documents by their chances, where the others can still make up for it.

    After each one the chances of the others move towards 0 or 1, all in the same proportion,
    so that the expected words stay what they were.
    """
    out = chances.copy()
    wanted = sizes @ out
    for i in range(number):
        rest, total = out[i + 1:], sizes[i + 1:].sum()
        ends = (1.0, 0.0) if draw() < out[i] else (0.0, 1.0)
        missed = lambda end: max(end * sizes[i] - wanted, wanted - end * sizes[i] - total, 0)
        out[i] = min(ends, key=missed)
        wanted = min(max(wanted - out[i] * sizes[i], 0), total)
        now = sizes[i + 1:] @ rest
        if wanted > now:
            rest += (1 - rest) * (wanted - now) / (total - now)
        elif now:
            rest *= wanted / now
    return out


def _settle(sizes: list[int], chances: list[float], seed: int, last: bool) -> list[float]:
    """Cube flight over one block, largest documents first; with ``last`` also the landing.

    The landing sets the two documents that the flight leaves together with a few of
    all lengths that stay out of it, choosing the combination nearest to the target.
    """
    draw = random.Random(seed).random
    if last and len(sizes) > LANDING_ROWS:
        number = min(LANDING_ROWS, len(sizes) - LANDING_ROWS)
        chances = _decide_largest(np.array(sizes, float), np.array(chances, float), number, draw).tolist()
        return chances[:number] + _fly(sizes[number:], chances[number:], draw, last)
    return _fly(sizes, chances, draw, last)


def _fly(sizes: list[int], chances: list[float], draw, last: bool) -> list[float]:
    out, active = list(chances), []
    kept_back = set(range(0, len(sizes), -(-len(sizes) // LANDING_ROWS))) if last else set()
    for unit in (i for i in range(len(sizes)) if i not in kept_back):
        active.append(unit)
        if len(active) < 3:
            continue
        a, b, c = (sizes[i] for i in active)
        way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min((1 - out[i]) / w if w > 0 else -out[i] / w for i, w in zip(active, way) if w)
        down = min(out[i] / w if w > 0 else (out[i] - 1) / w for i, w in zip(active, way) if w)
        step = up if draw() * (up + down) < down else -down
        for i, w in zip(active, way):
            moved = out[i] + step * w
            out[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active = [i for i in active if 0 < out[i] < 1]
    if last:
        active += sorted(kept_back)
        size, chance = np.array([sizes[i] for i in active], float), np.array([out[i] for i in active])
        ends = np.arange(1 << len(active))[:, None] >> np.arange(len(active)) & 1
        off = np.abs(ends @ size - size @ chance) + np.abs(ends.sum(axis=1) - chance.sum())
        for i, end in zip(active, ends[np.argmin(off)]):
            out[i] = float(end)
    return out


def _block_settler(last: bool):
    def settle(block: pa.Table) -> pa.Table:
        block = block.select(COLUMNS).sort_by([("size", "descending"), ("doc_id", "ascending")])
        sizes = block["size"].to_pylist()
        chances = _settle(sizes, block["chance"].to_pylist(), len(sizes) * 1_000_003 + sum(sizes), last)
        return block.set_column(COLUMNS.index("chance"), "chance", pa.array(chances, pa.float64()))
    return settle


def cube_sample(rows: DataFrame) -> DataFrame:
    """Turn the ``chance`` of every row into 0 or 1, keeping the words and documents of its source."""
    spark = rows.sparkSession
    open_rows = (F.col("chance") > 0) & (F.col("chance") < 1)
    most = rows.agg(F.max("source_docs")).first()[0] or 0
    blocks, done = F.col("source_docs"), []
    while True:
        last = most <= BLOCK_ROWS
        blocks = F.ceil(blocks / BLOCK_ROWS)
        path = new_output_dir(spark, "cube-sample")
        done.append(rows.filter(~open_rows))
        (rows.filter(open_rows).withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(len(done))), blocks))
         .groupBy("source", "block").applyInArrow(_block_settler(last), rows.select(*COLUMNS).schema)
         .write.parquet(path))
        rows = spark.read.parquet(path)
        if last:
            break
        most, blocks = 2 * -(-most // BLOCK_ROWS), blocks * 2
    for part in done:
        rows = rows.unionByName(part)
    return rows


def mix_sources(docs: DataFrame) -> DataFrame:
    """doc_id, source, size, source_size, target and ``taken``: the words the mix takes, repeats counted."""
    spark = docs.sparkSession
    path = new_output_dir(spark, "document-sizes")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                 F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
     .write.parquet(path))
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes).withColumnRenamed("source", "of")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(targets, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", F.floor(share)).withColumn("chance", F.when(F.col("size") > 0, share - F.floor(share)).otherwise(0.0))
            .select(*COLUMNS))
    taken = F.col("size") * (F.col("copies") + F.col("chance").cast("long"))
    return cube_sample(rows).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole corpus: what each document gives to it."""
    return mix_sources(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
