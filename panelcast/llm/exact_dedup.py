"""Exact deduplication against an index of the texts seen so far.

The index maps every known SHA-256 digest to the document that stays for it. It
is cut into shards by digest. A shard holds a minimal perfect hash: levels of
bit arrays in which each digest owns one bit, whose rank is the digest's slot.
Slots hold the whole digest and where the winner is, so a lookup compares all 32
bytes and never takes an unknown text for a known one. Texts that the index does
not know are grouped among themselves.

Missing texts count as empty ones and empty texts equal each other. A missing id
is smaller than any other. Of rows that share text and id, one is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import corpus_table
from panelcast.llm.words import mix
from panelcast.session import new_output_dir

SHARD_ROWS = 50_000
NO_ID = -(1 << 63)
INDEX = "shard int, parts int, sizes binary, bits binary, digests binary, winners binary, counts binary"
FOUND = "doc_id long, digest binary, keep_id long, group_size long, known boolean, kept boolean"


def _level_hash(digests: np.ndarray, level: int) -> np.ndarray:
    """digests: one row of four 64-bit numbers each."""
    return mix(digests[:, 1] + mix(digests[:, 2] + np.uint64(level + 1)))


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes and joined bits of the levels, and the slot of each (distinct) digest."""
    sizes, bits, left = [], [], np.arange(len(digests))
    slots, taken = np.zeros(len(digests), np.int64), 0
    while len(left):
        size = 2 * len(left)
        at = (_level_hash(digests[left], len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        rank = np.cumsum(alone) - 1
        own = alone[at]
        slots[left[own]] = taken + rank[at[own]]
        taken += int(alone.sum())
        left = left[~own]
        sizes.append(size)
        bits.append(alone)
    return np.array(sizes, np.int64), np.concatenate(bits) if bits else np.zeros(0, bool), slots


def find_slots(digests: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The slot that each digest would have; -1 where no level has a bit for it."""
    slots, left, start = np.full(len(digests), -1), np.arange(len(digests)), 0
    rank = np.cumsum(bits) - 1
    for level, size in enumerate(sizes):
        at = start + (_level_hash(digests[left], level) % np.uint64(size)).astype(np.int64)
        own = bits[at]
        slots[left[own]] = rank[at[own]]
        left, start = left[~own], start + size
    return slots


def _digest_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _build_shard(rows: pa.Table) -> pa.Table:
    digests = _digest_array(rows["digest"])
    sizes, bits, slots = perfect_hash(digests)
    order = np.argsort(slots)
    counts = rows["group_size"].to_numpy()
    put = [sizes, np.packbits(bits), digests[order], rows["keep_id"].to_numpy()[order], counts[order]]
    return pa.table([pa.array([rows["shard"][0].as_py()], pa.int32()),
                     pa.array([-(-int(counts.sum()) // SHARD_ROWS)], pa.int32()),
                     *(pa.array([x.tobytes()], pa.binary()) for x in put)],
                    names=["shard", "parts", "sizes", "bits", "digests", "winners", "counts"])


def _look_up(docs: pa.Table, index: pa.Table) -> pa.Table:
    ids, digests = docs["doc_id"].to_numpy(), _digest_array(docs["digest"])
    keep, size, known = np.full(len(ids), NO_ID), np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    if index.num_rows:
        part = {n: index[n][0].as_py() for n in ("sizes", "bits", "digests", "winners", "counts")}
        sizes = np.frombuffer(part["sizes"], np.int64)
        bits = np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
        slots = find_slots(digests, sizes, bits)
        known = (slots >= 0) & (np.frombuffer(part["digests"], np.uint64).reshape(-1, 4)[slots] == digests).all(axis=1)
        keep[known] = np.frombuffer(part["winners"], np.int64)[slots[known]]
        size[known] = np.frombuffer(part["counts"], np.int64)[slots[known]]
    order = np.lexsort((ids, *digests.T))
    again = np.zeros(len(ids), bool)
    again[order[1:]] = (ids[order[1:]] == ids[order[:-1]]) & (digests[order[1:]] == digests[order[:-1]]).all(axis=1)
    return pa.table([docs["doc_id"], docs["digest"], pa.array(keep), pa.array(size), pa.array(known),
                     pa.array(known & (ids == keep) & ~again)],
                    names=["doc_id", "digest", "keep_id", "group_size", "known", "kept"])


def digests_of(docs: DataFrame, shards: int) -> DataFrame:
    """Id, SHA-256 digest of the text, and the shard of the index that would know it."""
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), digest.alias("digest"))
            .withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")))


def shard_count(rows: int) -> int:
    return -(-rows // SHARD_ROWS) or 1


def build_digest_index(docs: DataFrame, shards: int) -> DataFrame:
    """Write the index of the distinct texts of ``docs``; the largest id of a text wins."""
    winners = (digests_of(docs, shards).groupBy("shard", "digest")
               .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    path = new_output_dir(docs.sparkSession, "digest-index")
    winners.groupBy("shard").applyInArrow(_build_shard, INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def exact_dedup(docs: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Mark the repeats in ``docs``: doc_id, digest, keep_id, group_size, known, kept.

    A text that the index knows belongs to the winner named there; ``kept`` is true
    for that row alone. Other texts are grouped here, and their largest id stays.
    Shards with many rows are looked up in several parts, so a text that a large
    share of the rows repeat is not left to one task.
    """
    spark = docs.sparkSession
    hot = index.filter("parts > 1").select("shard", "parts")
    rows = (digests_of(docs, shards).join(hot, "shard", "left")
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).cast("int")))
    shelves = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    path = new_output_dir(spark, "digest-lookup")
    (rows.select("shard", "part", "doc_id", "digest").groupBy("shard", "part")
     .cogroup(shelves.groupBy("shard", "part")).applyInArrow(_look_up, FOUND).write.parquet(path))
    found = spark.read.parquet(path)
    new = found.filter("not known")
    groups = new.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    same = Window.partitionBy("digest", "doc_id").orderBy("doc_id")
    new = (new.select("doc_id", "digest", "known").withColumn("copy", F.row_number().over(same)).join(groups, "digest")
           .withColumn("kept", (F.col("doc_id") == F.col("keep_id")) & (F.col("copy") == 1)))
    out = found.filter("known").unionByName(new.select(*found.columns))
    return out.withColumns({c: F.when(F.col(c) != NO_ID, F.col(c)) for c in ("doc_id", "keep_id")})


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays for its text, from an index of the whole corpus."""
    docs = corpus_table(spark, data_dir, "documents")
    shards = shard_count(docs.count())
    return exact_dedup(docs, build_digest_index(docs, shards), shards).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: What :func:`exact_duplicates` returns, as DuckDB SQL.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
