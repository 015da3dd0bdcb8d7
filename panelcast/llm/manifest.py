"""A Merkle manifest of a data set: one digest for all of it, and short proofs for single rows.

Every row becomes a leaf, the digest of its fields. The leaves of a group (one
language, say) stand in the order of their ids; runs of ``FAN`` neighbours are
hashed into one node, level by level, until one is left, the root of the group.
The roots of the groups, in the order of their names, are hashed in the same way
into the root of the data set.

Only every ``STEP``-th level is stored. The stored nodes below one node of the next
stored level are an aligned subtree with at most ``BLOCK`` leaves. A proof needs the
neighbours of its leaf on all levels: each subtree is computed again from the stored
nodes at its foot, gives its share of the proofs and is dropped.

Missing fields, ids and groups are values of their own and come first. Ids should be
unique: rows that share one stand in the order of their leaves, and when another copy
of the data is checked, the smallest leaf of an id counts for all of them. Without
rows, the root is the digest of nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from panelcast.llm.tables import broadcast_if_small, written

FAN = 8
STEP = 4
BLOCK = FAN ** STEP
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = ArrayType(StructType().add("left", "binary").add("right", "binary"))


@dataclass(frozen=True)
class Manifest:
    """The stored levels from the leaves to the roots of the groups, those above them, and the root of all.

    Each level has the columns tree, place (from 0), size (nodes of this tree on this
    level) and digest. Leaves have a ``doc_id`` too.
    """

    levels: list[DataFrame]
    upper_levels: list[DataFrame]
    root: bytes


def leaf_digest(*fields: str) -> Column:
    """SHA-256 of a row's fields: for each its length in bytes, a colon and the value, or a dash if it is missing."""
    texts = [F.col(name).cast("string") for name in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def node_digest(digests: list[bytes]) -> bytes:
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def subtree(digests: list[bytes], top: bool) -> list[list[bytes]]:
    """The levels over the stored nodes of one block: up to a single node at the top of a tree, else ``STEP`` more."""
    levels = [digests]
    while len(levels[-1]) > 1 if top else len(levels) <= STEP:
        levels.append([node_digest(levels[-1][i:i + FAN]) for i in range(0, len(levels[-1]), FAN)])
    return levels


def _subtree_of(rows: pa.Table) -> tuple[pa.Table, list[list[bytes]]]:
    rows = rows.take(np.argsort(rows["place"].to_numpy()))
    return rows, subtree(rows["digest"].to_pylist(), rows["size"][0].as_py() <= BLOCK)


def _parent(rows: pa.Table) -> pa.Table:
    rows, levels = _subtree_of(rows)
    size, block = -(-rows["size"][0].as_py() // BLOCK), rows["place"][0].as_py() // BLOCK
    return pa.table([rows["tree"][:1], pa.array([block]), pa.array([size]), pa.array(levels[-1], pa.binary())],
                    names=["tree", "place", "size", "digest"])


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """The written ``leaves`` and every ``STEP``-th level above them; trees that end sooner keep their root."""
    levels = [leaves]
    columns = ["tree", "place", "size", "digest"]
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        below = levels[-1].select(columns)
        levels.append(written(below.groupBy("tree", F.expr(f"place div {BLOCK}")).applyInArrow(_parent, below.schema), "manifest-level"))
    return levels


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves``, written, with their place in their tree and its size.

    Rows are sorted by ranges, so a large tree spreads over many tasks. One row for each
    tree in each range is enough to tell where its places start there.
    """
    order = ["tree", "doc_id", "digest"]
    rows = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = written(rows, "manifest-rows").withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
              .select(F.col("tree").alias("start_tree"), F.col("part").alias("start_part"), F.sum("n").over(tree).alias("size"),
                      (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    starts = broadcast_if_small(written(starts, "manifest-starts"))
    rows = rows.join(starts, F.col("tree").eqNullSafe(F.col("start_tree")) & (F.col("part") == F.col("start_part")))
    return written(rows.select("tree", (F.col("row") + F.col("shift")).alias("place"), "size", "digest", "doc_id"), "manifest-leaves")


def build_manifest(docs: DataFrame, group: str = "lang", fields: tuple[str, ...] = FIELDS) -> Manifest:
    """Write the manifest of ``docs``, a tree for each value of ``group``."""
    leaves = docs.select(F.col(group).cast("string").alias("tree"), "doc_id", leaf_digest(*fields).alias("digest"))
    levels = stored_levels(_numbered(leaves))
    names = Window.orderBy("tree")
    roots = levels[-1].select(F.lit(0).alias("tree"), (F.row_number().over(names) - 1).cast("long").alias("place"),
                              F.count("*").over(Window.partitionBy()).alias("size"), "digest", F.col("tree").alias("name"))
    upper = stored_levels(written(roots, "manifest-roots"))
    root = upper[-1].select("digest").first()
    return Manifest(levels, upper, bytes(root[0]) if root else node_digest([]))


def _prove(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The rows of one block with their proofs: neighbours inside the block, then the proof of the node above it."""
    rows, levels = _subtree_of(rows)
    shared = above["proof"][0].as_py()
    left, right = [], []
    for row in range(rows.num_rows):
        for level in levels[:-1]:
            start = row - row % FAN
            left.append(b"".join(level[start:row]))
            right.append(b"".join(level[row + 1:start + FAN]))
            row //= FAN
        left += [step["left"] for step in shared]
        right += [step["right"] for step in shared]
    steps = pa.StructArray.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], ["left", "right"])
    ends = np.arange(rows.num_rows + 1, dtype=np.int32) * (len(levels) - 1 + len(shared))
    subroot = pa.array([above["subroot"][0].as_py()] * rows.num_rows, pa.binary())
    return rows.append_column("subroot", subroot).append_column("proof", pa.ListArray.from_arrays(ends, steps))


def _proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Walk down the stored ``levels`` from ``above``: tree, place, subroot and proof of the roots of the trees."""
    for level in reversed(levels):
        schema = StructType([*level.schema.fields]).add("subroot", "binary").add("proof", PROOF)
        above = (level.groupBy("tree", F.expr(f"place div {BLOCK}"))
                 .cogroup(above.select("tree", "place", "subroot", "proof").groupBy("tree", "place")).applyInArrow(_prove, schema))
    return above


def prove(manifest: Manifest, leaves: DataFrame | None = None) -> DataFrame:
    """Every leaf with the root of its group and its proof: on each level the digests left and right of its own.

    ``leaves`` may be the leaves of the manifest with more columns, which are kept.
    """
    root = manifest.upper_levels[-1].select("tree", "place", F.col("digest").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    groups = _proofs(manifest.upper_levels, root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"),
                                                         F.col("digest").alias("subroot"), "proof")
    return _proofs([manifest.levels[0] if leaves is None else leaves, *manifest.levels[1:]], groups)


def folded(leaf: Column, proof: Column) -> Column:
    """The root, in hexadecimal digits, that a leaf and its proof lead to."""
    text = lambda digests: F.lower(F.hex(digests))
    return F.aggregate(proof, text(leaf), lambda own, step: F.sha2(F.concat(text(step["left"]), own, text(step["right"])), 256))


def check_documents(manifest: Manifest, docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check ``docs``, a later copy of the data, against its manifest.

    Returns for each row of the manifest doc_id, leaf, subroot, proof, folded_root (what
    the present row leads to; missing if it is gone) and verified (that this is the root).
    """
    now = docs.select(F.col("doc_id").alias("now_id"), leaf_digest(*fields).alias("now")).groupBy("now_id").agg(F.min("now").alias("now"))
    leaves = manifest.levels[0].join(now, F.col("doc_id").eqNullSafe(F.col("now_id")), "left").drop("now_id")
    return (prove(manifest, leaves).withColumn("folded_root", folded(F.col("now"), F.col("proof")))
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "proof", "folded_root",
                    F.coalesce(F.col("folded_root") == manifest.root.hex(), F.lit(False)).alias("verified")))
