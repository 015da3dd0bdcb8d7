"""The Merkle manifest against a plain-Python tree, on rows made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from panelcast.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place int, size int, tree int"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    fields = (row[name] for name in manifest.FIELDS)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_proofs(rows):
    """Leaf, root of the group and proof of every id, and the root of all."""
    groups = {}
    for row in rows:
        groups.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id, leaf(row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[name])]) for name in names]
    top = tree([levels[-1][0] for levels in trees])
    found = {}
    for number, (name, levels) in enumerate(zip(names, trees)):
        for at, (_, doc_id, own) in enumerate(sorted(groups[name])):
            steps = []
            for place, part in ((at, levels), (number, top)):
                for level in part[:-1]:
                    start = place - place % 8
                    steps.append(("".join(level[start:place]), "".join(level[place + 1:start + 8])))
                    place //= 8
            found[doc_id] = own, levels[-1][0], steps
    return found, top[-1][0]


@pytest.fixture(scope="module")
def docs(spark):
    odd = [(None, "x", "fr", None, None), (-5, None, "fr", "é", 0), (-4, "", None, "", 1), (-3, "Long é " * 300_000, "é", "s", 2), (-2, "a", "", "s", 3)]
    odd += [(-100 - i, "one each", f"lang{i}", "s", 8) for i in range(9)]
    rows = spark.createDataFrame([(*r, 1, 2, 3) for r in odd], SCHEMA)
    many = spark.range(9_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Text "), F.col("id")).alias("text"),
                                     F.when(F.col("id") % 5 < 4, "en").otherwise("fr").alias("lang"), F.lit("s").alias("source"),
                                     F.lit(6).cast("long").alias("n_chars"), *(F.lit(i).alias(c) for i, c in enumerate(("place", "size", "tree"))))
    return rows.unionByName(many).repartition(5).cache()


@pytest.fixture(scope="module")
def built(docs):
    return manifest.build_manifest(docs)


def test_proofs_lead_from_every_leaf_to_the_root(docs, built):
    want, root = plain_proofs(docs.collect())
    rows = manifest.prove(built).withColumn("folded", manifest.folded(F.col("digest"), F.col("proof"))).collect()
    assert built.root.hex() == root and len(rows) == len(want) == docs.count()
    for r in rows:
        steps = [(s["left"].hex(), s["right"].hex()) for s in r.proof]
        assert (r.digest.hex(), r.subroot.hex(), steps) == want[r.doc_id]
        assert r.folded == root


def test_changed_missing_and_added_rows(docs, built):
    later = docs.filter("doc_id IS NULL OR doc_id <> 7").withColumn("text", F.when(F.col("doc_id") == -2, "b").otherwise(F.col("text")))
    later = later.union(later.filter("doc_id = 9").withColumn("doc_id", F.lit(99_999).cast("long")))
    found = manifest.check_documents(built, later)
    assert found.count() == docs.count()
    bad = {r.doc_id: r.folded_root for r in found.filter("not verified").collect()}
    assert bad.keys() == {7, -2} and bad[7] is None and bad[-2] != built.root.hex()


def test_few_and_no_rows(docs):
    one = manifest.build_manifest(docs.filter("doc_id = -2"))
    row = manifest.prove(one).first()
    assert bytes(row.digest) == bytes(row.subroot) == one.root and row.proof == []
    none = manifest.build_manifest(docs.filter("false"))
    assert none.root.hex() == digest() and manifest.check_documents(none, docs).count() == 0


def test_repeated_rows_keep_their_own_leaves(docs):
    twice = docs.filter("doc_id < 20").union(docs.filter("doc_id = 3"))
    found = manifest.check_documents(manifest.build_manifest(twice), twice)
    assert found.count() == twice.count() and found.filter("not verified").count() == 0
