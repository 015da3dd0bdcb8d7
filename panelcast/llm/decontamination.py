"""Find benchmark passages in documents by winnowed fingerprints.

A benchmark item is contaminated text where ``WINDOW`` consecutive words of it occur
in a document; an item with fewer words must occur whole. Both sides keep, for every
window of that many words, the smallest hash among its runs of ``GRAM`` words. Equal
windows have equal smallest hashes, so a join of these fingerprints misses no shared
window. Documents with a common fingerprint are read again, and their whole windows
are compared with those of the items. Short items have no full window; documents that
hold their longest word are read again for them.

Everything is built from DataFrame functions. Words are runs of letters, digits and
characters beyond ASCII, with A-Z in lower case. A missing text has no words. Rows
that share an id are one document and get the hits of all its rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import broadcast_if_small, corpus_table, written

WINDOW = 13
GRAM = 5
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _lower(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(_lower(text), F.lit(PLAIN_WORD), F.lit(0))


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _starts(size: Column, length: int) -> Column:
    """1-based starts of the runs of ``length`` in an array of this size; none if it is shorter."""
    return F.when(size >= length, F.sequence(F.lit(1), size - length + 1)).otherwise(F.array().cast("array<int>"))


def run_hashes(words: Column, length: int) -> Column:
    """A hash of every run of ``length`` words."""
    return F.transform(_starts(F.size(words), length), lambda i: F.xxhash64(F.slice(words, i, length)))


def fingerprints(words: Column) -> Column:
    """Distinct smallest hashes of the windows of a text."""
    span = WINDOW - GRAM + 1
    smallest = lambda grams: F.transform(_starts(F.size(grams), span), lambda i: F.array_min(F.slice(grams, i, span)))
    return F.array_distinct(_let(run_hashes(words, GRAM), smallest))


def _candidates(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Ids of documents that share a fingerprint with an item or hold a short item's longest word."""
    prints = written(items.filter(F.size("words") >= WINDOW).select(F.explode(fingerprints(F.col("words"))).alias("print")).distinct(),
                     "item-fingerprints")
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w), w.alias("word"))))["word"]
    rare = written(items.filter(F.size("words").between(1, WINDOW - 1)).select(longest.alias("word")).distinct(), "item-words")
    words = _words(F.col("text"))
    found = (docs.select("doc_id", F.explode(_let(words, fingerprints)).alias("print"))
             .join(broadcast_if_small(prints), "print").select("doc_id"))
    if rare.count():
        found = found.union(docs.select("doc_id", F.explode(F.array_distinct(words)).alias("word"))
                            .join(broadcast_if_small(rare), "word").select("doc_id"))
    return written(found.distinct(), "candidate-documents")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, ``spans`` (first word and length of every hit window) and ``items`` (their ids), where there are any."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = written(benchmark.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words")), "items")
    near = docs.join(broadcast_if_small(_candidates(docs, items)), "doc_id", "left_semi")
    size = F.least(F.size("words"), F.lit(WINDOW))
    windows = written(items.filter("size(words) > 0").select("item_id", size.alias("length"), F.explode(F.when(
        F.size("words") >= WINDOW, run_hashes(F.col("words"), WINDOW)).otherwise(F.array(F.xxhash64("words")))).alias("window"))
        .groupBy("length", "window").agg(F.collect_set("item_id").alias("items")), "item-windows")
    lengths = [r.length for r in windows.select("length").distinct().orderBy("length").collect()]
    hashes = lambda words: F.array(*(F.struct(F.lit(n).alias("length"), run_hashes(words, n).alias("hashes")) for n in lengths or [WINDOW]))
    runs = near.select("doc_id", F.explode(_let(_words(F.col("text")), hashes)).alias("run"))
    return (runs.select("doc_id", F.col("run.length").alias("length"), F.posexplode("run.hashes").alias("at", "window"))
            .join(broadcast_if_small(windows), ["length", "window"])
            .groupBy("doc_id").agg(F.collect_set(F.struct("at", "length")).alias("spans"),
                                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, items and ``contaminated``: at least a twentieth of the words lie in hit windows."""
    hits = find_benchmark_passages(docs, benchmark)
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["at"], s["at"] + s["length"] - 1))))
    hits = written(hits.select(F.col("doc_id").alias("hit_id"), F.size(covered).cast("long").alias("n_hit"), "items"), "benchmark-hits")
    words = F.regexp_count(_lower(F.col("text")), F.lit(PLAIN_WORD)).cast("long")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("n_words"))
            .join(hits, F.col("doc_id") == F.col("hit_id"), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark."""
    found = contamination(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
