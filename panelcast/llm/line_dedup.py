"""Remove lines that repeat an earlier line exactly or with one word changed.

Lines are compared by their words in lower case. A line goes if the same line stands
earlier, in the order of document ids and lines, or if an earlier line differs from it
by one word put in, left out or replaced. Only lines of at least ``LEAST_WORDS`` words
are compared that loosely. Every repeat goes, also that of a line which goes itself.

The loose comparison is a join of deletion neighbourhoods. Each distinct line yields a
hash for every way to leave out one word. Two lines that share such a variant with the
gap at the same place differ in that word; a line that equals another's variant lacks
one word of it. In each group of equal variants the earliest line answers for all, so no
pairs are formed within it, and the words of the two lines confirm the distance. To keep
the variants few, only lines that share their first or last half with another line have
them: one changed word leaves one half as it was.

Blank lines stay. Missing texts and rows without an id stay as they are. Rows that share
an id count as one document: a line number found in one of them goes from all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.tables import broadcast_if_small, corpus_table, free_name, written
from panelcast.llm.words import chunks, mix, slices, split_lines

LEAST_WORDS = 6
_STEP = np.uint64(0x9FB21C651E98DF25)


def _place() -> Column:
    return F.struct("doc_id", "at")


def _prefix_sums(words) -> tuple[np.ndarray, np.ndarray]:
    """Sums of word hashes times powers from the batch's start, and the inverse powers: hashes of any run of words."""
    n = len(words.hash) + 1
    power, inverse = np.full(n, _STEP), np.full(n, np.uint64(pow(int(_STEP), -1, 1 << 64)))
    power[0] = inverse[0] = 1
    power, inverse = np.cumprod(power, dtype=np.uint64), np.cumprod(inverse, dtype=np.uint64)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hash * power[:-1], dtype=np.uint64)]), inverse


def _lines(batches):
    """Hash and place of every line with words; for long enough lines also hashes of their halves."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for row, texts in chunks(batch["text"]):
            words, first = split_lines(texts)
            text = np.repeat(np.arange(len(texts)), np.diff(first))
            line = np.flatnonzero(words.counts)
            a, b, n = words.first[line], words.first[line + 1], words.counts[line]
            sums, inverse = _prefix_sums(words)
            run = lambda start, end, kind: mix((sums[end] - sums[start]) * inverse[start] + ((end - start) * 8 + kind).astype(np.uint64))
            halves = np.zeros((len(line), 4), np.uint64)
            for i, half in enumerate(((n - 1) // 2, (n - 2) // 2)):
                half = np.maximum(half, 0)
                halves[:, 2 * i], halves[:, 2 * i + 1] = run(a, a + half, 1), run(b - half, b, 2)
            ends = np.cumsum(np.where(n >= LEAST_WORDS, 4, 0))
            halves = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(halves[n >= LEAST_WORDS].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(run(a, b, 0).view(np.int64)), pa.array(ids[row + text[line]]), pa.array((line - first[text[line]]).astype(np.int32)), halves],
                ["line", "doc_id", "at", "halves"])


def _listed_lines(batches):
    """The words of the lines listed in ``lines``."""
    for batch in slices(batches):
        out = [(doc, at, text.split("\n")[at].lower().split()) for doc, text, lines in
               zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "lines"))) for at in lines]
        doc, at, words = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(at, pa.int32()), pa.array(words, pa.list_(pa.string()))],
                                         ["doc_id", "at", "words"])


def deletion_variants(words: Column) -> Column:
    """``gap`` and ``variant`` for the line without each of its words, and for the whole line with gap 0."""
    without = lambda i: F.concat(F.slice(words, F.lit(1), i - 1), F.slice(words, i + 1, F.size(words)))
    gaps = F.transform(F.sequence(F.lit(1), F.size(words)), lambda i: F.struct(i.alias("gap"), F.xxhash64(without(i)).alias("variant")))
    return F.concat(F.array(F.struct(F.lit(0).alias("gap"), F.xxhash64(words).alias("variant"))), gaps)


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by at most one word put in, left out or replaced."""
    short, long = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    places = F.sequence(F.lit(1), short)
    front = F.size(F.filter(places, lambda i: F.slice(a, F.lit(1), i) == F.slice(b, F.lit(1), i)))
    back = F.size(F.filter(places, lambda i: F.slice(a, -i, i) == F.slice(b, -i, i)))
    return (long - short <= 1) & (front + back >= long - 1)


def near_repeats(lines: DataFrame) -> DataFrame:
    """``doc_id`` and ``at`` of the lines (distinct, with ``words``) that an earlier one resembles."""
    variants = written(lines.select("doc_id", "at", F.inline(deletion_variants(F.col("words")))), "line-variants")
    shared = variants.groupBy("variant").agg(F.min(_place()).alias("a"), F.max(_place()).alias("b")).filter("a < b").select("variant")
    variants = written(variants.join(shared, "variant"), "shared-variants")
    by_gap = variants.groupBy("variant", "gap").agg(F.min(_place()).alias("earliest"))
    cut, whole = by_gap.filter("gap > 0"), by_gap.filter("gap = 0").select("variant", "earliest")
    replaced = variants.filter("gap > 0").join(cut, ["variant", "gap"])
    longer = variants.filter("gap > 0").join(whole, "variant")
    shorter = variants.filter("gap = 0").join(cut.groupBy("variant").agg(F.min("earliest").alias("earliest")), "variant")
    found = [x.filter(F.col("earliest") < _place()).select("doc_id", "at", "earliest") for x in (replaced, longer, shorter)]
    pairs = found[0].union(found[1]).union(found[2]).distinct()
    other = lines.select(_place().alias("earliest"), F.col("words").alias("other"))
    return (pairs.join(lines, ["doc_id", "at"]).join(other, "earliest")
            .filter(one_edit_apart(F.col("words"), F.col("other"))).select("doc_id", "at").distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the numbers (from 0) of the ``lines`` that go."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL AND text IS NOT NULL")
    places = written(docs.mapInArrow(_lines, "line long, doc_id long, at int, halves array<long>"), "line-places")
    firsts = written(places.groupBy("line").agg(F.min(_place()).alias("first"), F.count("*").alias("copies")), "distinct-lines")
    halves = places.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a < b").select("half")
    likely = halves.join(shared, "half").select("line").distinct().join(firsts, "line").select("line", "first.*")
    likely = written(likely, "likely-lines")
    listed = written(likely.groupBy("doc_id").agg(F.collect_set("at").alias("lines")), "listed-lines")
    texts = written(docs.join(broadcast_if_small(listed, 250_000), "doc_id").select("doc_id", "text", "lines")
                    .mapInArrow(_listed_lines, "doc_id long, at int, words array<string>"), "line-words")
    near = near_repeats(texts).join(likely, ["doc_id", "at"]).select("line", F.lit(True).alias("near"))
    gone = firsts.join(near, "line", "left").filter("near OR copies > 1").select("line", "first", "near")
    return (places.select("line", "doc_id", "at").join(gone, "line").filter(F.col("near").isNotNull() | (_place() > F.col("first")))
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("lines")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, the texts without their repeated lines."""
    gone, of = free_name(docs, "gone_lines"), free_name(docs, "gone_from")
    lines = written(repeated_lines(docs), "repeated-lines").select(F.col("doc_id").alias(of), F.col("lines").alias(gone))
    names, text = docs.columns, docs.columns.index("text")

    def cleaned(batches):
        for batch in slices(batches):
            texts = [t if not drop else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in drop)
                     for t, drop in ((t, set(lines or ())) for t, lines in zip(batch["text"].to_pylist(), batch[gone].to_pylist()))]
            columns = batch.columns[:len(names)]
            columns[text] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    joined = docs.join(broadcast_if_small(lines, 250_000), F.col("doc_id") == F.col(of), "left").select(*names, gone)
    return joined.mapInArrow(cleaned, T.StructType(docs.schema.fields))


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus with the lines that stay, their number, and how many went."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", F.col("text"), F.col("text").alias("before"))
    lines = lambda c: F.when(F.length(c) > 0, F.regexp_count(c, F.lit("\n")) + 1).otherwise(0)
    return remove_repeated_lines(docs).select("doc_id", "text", lines(F.col("text")).alias("n_lines"),
                                              (lines(F.col("before")) - lines(F.col("text"))).alias("n_removed"))
