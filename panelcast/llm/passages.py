"""Remove passages that repeat an earlier document: seed and extend.

A word goes if it lies in a run of ``WINDOW`` words that also stands in a document
with a smaller id. Seeds are short runs of words chosen by winnowing: every window has
one, and equal windows have the same one. Documents are joined on their seeds; around
the shared ones, matches are extended to whole windows on both sides, and overlapping
windows make up the longest repeated spans. All of this is judged on the input texts.

Texts that equal an earlier one are set aside first: they repeat it as a whole, and
large groups of copies cost no more than one text. Windows are compared by 64-bit
hashes. Missing texts have no words. Rows that share an id are one document; each
loses the spans found in any of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import broadcast_if_small, copies_of_earlier, corpus_table, row_key, written
from panelcast.llm.words import chunks, gram_hashes, slices, split_words, window_seeds

WINDOW = 13
SEED = 7
CLEANED = "doc_id long, n_words long, n_removed long, kept string"


def _rows(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _seeds(batches):
    """Seed hash, document and place of every seed."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for row, texts in chunks(batch["text"]):
            words = split_words(texts)
            _, seed, grams = window_seeds(words, WINDOW, SEED)
            seed = np.unique(seed)
            text = words.text[seed]
            yield _rows(["seed", "doc_id", "at"], grams[seed].view(np.int64), ids[row + text], (seed - words.first[text]).astype(np.int32))


def _windows(batches):
    """Hash, document and place of every window whose seed is listed in ``shared``."""
    for batch in batches:
        ids, shared = batch["doc_id"].to_numpy(), batch["shared"]
        for row, texts in chunks(batch["text"]):
            words = split_words(texts)
            start, seed, _ = window_seeds(words, WINDOW, SEED)
            marked = np.zeros(len(words.hash) + 1, bool)
            part = shared.slice(row, len(texts))
            at = part.flatten().to_numpy() + np.repeat(words.first[:-1], part.value_lengths().to_numpy())
            marked[np.minimum(at, len(words.hash))] = True
            near = marked[seed]
            hashes, _ = gram_hashes(words, WINDOW)
            text = words.text[start[near]]
            yield _rows(["window", "doc_id", "at"], hashes[near].view(np.int64), ids[row + text],
                        (start[near] - words.first[text]).astype(np.int32))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (start and end in words) of what each document repeats from earlier ones.

    ``docs`` must hold each text once; ids must not be null.
    """
    seeds = docs.select("doc_id", "text").mapInArrow(_seeds, "seed long, doc_id long, at int")
    # Common seeds and windows grow with the corpus, so they are joined by merging at every size.
    # They are written before, so that Spark can split the rows of a very common one.
    shared = written(seeds.groupBy("seed").agg(F.count("*").alias("n")).filter("n > 1").select("seed"), "common-seeds")
    places = seeds.join(shared.hint("merge"), "seed").groupBy("doc_id").agg(F.collect_set("at").alias("shared"))
    near = docs.select("doc_id", "text").join(written(places, "shared-seeds").hint("merge"), "doc_id")
    windows = written(near.mapInArrow(_windows, "window long, doc_id long, at int"), "shared-windows")
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).filter("owner < last")
    owners = written(owners.select("window", "owner"), "window-owners").hint("merge")
    hits = windows.join(owners, "window").filter("doc_id > owner").groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("at"))
    first = F.filter("at", lambda x, i: (i == 0) | (x > F.get("at", i - 1) + WINDOW))
    last = F.filter("at", lambda x, i: (i == F.size("at") - 1) | (F.get("at", i + 1) > x + WINDOW))
    return hits.select("doc_id", F.arrays_zip(first.alias("start"), F.transform(last, lambda x: x + WINDOW).alias("end")).alias("spans"))


def _clean(batches):
    """The words of each text that stay, joined by single spaces."""
    for batch in slices(batches):
        out = []
        for doc, text, spans, copy in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "spans", "copy"))):
            words = [w for w in _split(text or "") if w]
            kept = [] if copy and len(words) >= WINDOW else words
            if spans and kept:
                kept, at = [], 0
                for span in spans:
                    kept += words[at:span["start"]]
                    at = span["end"]
                kept += words[at:]
            out.append((doc, len(words), len(words) - len(kept), " ".join(kept)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 3 + (pa.string(),))] if out else
                                         [pa.array([], t) for t in (pa.int64(),) * 3 + (pa.string(),)],
                                         ["doc_id", "n_words", "n_removed", "kept"])


_ONE_SPACE = str.maketrans("\t\n\v\f\r", "     ")


def _split(text: str) -> list[str]:
    return text.translate(_ONE_SPACE).split(" ")


def remove_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the words that stay, for every row. Rows without an id stay whole."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    copies = broadcast_if_small(copies_of_earlier(docs).select("copy_key"))
    once = docs.filter("doc_id IS NOT NULL").join(copies, row_key() == F.col("copy_key"), "left_anti")
    # Places and spans are as long as the texts they belong to, so they are never broadcast.
    spans = written(repeated_spans(once), "repeated-spans").hint("merge")
    marked = (docs.join(copies, row_key() == F.col("copy_key"), "left").join(spans, "doc_id", "left")
              .select("doc_id", "text", "spans", F.col("copy_key").isNotNull().alias("copy")))
    return marked.mapInArrow(_clean, CLEANED)


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document of the corpus loses, and a digest of what stays."""
    return remove_passages(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
