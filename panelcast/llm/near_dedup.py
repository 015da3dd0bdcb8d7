"""Near duplicates by weighted MinHash signatures drawn with darts.

A text is a weighted set: its runs of ``SHINGLE`` words, lower-cased, weighted by how
often they occur. Each unit of weight is a region into which hashed darts fall, at
distances that depend on the element alone. A dart also names one of the signature's
coordinates, which keeps the nearest dart. All darts up to a distance that fills the
signature are found in one pass, so the cost hardly depends on the signature's length.
Two texts agree in a coordinate with the probability of their weighted Jaccard
similarity.

Documents that agree in all coordinates of a band are candidates. Each is compared
with the one of its band that has the smallest id; pairs with a similarity of at least
``SIMILAR`` on the whole texts are links, and linked documents form classes. Where bands still hold several classes, their
members are joined on their rarest elements: two similar texts share one of the first
few. Only pairs whose common elements can still reach the similarity from there on are
compared. So no similar pair is left open, also in large groups of texts that are alike
but mostly not similar enough.

Equal texts are joined first. Texts of fewer than ``SHINGLE`` words are one element.
Missing texts, texts without words and rows without an id are similar to nothing but
equal texts; rows that share an id count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import linked_classes
from panelcast.llm.tables import broadcast_if_small, copies_of_earlier, corpus_table, row_key, written
from panelcast.llm.words import Words, chunks, gram_hashes, mix, split_words

SHINGLE = 5
SIMILAR = 0.8
BANDS, BAND_ROWS = 25, 5
_STEP = np.uint64(0xD1B54A32D192ED03)
_ROUNDING = 1e-6


def weighted_elements(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each unit of weight, and the text it belongs to, sorted by text."""
    hashes, at = gram_hashes(words, SHINGLE)
    text = words.text[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = np.array([mix(words.hash[a:b] + np.arange(b - a, dtype=np.uint64)).sum(dtype=np.uint64)
                      for a, b in zip(words.first[short], words.first[short + 1])], np.uint64)
    hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    place = np.arange(len(hashes))
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    return mix(hashes + occurrence.astype(np.uint64) * _STEP), text


def dart_signatures(elements: np.ndarray, text: np.ndarray, texts: int, size: int) -> np.ndarray:
    """``size`` coordinates for each text; a text without elements keeps the largest value everywhere."""
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(texts * size, none, np.uint64)
    weight = np.bincount(text, minlength=texts)
    darts, todo = size * (np.log(size) + 3), weight > 0
    while todo.any():
        reach = np.where(todo, darts / np.maximum(weight, 1), 0)
        live = todo[text]
        state, owner = elements[live], text[live]
        distance, limit = np.zeros(len(state)), reach[owner]
        while len(state):
            state = mix(state + _STEP)
            distance = distance - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2**53)
            inside = distance < limit
            state, owner, distance, limit = state[inside], owner[inside], distance[inside], limit[inside]
            name = mix(state ^ _STEP)
            rank = distance.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(out, owner * size + (name % np.uint64(size)).astype(np.int64), rank | (name >> np.uint64(32)))
        todo &= (out.reshape(texts, size) == none).any(axis=1)
        darts *= 2
    return out.reshape(texts, size)


def _bands(batches):
    """A key for each band of every text."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for row, texts in chunks(batch["text"]):
            words = split_words(texts, lower=True)
            some = np.flatnonzero(words.counts)
            signs = dart_signatures(*weighted_elements(words), len(texts), BANDS * BAND_ROWS)[some].reshape(-1, BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signs.shape[:2])
            for i in range(BAND_ROWS):
                keys = mix(keys * _STEP + signs[:, :, i])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(ids[row + some], BANDS))], ["band", "doc_id"])


def _element_sets(batches):
    """The elements of each text as sorted 32-bit numbers."""
    for batch in batches:
        out = []
        for _, texts in chunks(batch["text"]):
            elements, text = weighted_elements(split_words(texts, lower=True))
            ends = np.searchsorted(text, np.arange(len(texts) + 1))
            small = (elements >> np.uint64(32)).astype(np.uint32)
            out += [np.sort(small[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.binary())], ["doc_id", "elements"])


def _similar(batches):
    """Pairs whose weighted Jaccard similarity reaches ``SIMILAR``."""
    for batch in batches:
        keep = []
        for x, y in zip(batch["of_a"].to_pylist(), batch["of_b"].to_pylist()):
            x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
            low, high = sorted((len(x), len(y)))
            common = 0
            if low >= SIMILAR * high:
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
            keep.append(common > 0 and common >= SIMILAR * (low + high - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that are similar."""
    of_a = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("of_a"))
    of_b = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("of_b"))
    return written(pairs.join(of_a, "a").join(of_b, "b").select("a", "b", "of_a", "of_b").mapInArrow(_similar, "a long, b long"), "near-links")


def _open_elements(batches):
    """A row for each element of every text; ``body`` tells apart the texts of one id, ``size`` is their number of elements."""
    for batch in batches:
        for row, texts in chunks(batch["text"]):
            elements, text = weighted_elements(split_words(texts, lower=True))
            size = np.bincount(text, minlength=len(texts))
            body = np.zeros(len(texts), np.uint64)
            np.add.at(body, text, elements)
            own = [batch[c].to_numpy()[row + text] for c in ("doc_id", "class_id")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (elements.view(np.int64), *own, body.view(np.int64)[text], size[text].astype(np.int32))],
                                             ["element", "doc_id", "class_id", "body", "size"])


def _first_elements(docs: DataFrame) -> DataFrame:
    """The elements of each text by which a similar text can be found, rarest first.

    With all elements in one order, the first that two texts have in common has all their
    other common ones behind it. So it stands where ``left``, the number of elements from
    it on, still suffices for the similarity. Elements of one text alone are only counted.
    """
    elements = written(docs.mapInArrow(_open_elements, "element long, doc_id long, class_id long, body long, size int"), "open-elements")
    shared = written(elements.groupBy("element").agg(F.count("*").alias("texts")).filter("texts > 1"), "shared-elements")
    ordered = F.array_sort(F.collect_list(F.struct("texts", "element"))).alias("ordered")
    return (elements.join(shared, "element").groupBy("doc_id", "class_id", "body", "size").agg(ordered)
            .select("doc_id", "class_id", "size", F.size("ordered").alias("shared"), F.posexplode("ordered"))
            .select("col.element", "doc_id", "class_id", "size", (F.col("shared") - F.col("pos")).alias("left"))
            .filter(F.col("left") >= SIMILAR * F.col("size") - _ROUNDING))


def _open_pairs(bands: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs of different classes that may be similar, among the documents whose bands hold several classes."""
    own = F.coalesce("class_id", "doc_id").alias("class_id")
    members = bands.join(classes, F.col("doc_id") == F.col("id"), "left").select("band", "doc_id", own)
    several = members.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).filter("low < high").select("band")
    several = written(members.join(several, "band").select("doc_id", "class_id").distinct(), "open-documents")
    first = written(_first_elements(docs.join(broadcast_if_small(several), "doc_id").select("doc_id", "class_id", "text")), "first-elements")
    largest = first.groupBy("element", "class_id").count().groupBy("element").agg(
        F.count("*").alias("classes"), F.max_by("class_id", F.struct("count", "class_id")).alias("largest")).filter("classes > 1")
    first = written(first.join(largest.select("element", "largest"), "element")
                    .select("element", (F.col("class_id") != F.col("largest")).alias("outside"), "doc_id", "class_id", "size", "left"), "open-members")
    # The smaller text of a pair looks for the larger; members of an element's largest class look outside it only.
    smaller = first.filter((1 + SIMILAR) * F.col("left") >= 2 * SIMILAR * F.col("size") - _ROUNDING).select(
        "element", F.explode(F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("outside"),
        *(F.col(c).alias(f"x_{c}") for c in ("doc_id", "class_id", "size", "left")))
    pairs = smaller.join(first, ["element", "outside"]).filter(
        (F.col("x_class_id") != F.col("class_id")) & (F.struct("x_size", "x_doc_id") < F.struct("size", "doc_id"))
        & ((1 + SIMILAR) * F.least("x_left", "left") >= SIMILAR * (F.col("x_size") + F.col("size")) - _ROUNDING))
    return pairs.select(F.least("x_doc_id", "doc_id").alias("a"), F.greatest("x_doc_id", "doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``id`` and ``class_id`` (the smallest id of the class) of every document that has a duplicate."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    copies = copies_of_earlier(docs)
    once = docs.join(broadcast_if_small(copies.select("copy_key")), row_key() == F.col("copy_key"), "left_anti")
    bands = once.mapInArrow(_bands, "band long, doc_id long")
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    bands = written(bands.join(leaders, "band").select("band", "doc_id", "first"), "shared-bands")
    pairs = bands.filter("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    members = broadcast_if_small(written(bands.select("doc_id").distinct(), "band-members"))
    sets = written(once.join(members, "doc_id", "left_semi").mapInArrow(_element_sets, "doc_id long, elements binary"), "element-sets")
    links = _links(pairs, sets)
    links = links.union(_links(_open_pairs(bands.select("band", "doc_id"), linked_classes(links), once), sets))
    return linked_classes(links.union(copies.select("first_id", "copy_id")))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, class_id and ``kept`` of every row; the smallest id of a class is kept. A document without duplicates is a class."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    own = F.coalesce("class_id", "doc_id")
    return (ids.join(near_duplicates(docs), F.col("doc_id") == F.col("id"), "left")
            .select("doc_id", own.alias("class_id"), own.eqNullSafe(F.col("doc_id")).alias("kept")))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document of the corpus belongs to."""
    return duplicate_classes(corpus_table(spark, data_dir, "documents"))
