"""Toxicity score: a weighted lexicon found with an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and
accented letters become plain ones, and digits and signs that stand for letters
become those letters. A lexicon term counts where a word begins with it, unless
an exception phrase covers it. The weights of all hits are added, divided by the
logarithm of the text's length, and mapped to 0..1 by a logistic function.

The lexicon is learned: of the beginnings of each word in toxic documents, the one
that best tells toxic from clean documents is a term, and its weight is its
log-odds. Terms must occur in a hundredth of the toxic documents, so that words
that a few copied texts share are none. At most ``FIT_ROWS`` labelled documents (the smallest hashed ids) are
used for that; scoring covers whole texts of every row. Empty and missing texts
have no hits and get the score of a clean text.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tables import corpus_table, remainder_of_id

FIT_ROWS = 50_000
LEAST_DOCS, LEAST_SHARE = 5, 0.01
MOST_TERMS = 20_000
SHORTEST, LONGEST = 4, 12

#: Digits and signs that stand for letters, then Cyrillic and Greek letters that look like Latin ones.
_DISGUISED = "0134578@$" + "аеорсухіјѕһкмтвԁ" + "αεορυικτνχ"
_PLAIN = "oieastbas" + "aeopcyxijshkmtbd" + "aeopuiktvx"
_ACCENTED = [c for c in map(chr, range(0xC0, 0x250)) if len(unicodedata.normalize("NFD", c)) > 1 and c.islower()]
_WIDE = [chr(0xFF41 + i) for i in range(26)]
_INVISIBLE = "­​‌‍⁠﻿"
FOLD_FROM = _DISGUISED + "".join(_ACCENTED + _WIDE)
FOLD_TO = _PLAIN + "".join([unicodedata.normalize("NFD", c)[0] for c in _ACCENTED] + [chr(97 + i) for i in range(26)])
_FOLD = str.maketrans(FOLD_FROM, FOLD_TO, _INVISIBLE)

#: Phrases in which words of insult are harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish", "pond scum", "soap scum", "class clown")


@dataclass
class ToxicityModel:
    """Weights of the terms, and slope and offset of the logistic function."""

    terms: dict[str, float]
    slope: float = 1.0
    offset: float = 0.0
    exceptions: tuple[str, ...] = EXCEPTIONS
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_automaton": None}

    def density(self, texts: pa.Array) -> np.ndarray:
        """Added weights of the hits in each text over the logarithm of its length."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in [*self.terms.items(), *((x, None) for x in self.exceptions)]:
                self._automaton.add_word(term, (len(term), weight))
            self._automaton.make_automaton()
        return np.array([self._weigh(x.as_py() or "") for x in texts], float)

    def _weigh(self, text: str) -> float:
        if not self.terms:
            return 0.0
        folded = text.lower().translate(_FOLD)
        hits, harmless = [], []
        for end, (size, weight) in self._automaton.iter(folded):
            start = end - size + 1
            if start and folded[start - 1].isalpha():
                continue
            (harmless if weight is None else hits).append((start, end, weight))
        total = sum(w for s, e, w in hits if not any(a <= s and e <= b for a, b, _ in harmless))
        return total / np.log(np.e + len(text) / 6)

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.density(texts) + self.offset, -30, 30)))


def learn_terms(rows: DataFrame) -> dict[str, float]:
    """Terms and log-odds from ``text`` and ``toxic``; equal texts count once.

    For each word the beginning with the most toxic documents, less twenty times the
    clean ones, is taken, the longest of equals; the ``MOST_TERMS`` strongest terms form the lexicon.
    """
    rows = rows.groupBy("text").agg(F.max("toxic").alias("toxic"))
    total = rows.agg(F.sum("toxic"), F.count("*")).first()
    if not total[0] or total[0] == total[1]:
        return {}
    invisible = F.translate(F.lower("text"), FOLD_FROM + _INVISIBLE, FOLD_TO)
    words = (rows.select("toxic", F.explode(F.array_distinct(F.split(invisible, r"[^\p{L}]+"))).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs")))
    sizes = F.sequence(F.lit(SHORTEST), F.greatest(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.length("word"))))
    starts = (words.filter(F.length("word") >= SHORTEST)
              .select("word", "toxic", "docs", F.explode(F.transform(sizes, lambda n: F.substring("word", F.lit(1), n))).alias("term")))
    counted = (starts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
               .withColumn("clean", F.col("docs") - F.col("toxic"))
               .withColumn("gain", F.col("toxic") - 20 * F.col("clean"))
               .filter((F.col("toxic") >= max(LEAST_DOCS, LEAST_SHARE * total[0])) & (F.col("gain") > 0)))
    best = Window.partitionBy("word").orderBy(F.desc("gain"), F.desc(F.length("term")))
    terms = (starts.select("word", "term").join(counted, "term").withColumn("place", F.row_number().over(best))
             .filter("place = 1").select("term", "toxic", "clean").distinct()
             .orderBy(F.desc("toxic"), "term").limit(MOST_TERMS).collect())
    prior = np.log(total[0] / (total[1] - total[0]))
    return {r.term: float(np.log((r.toxic + 0.5) / (r.clean + 0.5)) - prior) for r in terms}


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with ``toxic`` 0 or 1.

    Contradicting labels of one id count as toxic. Without labels of both kinds the
    lexicon is empty and every text gets the same score below one half.
    """
    marks = labels.filter("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
            .select("text", F.col("toxic").cast("int").alias("toxic")))
    model = ToxicityModel(learn_terms(rows))
    if not model.terms:
        return ToxicityModel({}, offset=-2.0)

    def weighed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.density(batch["text"])), batch["toxic"]], ["density", "toxic"])

    seen = rows.mapInArrow(weighed, "density double, toxic int").groupBy(F.round("density", 2).alias("density"), "toxic").count()
    at = np.array([(r.density, r.toxic, r["count"]) for r in seen.collect()], float)
    cuts = np.unique(np.concatenate([[0.005], at[:, 0]]))
    wrong = [at[(at[:, 0] >= c) != (at[:, 1] == 1), 2].sum() for c in cuts]
    cut = cuts[int(np.argmin(wrong))]
    model.slope, model.offset = 4.0 / max(cut, 0.05), -2.0 * cut / max(cut, 0.05)
    return model


def add_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score of every row."""

    def scored(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.score(batch["text"]), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out of training."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    held_out = remainder_of_id(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs, labels.filter(~held_out))
    return add_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
