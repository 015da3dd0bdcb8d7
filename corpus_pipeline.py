"""From raw documents to a training mix: the corpus operators one after another.

``run`` writes the result of every stage as Parquet below the session's shared
work folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontamination import contamination
from panelcast.llm.line_dedup import remove_repeated_lines
from panelcast.llm.mixing import mix_sources
from panelcast.llm.near_dedup import near_duplicates
from panelcast.llm.quality import CUT, add_quality, fit_quality
from panelcast.llm.tables import broadcast_if_small, corpus_table, free_name, written
from panelcast.session import new_output_dir


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id stands in the one column of ``ids``."""
    name = free_name(docs, "dropped_id")
    ids = broadcast_if_small(written(ids.toDF(name), "dropped-documents"))
    return docs.join(ids, F.col("doc_id") == F.col(name), "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, fitted on all labels, rejects."""
    model = fit_quality(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "labels"))
    score = free_name(docs, "quality_score")
    return add_quality(docs, model, score).filter(F.col(score) >= CUT).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the lines out of each text that an earlier line equals or nearly equals. All documents stay."""
    docs = remove_repeated_lines(docs)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return _without(docs, near_duplicates(docs).filter("id > class_id").select("id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that consist of benchmark passages to a twentieth or more."""
    found = contamination(docs, corpus_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.filter("contaminated").select("doc_id").distinct())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, with ``repeats``: how often it takes each. Rows that share an id get the most of any."""
    repeats, mixed = free_name(docs, "repeats"), free_name(docs, "mixed_id")
    mix = (mix_sources(docs).filter("taken > 0").groupBy(F.col("doc_id").alias(mixed))
           .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias(repeats)))
    return docs.join(broadcast_if_small(written(mix, "document-repeats")), F.col("doc_id").eqNullSafe(F.col(mixed))).drop(mixed)


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the texts of the mix."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
