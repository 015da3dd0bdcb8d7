"""The corpus tables and the split that keeps some labelled rows out of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import new_output_dir

WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def remainder_of_id(doc_id: Column, parts: int) -> Column:
    """A stable part number of a document: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the session's shared work folder and read back."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast of a narrow written table that has few rows; larger ones are left to Spark."""
    return F.broadcast(df) if df.count() <= most_rows else df


def row_key() -> Column:
    """A 64-bit hash of a document's id and text, which tells rows that share an id apart."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")))


def copies_of_earlier(docs: DataFrame) -> DataFrame:
    """``copy_key`` and ``copy_id`` of every row whose text equals that of a smaller id, and that ``first_id``; written.

    A text that a large share of the rows repeats is no burden: digests are grouped
    before they move, and the join back can be split.
    """
    texts = docs.select(row_key().alias("copy_key"), F.col("doc_id").cast("long").alias("copy_id"),
                        F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
    first = texts.groupBy("digest").agg(F.min("copy_id").alias("first_id"), F.max("copy_id").alias("last_id")).filter("first_id < last_id")
    return written(texts.join(first, "digest").filter("copy_id > first_id").groupBy("copy_key")
                   .agg(F.min("copy_id").alias("copy_id"), F.min("first_id").alias("first_id")), "copied-documents")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name
