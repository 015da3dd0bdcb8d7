"""SentencePiece token ids of whole texts, with the bytes of the text that each piece stands for.

A model first rewrites a text: at each place the longest prefix that its character
map lists gives way to its replacement, spaces become visible signs and one more
may be put in front. The alignment kept while rewriting says for every byte of the
new text where it came from. Pieces cut the new text from end to end, so their
lengths and the alignment give each piece its span in the original, even where
characters were replaced, merged or dropped. Where one character takes several
byte pieces, the last of them covers it and those before it are empty.

A missing text counts as an empty one, which has no tokens. Rows keep their id,
repeated rows and missing ids included.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from panelcast.llm.tables import corpus_table
from panelcast.llm.words import chunks

MODEL_FILE = "piece_bpe_32k.model"
SPACE_SIGN = "▁"


def read_model(path: str) -> bytes:
    """A model's file as bytes; functions take these, so that workers need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def piece_sizes(model: SentencePieceProcessor) -> np.ndarray:
    """Bytes that each piece takes of a rewritten text; -1 for unknown pieces, which can take any number."""
    ids = range(model.get_piece_size())
    return np.array([-1 if model.is_unknown(i) else 1 if model.is_byte(i) else len(model.id_to_piece(i).encode())
                     for i in ids])


def piece_bounds(model: SentencePieceProcessor, text: bytes, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where in the bytes of ``text`` its first piece starts and each of its pieces ends, where the next one starts."""
    if not len(ids):
        return np.zeros(1, np.int64)
    taken = sizes[ids]
    if (taken < 0).any():
        pieces = model.encode(text, return_type=bytes)
        taken = np.where(taken < 0, [len(piece) for piece in pieces], taken)
    _, source = model.normalize(text, with_offsets=True)
    return np.array(source, np.int64)[np.concatenate([[0], np.cumsum(taken)])]


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*values, []]).astype(np.int32)))


def _encoder(model_bytes: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=model_bytes)
        sizes = piece_sizes(model)
        for batch in batches:
            for row, part in chunks(batch.column("text")):
                texts = part.cast(pa.large_binary()).to_pylist()
                ids = [model.encode(text, return_type="numpy") for text in texts]
                bounds = [piece_bounds(model, text, i, sizes) for text, i in zip(texts, ids)]
                yield pa.record_batch([batch.column("doc_id").slice(row, len(part)), _lists(ids),
                                       _lists([b[:-1] for b in bounds]), _lists([b[1:] for b in bounds])],
                                      names=["doc_id", "ids", "starts", "ends"])
    return encode


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id and, piece by piece, ``ids`` and the byte span ``starts`` to ``ends`` in the UTF-8 text."""
    numbers = ArrayType(IntegerType())
    schema = StructType([docs.schema["doc_id"], *(StructField(name, numbers) for name in ("ids", "starts", "ends"))])
    return docs.select("doc_id", "text").mapInArrow(_encoder(model), schema)


def _decoder(model_bytes: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=model_bytes)
        for batch in batches:
            texts = [None if ids is None else model.decode(ids.tolist()) if len(ids) else ""
                     for ids in (x.values.to_numpy() if x.is_valid else None for x in batch.column("ids"))]
            yield batch.drop_columns(["ids"]).append_column("text", pa.array(texts, pa.string()))
    return decode


def decode_texts(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` with its column ``ids`` replaced by their ``text``; missing ids give a missing text."""
    kept = [f for f in tokens.schema.fields if f.name != "ids"]
    return tokens.mapInArrow(_decoder(model), StructType([*kept, StructField("text", StringType())]))


def token_report(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    ``n_bytes`` is how much of the text, in UTF-8, its pieces span. The model lies in
    ``model_dir``, by default the folder that TOKENIZER_DIR names.
    """
    model = read_model(os.path.join(model_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    tokens = encode_texts(corpus_table(spark, data_dir, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("n_bytes"), "ids")
    return decode_texts(tokens, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"), "n_bytes")
