"""Token ids, spans and decoded texts against the tokenizer library, on texts made up for the tests."""

import hashlib
import os

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from panelcast.llm import piece_tokens

TEXTS = [None, "", " ", "one", "one", "  two  spaces ", "tab\tline\n\nend\n", "Grüße, 漢字 \U0001F600 ﬁ ①", "▁ sign", "nul \x00 <s> </s>",
         "no break", "a" * 3000, "long text, é " * 200_000]


@pytest.fixture(scope="module")
def model():
    return piece_tokens.read_model(os.path.join(os.environ["TOKENIZER_DIR"], piece_tokens.MODEL_FILE))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3).cache()


def test_tokens_spans_and_round_trip(docs, model):
    library = SentencePieceProcessor(model_proto=model)
    tokens = piece_tokens.encode_texts(docs, model).cache()
    texts = {r.doc_id: r.text for r in piece_tokens.decode_texts(tokens, model).collect()}
    rows = tokens.collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = (TEXTS[3 if r.doc_id is None else r.doc_id] or "").encode()
        want = library.encode(text, return_type="offset_mapping")
        assert r.ids == want["ids"]
        assert list(zip(r.starts, r.ends)) == want["offsets"]
        assert texts[r.doc_id] == library.decode(want["ids"])


def test_spans_where_the_character_map_rewrites(model):
    """The same pieces with a map that merges, splits and drops characters, and without byte pieces."""
    changed = ModelProto.FromString(model)
    mapping = NormalizerSpec.FromString(SentencePieceNormalizer(rule_name="nfkc").serialized_normalizer_spec())
    changed.normalizer_spec.precompiled_charsmap = mapping.precompiled_charsmap
    changed.normalizer_spec.remove_extra_whitespaces = True
    changed.trainer_spec.byte_fallback = False
    for piece in changed.pieces:
        if piece.type == piece.BYTE:
            piece.type = piece.UNUSED
    library = SentencePieceProcessor(model_proto=changed.SerializeToString())
    sizes = piece_tokens.piece_sizes(library)
    for text in ["", "ﬁne ① ｶﾞ  x ", "  ㍿ 漢", "…a", "a ꙮꙮ b ꙮ"]:
        text = text.encode()
        want = library.encode(text, return_type="offset_mapping")
        bounds = piece_tokens.piece_bounds(library, text, library.encode(text, return_type="numpy"), sizes).tolist()
        assert list(zip(bounds[:-1], bounds[1:])) == want["offsets"]


def test_report(spark, sf_small, model):
    library = SentencePieceProcessor(model_proto=model)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = piece_tokens.token_report(spark, sf_small).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id])
        assert (r.n_tokens, r.n_bytes) == (len(ids), len(texts[r.doc_id].encode()))
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_no_rows(docs, model):
    tokens = piece_tokens.encode_texts(docs.filter("false"), model)
    assert tokens.count() == 0 and piece_tokens.decode_texts(tokens, model).count() == 0
