"""Compare token ids, spans and decoded text with the sentencepiece library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from rollcall.llm import queries
from rollcall.llm.pieces import decode_ids, encode_texts, load_model, parse_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    digest,
    documents,
    prose,
    read_table,
)
from tests.support import column, make_df

# Characters that NFKC composes, decomposes, maps to a space or removes, mixed with ordinary ones.
EDGE_CASE_TOKENS = [
    *"ae  \n\t\0▁ﬁ㍿Ａ\u0301\u0323\u00a0¨\u200b\x01😀ｶﾞ한",
    "the",
    "<s>",
]
TEXT = st.lists(st.sampled_from(EDGE_CASE_TOKENS), max_size=25).map("".join) | st.text()


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(
    scope="module",
    params=[
        (None, True, False),
        (None, False, True),
        ("nmt_nfkc", True, True),
        ("nmt_nfkc_cf", True, False),
        ("nfkc", False, False),
    ],
    ids=str,
)
def variant(request, model):
    """Return our tokenizer and the reference one with the same modified normalizer settings."""
    rule_name, add_dummy_prefix, remove_extra_whitespaces = request.param
    proto = ModelProto.FromString(model.original)
    spec = proto.normalizer_spec
    spec.add_dummy_prefix, spec.remove_extra_whitespaces = (
        add_dummy_prefix,
        remove_extra_whitespaces,
    )
    if rule_name:
        builtin_spec = SentencePieceNormalizer(
            rule_name=rule_name
        ).serialized_normalizer_spec()
        spec.precompiled_charsmap = NormalizerSpec.FromString(
            builtin_spec
        ).precompiled_charsmap
    serialized = proto.SerializeToString()
    return parse_model(serialized), SentencePieceProcessor(model_proto=serialized)


@settings(max_examples=300)
@given(st.lists(TEXT, min_size=1))
def test_ids_and_spans_match_sentencepiece(variant, texts):
    tokenizer, reference = variant
    columns = tokenizer.encode(pa.array(texts))
    for text, *row in zip(texts, *(array.to_pylist() for array in columns)):
        pieces = reference.encode_as_proto(text).pieces
        assert list(zip(*row)) == [
            (piece.id, piece.begin, piece.end) for piece in pieces
        ]
    assert tokenizer.decode(columns[0]) == [
        reference.decode(reference.encode(text)) or "" for text in texts
    ]


def test_spans_cover_source_and_ids_round_trip(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(0, 400_000), "  two  spaces ", " " * 5000]
    encoded_df = encode_texts(documents(spark, texts), model)
    for doc_id, row in collect_by_id(
        encoded_df.withColumn("back", decode_ids(col("ids"), model))
    ).items():
        source = (texts[doc_id] or "").encode()
        assert (
            b"".join(source[start:end] for start, end in zip(row.starts, row.ends))
            == source
        )
        assert row.back == source.decode().replace("▁", " ")


def test_invalid_utf8_bytes_are_replaced(spark, model):
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert column(encode_texts(malformed_df, model, decoded=True), "decoded") == [
        "a\ufffdb"
    ]


def test_decode_ignores_null_ids(spark, model):
    ids = SentencePieceProcessor(model_proto=model.original).encode("one two")
    ids_df = make_df(spark, [(None,), ([],), ([None, *ids],)], "ids array<int>")
    decoded_df = ids_df.select(decode_ids(col("ids"), model).alias("text"))
    assert column(decoded_df, "text") == ["", "", "one two"]


def test_round_trip_query_matches_sentencepiece(spark, corpus_dir, model):
    reference = SentencePieceProcessor(model_proto=model.original)
    expected = {}
    for doc_id, text in read_table(corpus_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text)
        decoded_digest = digest([reference.decode(ids)])
        expected[doc_id] = (
            doc_id,
            len(ids),
            digest(ids),
            decoded_digest,
            len(text.encode()),
        )
    assert collect_by_id(queries.piece_round_trip(spark, corpus_dir)) == expected


def test_rejects_model_without_byte_fallback(model):
    proto = ModelProto.FromString(model.original)
    proto.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        parse_model(proto.SerializeToString())
