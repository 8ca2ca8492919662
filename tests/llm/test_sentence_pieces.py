import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from blotter.llm import queries
from blotter.llm.sentence_pieces import PieceCodec, PieceModel
from tests.llm.support import documents, make_documents, with_conflicting_columns
from tests.support import rows_of


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(queries.get_tokenizer_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.proto)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model.proto)


def make_model_file(scores, model_type):
    """Return the protobuf bytes of a SentencePiece model with a synthetic vocabulary."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    pieces = [
        encode_field(
            1, encode_field(1, text.encode()) + b"\x15" + struct.pack("<f", score)
        )
        for text, score in scores.items()
    ]
    trainer_spec = encode_field(
        2, b"\x18" + {"unigram": b"\x01", "bpe": b"\x02"}[model_type]
    )
    return b"".join(
        [
            unknown_piece,
            *pieces,
            trainer_spec,
            encode_field(3, encode_field(1, b"identity")),
        ]
    )


def test_query_matches_sentencepiece_ids_and_round_trips(
    spark, corpus_dir, model, library
):
    rows = rows_of(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    decoded_df = model.decode(queries.document_pieces(spark, corpus_dir))
    expected = [(doc_id, library.encode(text), True, text) for doc_id, text in rows]
    assert rows_of(decoded_df, "doc_id", "piece_ids", "round_trips", "text") == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.text("   ▁\n\rathein=-.é") | st.text("a ", min_size=20),
        min_size=1,
    )
)
def test_codec_matches_sentencepiece_on_arbitrary_texts(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@pytest.mark.parametrize("kind", ["unigram", "bpe"])
@pytest.mark.parametrize("seed", range(5))
def test_codec_matches_sentencepiece_with_tied_scores_and_unknown_characters(
    kind, seed
):
    rng = random.Random(seed)
    random_pieces = [
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(80)
    ]
    proto = make_model_file(
        {piece: -rng.randint(1, 6) for piece in [*"▁abc", *random_pieces]}, kind
    )
    texts = ["".join(rng.choices("abc ?", [9, 9, 9, 3, 1], k=40)) for _ in range(200)]
    reference = SentencePieceProcessor(model_proto=proto)
    codec = PieceCodec(proto)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == reference.decode(ids.to_pylist())


def test_rejects_model_with_pieces_spanning_words():
    with pytest.raises(ValueError, match="span words"):
        PieceCodec(make_model_file({"a": -1, "a▁a": -1}, "unigram"))


def test_handles_nulls_duplicates_conflicting_columns_and_long_texts(
    spark, model, library
):
    long_word = "thequick" * 40_000
    long_text = "the quick fox " * 700_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (None, "x▁y"),
        (4, long_word),
        (5, long_text),
    ]
    encoded_df = model.encode(
        with_conflicting_columns(documents(spark, rows), "piece_ids round_trips other")
    )
    assert encoded_df.columns == ["doc_id", "text", "piece_ids", "round_trips", "other"]
    assert rows_of(encoded_df, "doc_id", "piece_ids", "round_trips") == [
        (None, library.encode("x y"), False),
        (1, None, True),
        (2, [], True),
        *[(doc_id, library.encode(text), True) for doc_id, text in rows[2:] if doc_id],
    ]
    assert model.encode(make_documents(spark, [])).collect() == []


def test_decodes_null_special_and_invalid_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [],
        [library.bos_id(), *hello_ids, None, library.eos_id()],
        [*hello_ids, -1, 10**6],
        [lead_byte_id],
    ]
    decoded_df = model.decode(
        spark.createDataFrame(enumerate(id_lists), "row int, piece_ids array<int>")
    )
    assert [text for _, text in rows_of(decoded_df, "row", "text")] == [
        None,
        "",
        "Hello",
        "Hello ⁇  ⁇ ",
        "�",
    ]
